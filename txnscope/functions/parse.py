"""Strict parsing of delimited text fields into typed columns.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and work the same on batch and streaming frames.

Number rules: blanks (spaces, tabs) around a numeric field are ignored; an
integer field must be an optional sign and digits and fit its type; a double
field must be a decimal number with an optional exponent, NaN or Infinity.
Anything else becomes NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that stands for NULL in a landed file.
NULL_MARKER = "\\N"

_INTEGER = r"^[+-]?[0-9]+\z"
# A decimal number with optional exponent, or NaN / Infinity in any case.
_DOUBLE = r"^(?:[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))|(?i:nan))\z"


def drop_final_cr(line: Column) -> Column:
    """The line without one final carriage return (from CRLF line ends)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line on every comma; quotes are ordinary characters, empty fields kept."""
    return F.split(line, ",", -1)


def field_at(fields: Column, index: int, null_marker: bool = True) -> Column:
    """Field ``index`` (0-based) of a split line; NULL when the line is short or holds the NULL marker."""
    value = F.get(fields, index)
    if null_marker:
        value = F.when(value == F.lit(NULL_MARKER), F.lit(None).cast("string")).otherwise(value)
    return value


def _blank_trimmed(text: Column) -> Column:
    return F.trim(text, F.lit(" \t"))


def parse_long(text: Column) -> Column:
    """Text to bigint: an optional sign and digits within 64 bits, else NULL."""
    t = _blank_trimmed(text)
    return F.when(t.rlike(_INTEGER), t.try_cast(T.LongType()))


def parse_int(text: Column) -> Column:
    """Text to int: an optional sign and digits within 32 bits, else NULL."""
    t = _blank_trimmed(text)
    return F.when(t.rlike(_INTEGER), t.try_cast(T.IntegerType()))


def parse_double(text: Column) -> Column:
    """Text to double: decimal with optional exponent, NaN or Infinity, else NULL."""
    t = _blank_trimmed(text)
    return F.when(t.rlike(_DOUBLE), t.try_cast(T.DoubleType()))


def parse_as(text: Column, dtype: T.DataType) -> Column:
    """Parse text into ``dtype`` by the rules above; strings pass through unchanged."""
    if isinstance(dtype, T.LongType):
        return parse_long(text)
    if isinstance(dtype, T.IntegerType):
        return parse_int(text)
    if isinstance(dtype, T.DoubleType):
        return parse_double(text)
    if isinstance(dtype, T.StringType):
        return text
    raise TypeError(f"no text parser for {dtype.simpleString()}")


def is_bad_number(raw: Column, dtype: T.DataType) -> Column:
    """True for a present numeric field (not '', not the NULL marker) that does not parse.

    ``raw`` is the field as split from the line, before NULL-marker handling;
    an absent field (short line) is not bad.
    """
    present = raw.isNotNull() & (raw != F.lit("")) & (raw != F.lit(NULL_MARKER))
    return present & parse_as(raw, dtype).isNull()
