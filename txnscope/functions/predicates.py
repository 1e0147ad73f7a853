"""Predicates and classifiers over transaction columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.schema import SALE

# Epoch-second bounds of plausible timestamps: 2000-01-01 to 2100-01-01 UTC.
SECONDS_MIN = 946_684_800
SECONDS_MAX = 4_102_444_800

_CANONICAL_ADDRESS = r"^0x[0-9a-f]{40}\z"
_ANY_CASE_ADDRESS = r"^0x[0-9a-fA-F]{40}\z"


def is_sale(transaction_type: Column, sale_value: str = SALE) -> Column:
    """Exact, case-sensitive match; NULL and 'Sale' are not sales."""
    return transaction_type.isNotNull() & (transaction_type == F.lit(sale_value))


def outside_domain(column: Column, allowed: Sequence[str]) -> Column:
    """True when the value is present and not exactly one of ``allowed``.

    NULL is never flagged; '' and values in other case or with blanks are.
    """
    return column.isNotNull() & ~column.isin(list(allowed))


def is_missing(column: Column, dtype: T.DataType) -> Column:
    """NULL, or NaN for floating-point columns."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return column.isNull() | F.isnan(column)
    return column.isNull()


def timestamp_class(ts: Column) -> Column:
    """'null', 'seconds' (years 2000 to 2100), 'milliseconds' (same span x1000) or 'other'."""
    return (
        F.when(ts.isNull(), "null")
        .when(ts.between(SECONDS_MIN, SECONDS_MAX), "seconds")
        .when(ts.between(SECONDS_MIN * 1000, SECONDS_MAX * 1000), "milliseconds")
        .otherwise("other")
    )


def address_class(address: Column) -> Column:
    """Classify a wallet address against the canonical 0x + 40 lower-case hex form.

    'ok', 'upper_hex' (ok once hex digits are lower-cased), 'blank_padded'
    (ok or upper_hex once leading and trailing spaces are removed), 'null',
    or 'other'.
    """
    trimmed = F.trim(address)
    return (
        F.when(address.isNull(), "null")
        .when(address.rlike(_CANONICAL_ADDRESS), "ok")
        .when(address.rlike(_ANY_CASE_ADDRESS), "upper_hex")
        .when(trimmed.rlike(_ANY_CASE_ADDRESS), "blank_padded")
        .otherwise("other")
    )
