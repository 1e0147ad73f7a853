"""Type inference over landed files, as an exploratory read would do it.

Column names come from the first line of the earliest file; every data row
is split with quoted-CSV rules and each column gets the narrowest type that
all its non-empty values fit: int, then bigint, then double, else string.
All columns are inferred in one aggregate over the rows (no explode).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.functions.parse import parse_double, parse_int, parse_long
from txnscope.operators.ordering import asc, first_in_order
from txnscope.sources.landed import data_lines

# Quoted-CSV options for inference: \N is ordinary text here, empty fields are NULL.
_INFER_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def header_names(lines: DataFrame, landing_files: DataFrame) -> list[str]:
    """Names from line 1 of the first file by arrival (ties by name), leading BOM removed.

    Only that one line reaches the driver.
    """
    firsts = lines.where(F.col("line_no") == 1).join(
        landing_files.select("file_name", "arrived_at"), "file_name", "left"
    )
    first = first_in_order(firsts, [], [asc("arrived_at"), asc("file_name")], ["line"]).collect()
    if not first or first[0]["line"] is None:
        return []
    header = first[0]["line"]
    if header.startswith("\ufeff"):
        header = header[1:]
    return header.split(",")


def infer_types(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """One row per header column: position, column_name, inferred_type."""
    names = header_names(lines, landing_files)
    spark = lines.sparkSession
    if not names:
        return spark.createDataFrame([], "position int, column_name string, inferred_type string")
    text_schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
    rows = data_lines(lines).select(F.from_csv(F.col("line"), text_schema.simpleString(), _INFER_OPTIONS).alias("r"))
    aggs = []
    for i in range(len(names)):
        v = F.col(f"r.c{i}")
        present = v.isNotNull() & (v != F.lit(""))
        aggs += [
            F.count_if(present).alias(f"n{i}"),
            F.count_if(present & parse_int(v).isNull()).alias(f"not_int{i}"),
            F.count_if(present & parse_long(v).isNull()).alias(f"not_long{i}"),
            # "Infinity" is a number in a double column, but not a sign that a column holds numbers.
            F.count_if(present & (parse_double(v).isNull() | F.contains(F.lower(v), F.lit("inf")))).alias(f"not_double{i}"),
        ]
    wide = rows.agg(*aggs)

    def kind(i: int):
        return (
            F.when(F.col(f"n{i}") == 0, "string")
            .when(F.col(f"not_int{i}") == 0, "int")
            .when(F.col(f"not_long{i}") == 0, "bigint")
            .when(F.col(f"not_double{i}") == 0, "double")
            .otherwise("string")
        )

    out = F.explode(
        F.array(
            *[
                F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), kind(i).alias("inferred_type"))
                for i, n in enumerate(names)
            ]
        )
    )
    return wide.select(out.alias("_r")).select("_r.*")
