"""Schemas, column lists and fixed value lists of the transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 transaction columns in their fixed order, with type and description.
TXN_FIELDS: list[tuple[str, T.DataType, str]] = [
    ("timestamp", T.LongType(), "Event time in whole seconds since 1970, UTC."),
    ("sending_address", T.StringType(), "Wallet that pays."),
    ("receiving_address", T.StringType(), "Wallet that is paid."),
    ("amount", T.DoubleType(), "Value moved; may be NaN or negative in dirty rows."),
    ("transaction_type", T.StringType(), "transfer, purchase, sale, phishing or scam."),
    ("location_region", T.StringType(), "Continent of the user, one of five."),
    ("ip_prefix", T.StringType(), "First two octets of the user's IP address, kept as text."),
    ("login_frequency", T.IntegerType(), "How often the user logs in."),
    ("session_duration", T.IntegerType(), "Session length, seconds."),
    ("purchase_pattern", T.StringType(), "Buying habit: focused, high_value or random."),
    ("age_group", T.StringType(), "Standing of the account: new, established or veteran."),
    ("risk_score", T.DoubleType(), "Risk from 0 (none) to 100."),
    ("anomaly", T.StringType(), "Label: low_risk, moderate_risk or high_risk."),
]

TXN_COLUMNS: list[str] = [name for name, _, _ in TXN_FIELDS]

TXN_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True, {"comment": comment}) for name, dtype, comment in TXN_FIELDS]
)

NUMERIC_COLUMNS: list[str] = [
    name for name, dtype, _ in TXN_FIELDS if not isinstance(dtype, T.StringType)
]

# The header line every landed file starts with: the 13 column names joined by commas.
EXPECTED_HEADER = ",".join(TXN_COLUMNS)

# The five valid location regions; anything else (other case, blanks, '') is an error.
VALID_REGIONS: list[str] = ["Europe", "South America", "Asia", "Africa", "North America"]

SALE = "sale"

# Landed text: one row per line of a landed file.
LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

# Typed data rows with the file and line they came from.
LOADED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *TXN_SCHEMA.fields]
)

# One row per landed file.
LANDING_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
        T.StructField("size_bytes", T.LongType(), False),
        T.StructField("etag", T.StringType(), False),
    ]
)

# Output tables of the load-and-report run.
QUALITY_FIELDS: list[tuple[str, T.DataType, str]] = [
    ("source_table_row_count", T.LongType(), "Number of data rows in the raw landed files"),
    ("destination_table_row", T.LongType(), "Number of rows in the processed table"),
    ("integrity", T.DoubleType(), "Processed rows divided by raw data rows"),
    ("rows_with_errors", T.LongType(), "Processed rows whose region is outside the valid regions"),
]
REGION_RESULT_FIELDS: list[tuple[str, T.DataType, str]] = [
    ("location_region", T.StringType(), "Location region"),
    ("avg_risk_score", T.DoubleType(), "Mean of the region's risk scores"),
]
SALES_RESULT_FIELDS: list[tuple[str, T.DataType, str]] = [
    ("receiving_address", T.StringType(), "Receiving address"),
    ("amount", T.DoubleType(), "Amount of the receiver's latest sale"),
    ("timestamp", T.LongType(), "Timestamp of the receiver's latest sale"),
]


def struct_of(fields: list[tuple[str, T.DataType, str]]) -> T.StructType:
    """A nullable StructType carrying each column's description as its comment."""
    return T.StructType([T.StructField(n, t, True, {"comment": c}) for n, t, c in fields])


QUALITY_SCHEMA = struct_of(QUALITY_FIELDS)
REGION_RESULT_SCHEMA = struct_of(REGION_RESULT_FIELDS)
SALES_RESULT_SCHEMA = struct_of(SALES_RESULT_FIELDS)


def type_name(dtype: T.DataType) -> str:
    """SQL type name as the profile reports it: bigint, int, double, string."""
    return dtype.simpleString()
