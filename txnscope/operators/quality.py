"""Data quality checks on landed lines and processed transactions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.functions.parse import is_bad_number, split_fields
from txnscope.functions.predicates import SECONDS_MAX, SECONDS_MIN, address_class, outside_domain, timestamp_class
from txnscope.operators.ordering import asc, first_in_order
from txnscope.schema import EXPECTED_HEADER, NUMERIC_COLUMNS, TXN_COLUMNS, TXN_FIELDS, VALID_REGIONS
from txnscope.sources.landed import data_lines, typed_rows

_N_FIELDS = len(TXN_FIELDS)


def region_error(region: Column, allowed: Sequence[str] = VALID_REGIONS) -> Column:
    """A present region that is not exactly one of the valid ones."""
    return outside_domain(region, allowed)


def quality_report(source_rows: DataFrame, destination: DataFrame, allowed: Sequence[str] = VALID_REGIONS) -> DataFrame:
    """One row: source row count, destination row count, their ratio, invalid regions.

    ``source_rows`` has one row per raw data row; ``destination`` is the
    processed table.  integrity = destination / source as a double, NULL when
    the source is empty.  Both inputs are scanned once and meet in a single
    global aggregate (a union, not a join), which always yields one row.
    """
    src = source_rows.select(
        F.lit(1).alias("_src"), F.lit(0).alias("_dst"), F.lit(0).alias("_err")
    )
    dst = destination.select(
        F.lit(0).alias("_src"),
        F.lit(1).alias("_dst"),
        region_error(F.col("location_region"), allowed).cast("int").alias("_err"),
    )
    counts = src.unionByName(dst).agg(
        F.coalesce(F.sum("_src"), F.lit(0)).cast("bigint").alias("source_table_row_count"),
        F.coalesce(F.sum("_dst"), F.lit(0)).cast("bigint").alias("destination_table_row"),
        F.coalesce(F.sum("_err"), F.lit(0)).cast("bigint").alias("rows_with_errors"),
    )
    return counts.select(
        "source_table_row_count",
        "destination_table_row",
        F.try_divide(
            F.col("destination_table_row").cast("double"), F.col("source_table_row_count").cast("double")
        ).alias("integrity"),
        "rows_with_errors",
    )


def invalid_region_rows(txn: DataFrame, allowed: Sequence[str] = VALID_REGIONS) -> DataFrame:
    """Rows whose location_region is present and not exactly a valid region."""
    return txn.where(region_error(F.col("location_region"), allowed))


def domain_violations(txn: DataFrame, domain_values: DataFrame) -> DataFrame:
    """Per categorical column, each present value outside its allowed list, with its row count.

    The columns checked are those named in ``domain_values`` (a short list read
    once).  Values are counted per (column, value) first, with a partial
    aggregate, and only those counts meet the allowed list in an anti join.
    """
    listed = {r[0] for r in domain_values.select("column_name").distinct().collect()}
    columns = [c for c in TXN_COLUMNS if c in listed]
    if not columns:
        return txn.sparkSession.createDataFrame([], "column_name string, bad_value string, row_count bigint")
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value")) for c in columns])
    )
    counts = (
        txn.select(pairs.alias("_p"))
        .select("_p.column_name", "_p.bad_value")
        .where(F.col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    allowed = domain_values.select(F.col("column_name").alias("_c"), F.col("allowed_value").alias("_v"))
    cond = (F.col("column_name") == F.col("_c")) & (F.col("bad_value") == F.col("_v"))
    return counts.join(allowed, cond, "left_anti").select("column_name", "bad_value", "row_count")


def line_checks(lines: DataFrame) -> DataFrame:
    """Data rows with their field count and quarantine reason (NULL for a good line).

    ``line`` is the cleaned line and ``stored_line`` the line as stored.

    'field_count' when the line does not split into exactly 13 fields;
    otherwise 'bad_number' when a numeric field is present (not '' nor \\N)
    and does not parse.
    """
    rows = data_lines(lines, keep_stored=True)
    fields = split_fields(F.col("line"))
    bad_number = F.lit(False)
    for index, (name, dtype, _) in enumerate(TXN_FIELDS):
        if name in NUMERIC_COLUMNS:
            bad_number = bad_number | is_bad_number(F.get(fields, index), dtype)
    n_fields = F.size(fields)
    reason = F.when(n_fields != _N_FIELDS, F.lit("field_count")).when(bad_number, F.lit("bad_number"))
    return rows.select("file_name", "line_no", "line", "stored_line", n_fields.alias("n_fields"), reason.alias("reason"))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Malformed data rows with file_name, line_no, the line as stored and the reason."""
    bad = line_checks(lines).where(F.col("reason").isNotNull())
    return bad.select("file_name", "line_no", F.col("stored_line").alias("line"), "reason")


def good_lines(lines: DataFrame) -> DataFrame:
    """Landed lines that pass the checks, in the lines layout (header lines dropped)."""
    return line_checks(lines).where(F.col("reason").isNull()).select("file_name", "line_no", "line")


def field_count_histogram(lines: DataFrame) -> DataFrame:
    """Data rows per number of comma-separated fields (commas + 1, quotes ignored)."""
    rows = data_lines(lines)
    n = F.size(split_fields(F.col("line"))).alias("n_fields")
    return rows.groupBy(n).agg(F.count(F.lit(1)).alias("line_count"))


def numeric_parse_failures(lines: DataFrame) -> DataFrame:
    """Per numeric column: present fields that fail to parse, missing fields, distinct failing texts."""
    rows = data_lines(lines)
    fields = split_fields(F.col("line"))
    aggs = []
    for index, (name, dtype, _) in enumerate(TXN_FIELDS):
        if name not in NUMERIC_COLUMNS:
            continue
        raw = F.get(fields, index)
        bad = is_bad_number(raw, dtype)
        missing = raw.isNull() | (raw == F.lit("")) | (raw == F.lit("\\N"))
        aggs += [
            F.count_if(bad).alias(f"{name}__failed"),
            F.count_if(missing).alias(f"{name}__missing"),
            F.count_distinct(F.when(bad, raw)).alias(f"{name}__distinct"),
        ]
    wide = rows.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("column_name"),
                    F.col(f"{n}__failed").cast("bigint").alias("failed_count"),
                    F.col(f"{n}__missing").cast("bigint").alias("missing_count"),
                    F.col(f"{n}__distinct").cast("bigint").alias("distinct_failures"),
                )
                for n in NUMERIC_COLUMNS
            ]
        )
    )
    return wide.select(stacked.alias("_r")).select("_r.*")


def quality_report_per_file(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per landed file: data rows, rows with an invalid region, quarantined lines; 0 for files without data."""
    checked = line_checks(lines)
    region = F.get(split_fields(F.col("line")), TXN_COLUMNS.index("location_region"))
    region = F.when(region == F.lit("\\N"), F.lit(None)).otherwise(region)
    per_file = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.count_if(region_error(region)).alias("rows_with_errors"),
        F.count_if(F.col("reason").isNotNull()).alias("bad_lines"),
    )
    files = landing_files.select("file_name")
    out = files.join(per_file, "file_name", "left")
    return out.select(
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_rows", "rows_with_errors", "bad_lines")],
    )


def duplicate_rows(txn: DataFrame) -> DataFrame:
    """Distinct rows that occur at least twice, with their number of copies.

    Grouping treats NULL as equal to NULL and normalizes NaN, so NaN equals NaN.
    """
    return (
        txn.groupBy(*TXN_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def dedupe(txn: DataFrame) -> DataFrame:
    """Each distinct row once (a hash aggregate with a map-side step, so heavy copies collapse early)."""
    return txn.select(*TXN_COLUMNS).dropDuplicates()


def timestamp_unit_check(txn: DataFrame) -> DataFrame:
    """Rows, min and max timestamp per class: seconds, milliseconds, null, other."""
    return txn.groupBy(timestamp_class(F.col("timestamp")).alias("ts_class")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("timestamp").alias("min_ts"),
        F.max("timestamp").alias("max_ts"),
    )


def address_format_check(txn: DataFrame) -> DataFrame:
    """Rows per address column and format class (ok, upper_hex, blank_padded, null, other)."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), address_class(F.col(c)).alias("address_class"))
                for c in ("sending_address", "receiving_address")
            ]
        )
    )
    return (
        txn.select(pairs.alias("_p"))
        .groupBy("_p.column_name", "_p.address_class")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )


def late_rows_per_file(lines: DataFrame, landing_files: DataFrame, allowance_seconds: int = 86_400) -> DataFrame:
    """Per file with data rows: rows, rows older than the allowance at arrival, and the largest lag.

    lag = arrival time in whole epoch seconds minus the row's timestamp.
    """
    rows = typed_rows(lines).select("file_name", "timestamp")
    arrivals = landing_files.select("file_name", F.unix_seconds("arrived_at").alias("_arrived"))
    lag = F.try_subtract(F.col("_arrived"), F.col("timestamp"))
    return (
        rows.join(arrivals, "file_name", "left")
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("data_rows"),
            F.count_if(lag > allowance_seconds).alias("late_rows"),
            F.max(lag).alias("max_lag_seconds"),
        )
    )


def reconcile_files_to_lines(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Compare the landing log with the lines: counts, UTF-8 byte sizes and line numbering."""
    per_file = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.octet_length("line") + 1).alias("_bytes"),
        F.min("line_no").alias("_min"),
        F.max("line_no").alias("_max"),
        F.count_distinct("line_no").alias("_numbers"),
    )
    files = landing_files.select(F.col("file_name").alias("_f"), "size_bytes")
    joined = per_file.join(files, per_file["file_name"] == files["_f"], "full_outer")
    line_count = F.coalesce(F.col("_n"), F.lit(0)).cast("bigint")
    line_bytes = F.coalesce(F.col("_bytes"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_f").isNull(), "missing_file")
        .when(line_bytes != F.col("size_bytes"), "size_mismatch")
        .otherwise("ok")
    )
    numbering_ok = F.when(F.col("_n").isNull(), F.lit(True)).otherwise(
        (F.col("_min") == 1) & (F.col("_max") == F.col("_n")) & (F.col("_numbers") == F.col("_n"))
    )
    return joined.select(
        F.coalesce(F.col("file_name"), F.col("_f")).alias("file_name"),
        line_count.alias("line_count"),
        line_bytes.alias("line_bytes"),
        "size_bytes",
        status.alias("status"),
        numbering_ok.alias("line_numbers_ok"),
    )


def header_check(lines: DataFrame, landing_files: DataFrame, expected: str = EXPECTED_HEADER) -> DataFrame:
    """Per landed file: 'empty', 'exact', 'normalized' (after one leading BOM / final CR) or 'mismatch'."""
    first = lines.where(F.col("line_no") == 1).select(F.col("file_name").alias("_f"), F.col("line").alias("_h"))
    files = landing_files.select("file_name")
    joined = files.join(first, files["file_name"] == first["_f"], "left")
    h = F.col("_h")
    no_bom = F.when(h.startswith("\ufeff"), F.expr("substring(_h, 2)")).otherwise(h)
    normalized = F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)
    status = (
        F.when(h.isNull(), "empty")
        .when(h == F.lit(expected), "exact")
        .when(normalized == F.lit(expected), "normalized")
        .otherwise("mismatch")
    )
    return joined.select("file_name", status.alias("header_status"))


def resent_files(landing_files: DataFrame) -> DataFrame:
    """Per landed file: whether its content (etag) repeats an earlier file, and the original's name.

    The original of an etag is its earliest arrival, ties by file name.
    """
    originals = first_in_order(
        landing_files.select("etag", "arrived_at", "file_name"),
        ["etag"],
        [asc("arrived_at"), asc("file_name")],
        ["file_name"],
    ).select(F.col("etag").alias("_etag"), F.col("file_name").alias("original_file"))
    joined = landing_files.join(originals, landing_files["etag"] == originals["_etag"], "left")
    return joined.select(
        "file_name",
        "etag",
        (F.col("file_name") != F.col("original_file")).alias("is_copy"),
        "original_file",
    )


def quarantine_summary_per_file(lines: DataFrame) -> DataFrame:
    """Per landed file with quarantined lines: the count of lines per reason, to trace who sends malformed files."""
    return (
        line_checks(lines)
        .where(F.col("reason").isNotNull())
        .groupBy("file_name", "reason")
        .agg(F.count(F.lit(1)).alias("line_count"))
    )


def file_arrival_delay(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per landed file with data rows: rows, newest plausible timestamp and the delay to arrival.

    newest_ts is the largest timestamp that reads as epoch seconds from 2000
    to 2100 (millisecond or stray values are left out); delay_seconds is the
    file's arrival in whole epoch seconds minus newest_ts, NULL without one.
    Rows are reduced per file before they meet the landing log.
    """
    rows = typed_rows(lines).select("file_name", "timestamp")
    plausible = F.when(F.col("timestamp").between(SECONDS_MIN, SECONDS_MAX), F.col("timestamp"))
    per_file = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"), F.max(plausible).alias("newest_ts"))
    arrivals = landing_files.select("file_name", F.unix_seconds("arrived_at").alias("_arrived"))
    joined = per_file.join(arrivals, "file_name", "left")
    return joined.select(
        "file_name", "data_rows", "newest_ts", (F.col("_arrived") - F.col("newest_ts")).alias("delay_seconds")
    )


def repeats_with_source(lines: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Each landed data row that equals an earlier one, with the file and line of its first appearance and the cause.

    Rows are equal if all 13 typed values are; earlier means by arrival, file name and
    line.  First appearances are found with a partial aggregate and joined back, so a
    row repeated very often is never gathered in one task.
    """
    arrivals = landing_files.select("file_name", "arrived_at", "etag")
    rows = typed_rows(lines.join(arrivals, "file_name", "left"), carry=("arrived_at", "etag"))
    place = F.struct(F.col("arrived_at").isNull().alias("unlisted"), "arrived_at", "file_name", "line_no", "etag")
    first = rows.groupBy(*TXN_COLUMNS).agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    first = first.select("first", *(F.col(c).alias(f"_{c}") for c in TXN_COLUMNS))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in TXN_COLUMNS))
    later = rows.join(first, same).where("file_name <> first.file_name or line_no <> first.line_no")
    cause = F.when(F.col("file_name") == F.col("first.file_name"), "same_file").when(F.col("etag") == F.col("first.etag"), "resent_file")
    return later.select(
        "file_name", "line_no", F.col("first.file_name").alias("first_file_name"), F.col("first.line_no").alias("first_line_no"),
        cause.otherwise("other_file").alias("cause"),
    )
