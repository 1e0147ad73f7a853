"""Report jobs over the processed transactions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.operators import analytics, quality, reports, sketches
from txnscope.operators.ordering import sort_orders
from txnscope.plans.inputs import Inputs, new_warehouse
from txnscope.sources.landed import DATA_ROWS_SQL, data_lines
from txnscope.sources.tables import QUALITY, REGION_RESULTS, SALES_RESULTS, Warehouse


def top_latest_sales(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None, k: int = 3) -> DataFrame:
    """Append the top ``k`` latest sales to the sales results table and return them in order."""
    wh = warehouse or new_warehouse(spark)
    wh.declare(SALES_RESULTS)
    return wh.record(reports.top_latest_sales(Inputs(spark, data_dir).txn, k), SALES_RESULTS).orderBy(*sort_orders(reports.BY_AMOUNT))


def region_risk_ranking(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write the region ranking to the region results table and return it, highest mean first."""
    wh = warehouse or new_warehouse(spark)
    wh.declare(REGION_RESULTS)
    return wh.record(reports.region_risk(Inputs(spark, data_dir).txn), REGION_RESULTS).orderBy(*sort_orders(reports.BY_RISK))


def quality_report(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Report raw data rows against the processed table and append the row to the quality table."""
    inputs = Inputs(spark, data_dir)
    wh = warehouse or new_warehouse(spark)
    wh.declare(QUALITY)
    return wh.record(quality.quality_report(data_lines(inputs.lines), inputs.txn), QUALITY)


def receiver_sale_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receiver's sales per day over the last seven days and the seven before, to spot jumps in demand."""
    return analytics.receiver_sale_velocity(Inputs(spark, data_dir).txn)


def high_risk_attribute_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more often than average each combination of attribute values is labelled high risk."""
    return analytics.high_risk_combinations(Inputs(spark, data_dir).txn)


def latest_sale_per_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each receiving address's most recent sale (greatest timestamp, then amount; NULLs lowest)."""
    return reports.latest_sale_per_receiver(Inputs(spark, data_dir).txn)


def sale_recency_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale numbered within its receiver from newest to oldest; balanced when one receiver is huge."""
    return reports.sale_recency_rank(Inputs(spark, data_dir).txn)


def sales_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """The processed rows whose transaction_type is exactly 'sale', all 13 columns, repeats kept."""
    return reports.sales(Inputs(spark, data_dir).txn)


def largest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest sales across the table, ranked 1..10 (ties: newer first, then receiver)."""
    return reports.largest_sales(Inputs(spark, data_dir).txn, 10)


def top_latest_sales_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the three receivers whose latest sale there has the largest amount."""
    return reports.top_latest_sales_per_region(Inputs(spark, data_dir).txn, 3)


def latest_transaction_per_sender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sending address's most recent transaction of any type."""
    return reports.latest_transaction_per_sender(Inputs(spark, data_dir).txn)


def region_risk_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean risk score per (region, transaction type), exact text, NULL as a value."""
    return analytics.region_risk_by_type(Inputs(spark, data_dir).txn)


def anomaly_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each anomaly label among a region's rows; a region's shares add up to 1."""
    return analytics.anomaly_mix_by_region(Inputs(spark, data_dir).txn)


def ip_prefix_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean risk score per IP prefix, kept as text so '172.16' and '172.160' differ."""
    return analytics.ip_prefix_risk(Inputs(spark, data_dir).txn)


def receiver_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiving address: rows, sales, total and largest amount, first and last activity, distinct senders."""
    return analytics.receiver_activity_summary(Inputs(spark, data_dir).txn)


def sender_receiver_pair_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount moved per (sender, receiver) pair with both addresses present."""
    return analytics.sender_receiver_pair_volume(Inputs(spark, data_dir).txn)


def daily_volume_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and amount per UTC day and transaction type (timestamps read as epoch seconds)."""
    return analytics.daily_volume_by_type(Inputs(spark, data_dir).txn)


def risk_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per anomaly label and ten-point risk-score bucket."""
    return analytics.risk_score_histogram(Inputs(spark, data_dir).txn)


def amount_outliers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows more than three population standard deviations from their type's mean amount, with z."""
    return analytics.amount_outliers_by_type(Inputs(spark, data_dir).txn)


def sale_gap_per_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every sale, the seconds since the same receiver's previous sale."""
    return analytics.sale_gap_per_receiver(Inputs(spark, data_dir).txn)


def running_amount_per_receiver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative amount received by each address up to each row's timestamp."""
    return analytics.running_amount_per_receiver(Inputs(spark, data_dir).txn)


def receiver_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiving address, over its sales: count, mean risk score and shares of high and moderate risk labels."""
    return analytics.receiver_risk_profile(Inputs(spark, data_dir).txn)


def wallet_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per receiving address: senders, inflow rows and the risk inherited from its senders' mean scores."""
    return analytics.wallet_risk_propagation(Inputs(spark, data_dir).txn)


def region_risk_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and mean risk score per region and UTC calendar month."""
    return analytics.region_risk_trend(Inputs(spark, data_dir).txn)


def sender_burst_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours in which a sending address transacts at least 5 times and 3x its usual hourly rate."""
    return analytics.sender_burst_alerts(Inputs(spark, data_dir).txn)


def approx_distinct_receivers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (exact) and distinct receiving addresses (within 5%) per region."""
    return sketches.distinct_receivers_by_region(Inputs(spark, data_dir).txn)


def approx_distinct_senders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (exact) and distinct active senders (within 5%) per UTC day."""
    return sketches.distinct_senders_per_day(Inputs(spark, data_dir).txn)


def approx_amount_quantiles_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile amount per type, within 1% rank error."""
    return sketches.amount_quantiles_by_type(Inputs(spark, data_dir).txn)


def approx_heavy_receivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receiving addresses taking at least 1% of all sales, with their share."""
    return sketches.heavy_receivers(Inputs(spark, data_dir).txn, 0.01)


def stratified_region_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible Bernoulli sample (1% by default) of the rows, so every region is sampled at that rate."""
    return sketches.sample_rows(Inputs(spark, data_dir).txn, fraction, seed)


# ---------------------------------------------------------------------------
# What the reports return, stated in plain SQL (DuckDB dialect) over views
# named after the input tables.  Tests run these and compare.

_VALID_REGIONS_SQL = "('Europe', 'South America', 'Asia', 'Africa', 'North America')"

LATEST_SALE_PER_RECEIVER_SQL = """SELECT receiving_address, amount, timestamp FROM (
  SELECT receiving_address, amount, timestamp,
         row_number() OVER (PARTITION BY receiving_address
                            ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST) AS rn
  FROM txn WHERE transaction_type = 'sale') AS ranked
WHERE rn = 1"""

TOP_LATEST_SALES_SQL = f"""SELECT * FROM ({LATEST_SALE_PER_RECEIVER_SQL}) AS latest
ORDER BY amount DESC NULLS LAST, receiving_address ASC NULLS LAST
LIMIT 3"""

REGION_RISK_RANKING_SQL = """SELECT location_region, avg(risk_score) AS avg_risk_score
FROM txn GROUP BY location_region
ORDER BY avg_risk_score DESC NULLS LAST, location_region ASC NULLS LAST"""

QUALITY_REPORT_SQL = f"""WITH src AS (SELECT count(*) AS n FROM ({DATA_ROWS_SQL}) AS data_rows),
dst AS (SELECT count(*) AS n,
               count(*) FILTER (WHERE location_region IS NOT NULL
                                AND location_region NOT IN {_VALID_REGIONS_SQL}) AS e
        FROM txn)
SELECT src.n AS source_table_row_count, dst.n AS destination_table_row,
       CASE WHEN src.n = 0 THEN NULL ELSE CAST(dst.n AS DOUBLE) / src.n END AS integrity,
       dst.e AS rows_with_errors
FROM src, dst"""

SALE_RECENCY_RANK_SQL = """SELECT receiving_address,
       CAST(row_number() OVER (PARTITION BY receiving_address
            ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST,
                     sending_address ASC NULLS LAST) AS INTEGER) AS rn,
       timestamp, amount, sending_address
FROM txn WHERE transaction_type = 'sale'"""

SALES_ONLY_SQL = "SELECT * FROM txn WHERE transaction_type = 'sale'"

LARGEST_SALES_SQL = """SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, timestamp DESC NULLS LAST,
                                 receiving_address ASC NULLS LAST) AS INTEGER) AS rank,
         receiving_address, amount, timestamp
  FROM txn WHERE transaction_type = 'sale') AS ranked
WHERE rank <= 10"""

TOP_LATEST_SALES_PER_REGION_SQL = """WITH latest AS (
  SELECT location_region, receiving_address, amount, timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY location_region, receiving_address
                                 ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST) AS rn
    FROM txn WHERE transaction_type = 'sale') AS r
  WHERE rn = 1)
SELECT location_region, rank, receiving_address, amount, timestamp FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY location_region
                 ORDER BY amount DESC NULLS LAST, receiving_address ASC NULLS LAST) AS INTEGER) AS rank
  FROM latest) AS ranked
WHERE rank <= 3"""

LATEST_TRANSACTION_PER_SENDER_SQL = """SELECT sending_address, timestamp, amount, receiving_address, transaction_type FROM (
  SELECT *, row_number() OVER (PARTITION BY sending_address
            ORDER BY timestamp DESC NULLS LAST, amount DESC NULLS LAST,
                     receiving_address ASC NULLS LAST, transaction_type ASC NULLS LAST) AS rn
  FROM txn) AS ranked
WHERE rn = 1"""

REGION_RISK_BY_TYPE_SQL = """SELECT location_region, transaction_type, count(*) AS txn_count,
       avg(risk_score) AS avg_risk_score
FROM txn GROUP BY location_region, transaction_type"""

ANOMALY_MIX_BY_REGION_SQL = """SELECT location_region, anomaly, row_count,
       row_count / CAST(sum(row_count) OVER (PARTITION BY location_region) AS DOUBLE) AS share
FROM (SELECT location_region, anomaly, count(*) AS row_count FROM txn GROUP BY location_region, anomaly) AS c"""

IP_PREFIX_RISK_SQL = """SELECT ip_prefix, count(*) AS txn_count, avg(risk_score) AS avg_risk_score
FROM txn GROUP BY ip_prefix"""

RECEIVER_ACTIVITY_SUMMARY_SQL = """SELECT receiving_address, count(*) AS txn_count,
       count(*) FILTER (WHERE transaction_type = 'sale') AS sale_count,
       sum(amount) AS total_amount, max(amount) AS max_amount,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts,
       count(DISTINCT sending_address) AS distinct_senders
FROM txn GROUP BY receiving_address"""

SENDER_RECEIVER_PAIR_VOLUME_SQL = """SELECT sending_address, receiving_address, count(*) AS txn_count,
       sum(amount) AS total_amount
FROM txn WHERE sending_address IS NOT NULL AND receiving_address IS NOT NULL
GROUP BY sending_address, receiving_address"""

DAILY_VOLUME_BY_TYPE_SQL = """SELECT DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER) AS day,
       transaction_type, count(*) AS txn_count, sum(amount) AS total_amount
FROM txn WHERE timestamp BETWEEN 0 AND 253402300799
GROUP BY 1, 2"""

RISK_SCORE_HISTOGRAM_SQL = """SELECT anomaly, CAST(floor(risk_score / 10) * 10 AS INTEGER) AS bucket, count(*) AS row_count
FROM txn WHERE risk_score IS NOT NULL AND NOT isnan(risk_score)
GROUP BY 1, 2"""

AMOUNT_OUTLIERS_BY_TYPE_SQL = """WITH valid AS (SELECT * FROM txn WHERE amount IS NOT NULL AND NOT isnan(amount)),
stats AS (SELECT transaction_type, avg(amount) AS m, stddev_pop(amount) AS s FROM valid GROUP BY transaction_type)
SELECT v.*, (v.amount - st.m) / st.s AS z
FROM valid AS v JOIN stats AS st ON v.transaction_type IS NOT DISTINCT FROM st.transaction_type
WHERE st.s > 0 AND abs((v.amount - st.m) / st.s) > 3"""

SALE_GAP_PER_RECEIVER_SQL = """SELECT receiving_address, timestamp,
       timestamp - lag(timestamp) OVER (PARTITION BY receiving_address ORDER BY timestamp) AS gap_seconds
FROM txn
WHERE transaction_type = 'sale' AND timestamp IS NOT NULL AND receiving_address IS NOT NULL"""

RUNNING_AMOUNT_PER_RECEIVER_SQL = """SELECT receiving_address, timestamp,
       sum(amount) OVER (PARTITION BY receiving_address ORDER BY timestamp
                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM txn WHERE receiving_address IS NOT NULL AND timestamp IS NOT NULL"""

RECEIVER_RISK_PROFILE_SQL = """SELECT receiving_address, count(*) AS sale_count,
       avg(CASE WHEN NOT isnan(risk_score) THEN risk_score END) AS avg_risk_score,
       count(*) FILTER (WHERE anomaly = 'high_risk') / CAST(count(*) AS DOUBLE) AS high_risk_share,
       count(*) FILTER (WHERE anomaly = 'moderate_risk') / CAST(count(*) AS DOUBLE) AS moderate_risk_share
FROM txn WHERE transaction_type = 'sale' AND receiving_address IS NOT NULL
GROUP BY receiving_address"""

APPROX_HEAVY_RECEIVERS_SQL = """WITH sold AS (SELECT receiving_address FROM txn WHERE transaction_type = 'sale'),
total AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM sold)
SELECT receiving_address, count(*) / (SELECT n FROM total) AS est_share
FROM sold WHERE receiving_address IS NOT NULL
GROUP BY receiving_address
HAVING count(*) / (SELECT n FROM total) >= 0.01"""

WALLET_RISK_PROPAGATION_SQL = """WITH weights AS (
  SELECT sending_address, receiving_address, count(*) AS w FROM txn
  WHERE sending_address IS NOT NULL AND receiving_address IS NOT NULL
  GROUP BY sending_address, receiving_address),
senders AS (
  SELECT sending_address, avg(CASE WHEN NOT isnan(risk_score) THEN risk_score END) AS risk FROM txn
  WHERE sending_address IS NOT NULL GROUP BY sending_address)
SELECT w.receiving_address, count(*) AS senders, sum(w.w) AS inflow_rows,
       sum(w.w * s.risk) / sum(CASE WHEN s.risk IS NOT NULL THEN w.w END) AS inherited_risk
FROM weights AS w LEFT JOIN senders AS s ON w.sending_address = s.sending_address
GROUP BY w.receiving_address"""

REGION_RISK_TREND_SQL = """SELECT location_region,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER)) AS DATE) AS month,
       count(*) AS txn_count,
       avg(CASE WHEN NOT isnan(risk_score) THEN risk_score END) AS avg_risk_score
FROM txn WHERE timestamp BETWEEN 0 AND 253402300799
GROUP BY 1, 2"""

SENDER_BURST_ALERTS_SQL = """WITH hourly AS (
  SELECT sending_address, make_timestamp(CAST(floor(timestamp / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start,
         count(*) AS txn_count
  FROM txn WHERE sending_address IS NOT NULL AND timestamp BETWEEN 0 AND 253402300799
  GROUP BY 1, 2),
usual AS (SELECT sending_address, avg(txn_count) AS usual_rate, count(*) AS active_hours FROM hourly GROUP BY 1)
SELECT h.sending_address, h.hour_start, h.txn_count, u.usual_rate, u.active_hours
FROM hourly AS h JOIN usual AS u ON h.sending_address = u.sending_address
WHERE h.txn_count >= 5 AND h.txn_count >= 3.0 * u.usual_rate AND u.active_hours > 1"""

RECEIVER_SALE_VELOCITY_SQL = """WITH daily AS (
  SELECT receiving_address, timestamp // 86400 AS day_no, count(*) AS sales FROM txn
  WHERE transaction_type = 'sale' AND receiving_address IS NOT NULL AND timestamp BETWEEN 0 AND 253402300799
  GROUP BY ALL)
SELECT receiving_address, DATE '1970-01-01' + CAST(day_no AS INTEGER) AS day,
       CAST(sum(sales) OVER (PARTITION BY receiving_address ORDER BY day_no
                             RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS DOUBLE) / 7 AS sales_per_day,
       CAST(coalesce(sum(sales) OVER (PARTITION BY receiving_address ORDER BY day_no
                                      RANGE BETWEEN 13 PRECEDING AND 7 PRECEDING), 0) AS DOUBLE) / 7 AS previous_sales_per_day
FROM daily"""

_RISK_ATTRIBUTES = ", ".join(analytics.RISK_ATTRIBUTES)
HIGH_RISK_ATTRIBUTE_COMBINATIONS_SQL = f"""WITH labelled AS (
  SELECT *, CAST(anomaly = 'high_risk' AS INTEGER) AS high FROM txn WHERE anomaly IN ('low_risk', 'moderate_risk', 'high_risk'))
SELECT {_RISK_ATTRIBUTES}, count(*) AS row_count, avg(high) AS high_risk_share,
       avg(high) / nullif((SELECT avg(high) FROM labelled), 0) AS lift
FROM labelled GROUP BY CUBE ({_RISK_ATTRIBUTES})
HAVING GROUPING({_RISK_ATTRIBUTES}) < 31
   AND {" AND ".join(f"(GROUPING({c}) = 1 OR {c} IS NOT NULL)" for c in analytics.RISK_ATTRIBUTES)}"""
