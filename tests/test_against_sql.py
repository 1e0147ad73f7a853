"""Every job whose result SQL can state is compared with that SQL run by DuckDB."""

import pytest

from txnscope.plans import checks, feeds, graphs, loads, lookups, models, profiling, reports, scans, trusted
from txnscope.testing import duckdb_rows, normalized, same_bag

CASES = [
    (reports.top_latest_sales, reports.TOP_LATEST_SALES_SQL, True),
    (reports.region_risk_ranking, reports.REGION_RISK_RANKING_SQL, True),
    (reports.quality_report, reports.QUALITY_REPORT_SQL, False),
    (reports.latest_sale_per_receiver, reports.LATEST_SALE_PER_RECEIVER_SQL, False),
    (reports.sale_recency_rank, reports.SALE_RECENCY_RANK_SQL, False),
    (reports.sales_only, reports.SALES_ONLY_SQL, False),
    (reports.largest_sales, reports.LARGEST_SALES_SQL, False),
    (reports.top_latest_sales_per_region, reports.TOP_LATEST_SALES_PER_REGION_SQL, False),
    (reports.latest_transaction_per_sender, reports.LATEST_TRANSACTION_PER_SENDER_SQL, False),
    (reports.region_risk_by_type, reports.REGION_RISK_BY_TYPE_SQL, False),
    (reports.anomaly_mix_by_region, reports.ANOMALY_MIX_BY_REGION_SQL, False),
    (reports.ip_prefix_risk, reports.IP_PREFIX_RISK_SQL, False),
    (reports.receiver_activity_summary, reports.RECEIVER_ACTIVITY_SUMMARY_SQL, False),
    (reports.sender_receiver_pair_volume, reports.SENDER_RECEIVER_PAIR_VOLUME_SQL, False),
    (reports.daily_volume_by_type, reports.DAILY_VOLUME_BY_TYPE_SQL, False),
    (reports.risk_score_histogram, reports.RISK_SCORE_HISTOGRAM_SQL, False),
    (reports.amount_outliers_by_type, reports.AMOUNT_OUTLIERS_BY_TYPE_SQL, False),
    (reports.sale_gap_per_receiver, reports.SALE_GAP_PER_RECEIVER_SQL, False),
    (reports.running_amount_per_receiver, reports.RUNNING_AMOUNT_PER_RECEIVER_SQL, False),
    (reports.approx_heavy_receivers, reports.APPROX_HEAVY_RECEIVERS_SQL, False),
    (reports.receiver_risk_profile, reports.RECEIVER_RISK_PROFILE_SQL, False),
    (reports.wallet_risk_propagation, reports.WALLET_RISK_PROPAGATION_SQL, False),
    (reports.region_risk_trend, reports.REGION_RISK_TREND_SQL, False),
    (reports.sender_burst_alerts, reports.SENDER_BURST_ALERTS_SQL, False),
    (checks.quarantine_summary_per_file, checks.QUARANTINE_SUMMARY_PER_FILE_SQL, False),
    (checks.file_arrival_delay, checks.FILE_ARRIVAL_DELAY_SQL, False),
    (checks.invalid_region_rows, checks.INVALID_REGION_ROWS_SQL, False),
    (checks.domain_violations_by_column, checks.DOMAIN_VIOLATIONS_BY_COLUMN_SQL, False),
    (checks.duplicate_row_report, checks.DUPLICATE_ROW_REPORT_SQL, False),
    (checks.dedupe_processed, checks.DEDUPE_PROCESSED_SQL, False),
    (checks.timestamp_unit_check, checks.TIMESTAMP_UNIT_CHECK_SQL, False),
    (checks.address_format_check, checks.ADDRESS_FORMAT_CHECK_SQL, False),
    (checks.field_count_histogram, checks.FIELD_COUNT_HISTOGRAM_SQL, False),
    (checks.numeric_parse_failures, checks.NUMERIC_PARSE_FAILURES_SQL, False),
    (checks.quality_report_per_file, checks.QUALITY_REPORT_PER_FILE_SQL, False),
    (checks.late_rows_per_file, checks.LATE_ROWS_PER_FILE_SQL, False),
    (checks.reconcile_files_to_lines, checks.RECONCILE_FILES_TO_LINES_SQL, False),
    (checks.header_check, checks.HEADER_CHECK_SQL, False),
    (checks.flag_resent_files, checks.FLAG_RESENT_FILES_SQL, False),
    (checks.quarantine_bad_lines, checks.QUARANTINE_BAD_LINES_SQL, False),
    (reports.receiver_sale_velocity, reports.RECEIVER_SALE_VELOCITY_SQL, False),
    (reports.high_risk_attribute_combinations, reports.HIGH_RISK_ATTRIBUTE_COMBINATIONS_SQL, False),
    (checks.repair_processed_values, checks.REPAIR_PROCESSED_VALUES_SQL, False),
    (checks.trace_repeats_to_source, checks.TRACE_REPEATS_TO_SOURCE_SQL, False),
    (graphs.illicit_fund_tracing, graphs.ILLICIT_FUND_TRACING_SQL, False),
    (loads.results_history_by_load_month, loads.RESULTS_HISTORY_BY_LOAD_MONTH_SQL, False),
    (loads.ingest_landed_files, loads.INGEST_LANDED_FILES_SQL, False),
    (loads.ingest_and_report, loads.INGEST_AND_REPORT_SQL, False),
    (loads.end_to_end_run, loads.END_TO_END_RUN_SQL, True),
    (loads.append_twice, loads.APPEND_TWICE_SQL, False),
    (loads.overwrite_reload, loads.OVERWRITE_RELOAD_SQL, False),
    (loads.csv_export_round_trip, loads.CSV_EXPORT_ROUND_TRIP_SQL, False),
    (loads.ingest_skipping_resent_files, loads.INGEST_SKIPPING_RESENT_FILES_SQL, False),
    (loads.backfill_arrival_window, loads.BACKFILL_ARRIVAL_WINDOW_SQL, False),
    (scans.typed_delimited_scan, scans.TYPED_DELIMITED_SCAN_SQL, False),
    (scans.csv_dialect_scan, scans.CSV_DIALECT_SCAN_SQL, False),
    (scans.inferred_schema_scan, scans.INFERRED_SCHEMA_SCAN_SQL, False),
    (profiling.null_counts, profiling.NULL_COUNTS_SQL, True),
    (profiling.table_shape, profiling.TABLE_SHAPE_SQL, False),
    (profiling.column_info, profiling.COLUMN_INFO_SQL, False),
    (profiling.head_sample, profiling.HEAD_SAMPLE_SQL, False),
    (profiling.distinct_regions_first_seen, profiling.DISTINCT_REGIONS_FIRST_SEEN_SQL, True),
    (profiling.eda_profile, profiling.EDA_PROFILE_SQL, False),
    (trusted.load_trusted_files, trusted.LOAD_TRUSTED_FILES_SQL, False),
    (lookups.wallet_statement, lookups.WALLET_STATEMENT_SQL, False),
    (graphs.wallet_connected_components, graphs.WALLET_CONNECTED_COMPONENTS_SQL, False),
    (graphs.linked_sender_wallets, graphs.LINKED_SENDER_WALLETS_SQL, False),
    (models.point_in_time_features, models.POINT_IN_TIME_FEATURES_SQL, False),
    (checks.delivery_drift_report, checks.DELIVERY_DRIFT_REPORT_SQL, False),
    (feeds.latest_sale_change_feed, feeds.LATEST_SALE_CHANGE_FEED_SQL, False),
    (graphs.hops_from_top_receiver, graphs.HOPS_FROM_TOP_RECEIVER_SQL, False),
]


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, request, dataset, job, sql, ordered):
    folder = request.getfixturevalue(dataset)
    df = job(spark, folder)
    got = [tuple(r) for r in df.collect()]
    columns, expected = duckdb_rows(sql, folder)
    assert df.columns == columns
    ok, diff = same_bag(got, expected)
    assert ok, diff
    if ordered:
        assert normalized(got) == normalized(expected)
