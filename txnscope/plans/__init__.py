"""Whole jobs: each takes a SparkSession and the folder holding the input tables.

Input tables are Parquet files named ``<folder>/<table>.parquet``:
``txn`` (processed transactions), ``txn_lines`` (lines of landed files),
``landing_files`` (one row per landed file) and ``domain_values`` (allowed
values of categorical columns).  Jobs that write tables put them in a fresh
warehouse under the session's shared checkpoint folder unless one is given.
"""
