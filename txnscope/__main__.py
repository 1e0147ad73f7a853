"""Run one job from the command line.

    python -m txnscope list
    python -m txnscope run <job> <data_dir> [--out FOLDER] [--format parquet|csv] [--show N]
                                         [--warehouse FOLDER] [--overwrite] [--keep-watching]

``<job>`` is a function name from ``txnscope.plans`` (see ``list``).  The
result is written to ``--out`` (a new folder) or shown.  Under spark-submit
the cluster's session settings apply; otherwise a local session is started.
Jobs that write tables keep them in the database ``txnscope`` under ``--warehouse``;
``--overwrite`` replaces what the tables held.  ``--keep-watching`` makes ``watch_csv_folder``
go on looking for new files.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from txnscope.plans import checks, feeds, graphs, loads, lookups, models, profiling, reports, scans, trusted, watching
from txnscope.sources.tables import Warehouse

MODULES = (reports, checks, loads, watching, trusted, feeds, lookups, scans, profiling, graphs, models)


def jobs() -> dict:
    """Every job function of the form (spark, input folder) -> DataFrame, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            if list(inspect.signature(fn).parameters)[:2] in (["spark", "data_dir"], ["spark", "csv_folder"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="txnscope", description="Run a txnscope job.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="new folder for the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--warehouse", help="folder of the tables to write to; by default a new one for each run")
    run.add_argument("--overwrite", action="store_true", help="replace the tables' rows instead of appending")
    run.add_argument("--keep-watching", action="store_true", help="go on looking for new files until stopped")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    takes = inspect.signature(available[args.job]).parameters
    for option in ("warehouse", "overwrite", "keep_watching"):
        if getattr(args, option) and option not in takes:
            parser.error(f"{args.job} does not take --{option.replace('_', '-')}")
    spark = SparkSession.getActiveSession()
    if spark is None:
        from txnscope.session import local_session

        spark = local_session()
    options = {option: True for option in ("overwrite", "keep_watching") if getattr(args, option)}
    if args.warehouse:
        options["warehouse"] = Warehouse(spark, args.warehouse, database="txnscope")
    result = available[args.job](spark, args.data_dir, **options)
    if args.out and args.format == "csv":
        from txnscope.sources.tables import export_csv

        export_csv(result, args.out)
    elif args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
