"""The command line lists every job and runs one into a new folder."""

import pytest

from txnscope.__main__ import jobs, main
from txnscope.session import work_folder


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("top_latest_sales", "quality_report", "eda_profile", "wallet_pagerank"):
        assert name in out
    assert len(jobs()) == len(out.strip().splitlines())


def test_runs_a_job_into_a_folder(spark, sf001):
    folder = work_folder(spark, "cli-test")
    assert main(["run", "region_risk_ranking", sf001, "--out", folder]) == 0
    assert spark.read.parquet(folder).columns == ["location_region", "avg_risk_score"]


def test_options_that_a_job_does_not_take_are_refused(capsys):
    with pytest.raises(SystemExit):
        main(["run", "sales_only", "unused", "--overwrite"])
    assert "does not take --overwrite" in capsys.readouterr().err
