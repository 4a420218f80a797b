"""The command-line runner lists jobs and writes a job's result."""

import os

from strata.__main__ import jobs, main

from .conftest import data_root


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "people_layers_refresh" in names and "user_spend_rank" in names
    assert {"people_daily_merges", "people_match_persons", "shop_late_files_refresh", "keyed_tables_publish"} <= set(names)
    assert set(names) == set(jobs())


def test_runs_a_job_into_parquet(spark, scratch):
    out = f"{scratch}/mode"
    assert main(["category_code_mode", os.path.join(data_root(), "sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["category_code", "row_count"]
