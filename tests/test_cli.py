"""The command-line entry point."""

from __future__ import annotations

from orderlake.__main__ import main


def test_runs_a_job_and_saves_it(spark, sf_small, tmp_path):
    out = str(tmp_path / "revenue")
    assert main(["revenue_by_region_month_currency", "--root", sf_small, "--output", out], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
