"""Rebuilding the live table, withdrawing drops, stored check counts, the report history and
restated revenue. All rows are made up for the tests, but for those of the test tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from orderlake.plans.partial_validation import VALIDATE_CHANGED_PARTITIONS_SQL, validate_changed_partitions
from orderlake.plans.report_history import (
    QUALITY_REPORT_HISTORY_SQL,
    failure_streaks,
    history_table,
    monthly_trend,
    quality_report_history_write,
    record_reports,
)
from orderlake.plans.restatements import restated_revenue, revenue_restatements, revenue_restatements_sql
from orderlake.schemas import QUALITY_REPORT_SCHEMA
from tests.compare import assert_same
from tests.conftest import duck
from tests.test_publish import raw_rows


def test_partial_validation_matches_whole_validation(spark, sf_small):
    assert_same(validate_changed_partitions(spark, sf_small), duck(sf_small, VALIDATE_CHANGED_PARTITIONS_SQL))


def test_report_history_keeps_other_months(spark, sf_small, tmp_path):
    assert_same(quality_report_history_write(spark, sf_small), duck(sf_small, QUALITY_REPORT_HISTORY_SQL))
    history = history_table(spark, str(tmp_path / "history"), f"history_{abs(hash(str(tmp_path))) % 10**8}")

    def report(stamp, success):
        check = ("ExpectColumnValuesToBeUnique", "order_id", "critical", success, (5, 0, 0 if success else 2, 0.0, None, []))
        return spark.createDataFrame([(stamp, "t", 5, success, [check])], QUALITY_REPORT_SCHEMA)

    record_reports(history, report("20260105T021000Z", True), str(tmp_path / "a"))
    january = os.listdir(f"{history.path}/month=2026-01")
    record_reports(history, report("20260205T021000Z", True), str(tmp_path / "b"))
    record_reports(history, report("20260206T021000Z", False), str(tmp_path / "c"))
    rows = record_reports(history, report("20260205T021000Z", False), str(tmp_path / "d"))
    assert sorted((r["timestamp_utc"], r["success"]) for r in rows.collect()) == [
        ("20260105T021000Z", True), ("20260205T021000Z", False), ("20260206T021000Z", False)]
    assert january == os.listdir(f"{history.path}/month=2026-01")
    assert failure_streaks(rows).first()["current_streak"] == 2
    assert {r["month"]: r["failures"] for r in monthly_trend(rows).collect()} == {"2026-01": 0, "2026-02": 2}


def test_restated_revenue_by_hand(spark):
    files = spark.createDataFrame(
        [("early", dt.datetime(2026, 1, 20)), ("at_run", dt.datetime(2026, 2, 1, 2)), ("late", dt.datetime(2026, 2, 1, 2, 0, 1))],
        "source_file string, arrived_at timestamp")
    drops = raw_rows(spark, [
        ("same", "2026-01-05 10:00:00", 1, "early"), ("same", "2026-01-05 10:00:00", 1, "late"),
        ("changed", "2026-01-05 10:00:00", 1, "at_run"), ("changed", "2026-01-05 10:00:00", 3, "late"),
        ("moved", "2026-01-05 10:00:00", 1, "early"), ("moved", "2026-02-05 10:00:00", 1, "late"),
        ("new", "2026-01-05 10:00:00", 1, "late"), ("lost", "2026-01-05 10:00:00", 1, "unlisted"), (None, "2026-01-05 10:00:00", 1, "early")])
    got = {r["month"]: tuple(r)[4:] for r in restated_revenue(drops, files).collect()}
    assert {m: tuple(float(v) if v is not None else None for v in r) for m, r in got.items()} == {
        1: (3, 3, 30, 50, 1, 1, 1), 2: (1, 1, 10, 10, 0, 0, 0)}


def test_restated_revenue_matches_monthly_rebuilds(spark, sf_small):
    months = [r[0] for r in duck(sf_small, "SELECT DISTINCT substr(date, 1, 7) || '-01' FROM order_drops").rows]
    earlier = {f"{y}-{m:02d}-01" for y in range(2024, 2028) for m in range(1, 13)}
    assert_same(revenue_restatements(spark, sf_small), duck(sf_small, revenue_restatements_sql(sorted(earlier | set(months)))))
