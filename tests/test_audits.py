"""Raw-zone and file audits against their DuckDB statements, on the regular and the odd
tables (nulls, repeated rows and keys)."""

from __future__ import annotations

import os

import pytest

from orderlake.plans import audits, files
from tests.compare import assert_same
from tests.conftest import duck

CASES = [
    (audits.dedup_audit, audits.DEDUP_AUDIT_SQL),
    (audits.defect_rates_by_store_day, audits.DEFECT_RATES_BY_STORE_DAY_SQL),
    (audits.product_name_variants, audits.PRODUCT_NAME_VARIANTS_SQL),
    (audits.column_profile, audits.COLUMN_PROFILE_SQL),
    (audits.normalize_currency, audits.NORMALIZE_CURRENCY_SQL),
    (audits.parse_order_dates, audits.PARSE_ORDER_DATES_SQL),
    (audits.coerce_price, audits.COERCE_PRICE_SQL),
    (audits.resent_orders, audits.RESENT_ORDERS_SQL),
    (audits.discover_partitions, audits.DISCOVER_PARTITIONS_SQL),
    (files.drop_file_reconciliation, files.DROP_FILE_RECONCILIATION_SQL),
    (files.late_arriving_files, files.LATE_ARRIVING_FILES_SQL),
    (files.store_arrival_sla, files.STORE_ARRIVAL_SLA_SQL),
    (files.bookmark_anomalies, files.BOOKMARK_ANOMALIES_SQL),
    (files.pending_files, files.PENDING_FILES_SQL),
    (files.retry_file_detection, files.RETRY_FILE_DETECTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_audit_matches_sql(spark, data_dir, folder, query, sql):
    root = os.path.join(data_dir, folder)
    assert_same(query(spark, root), duck(root, sql))


def test_preview_returns_rows_of_the_table(spark, sf_small):
    rows = audits.preview_table(spark, sf_small)
    assert rows.count() == 10
    from orderlake.sources.tables import OrderLake

    assert rows.exceptAll(OrderLake(spark, sf_small).order_drops).count() == 0


def test_curated_preview_returns_rows_of_the_table(spark, sf_small):
    from orderlake.sources.tables import OrderLake

    rows = audits.preview_curated_table(spark, sf_small).collect()
    assert len(rows) == 10
    found = spark.createDataFrame(rows, audits.preview_curated_table(spark, sf_small).schema)
    assert found.exceptAll(OrderLake(spark, sf_small).published_orders.select(*found.columns)).count() == 0


def test_discovered_partitions_can_be_queried_by_name(spark, sf_small):
    rows = audits.discover_partitions(spark, sf_small).count()
    assert spark.sql("SELECT DISTINCT region, date FROM orderlake_raw_drops").count() == rows


def test_arrival_report_of_hand_worked_files(spark, tmp_path):
    import datetime as dt

    # Made up for the test: store A has files 1, 2 and 4 hours late and one in time.
    at = lambda hour: dt.datetime(2026, 3, 2, hour)
    spark.createDataFrame(
        [("A", "2026-03-01", at(3)), ("A", "2026-03-01", at(4)), ("A", "2026-03-01", at(6)), ("A", "2026-03-01", at(2)),
         ("B", "2026-03-01", at(1)), ("B", "2026-02-30", at(9))],
        "store_id string, drop_date string, arrived_at timestamp").write.parquet(str(tmp_path / "drop_files.parquet"))
    got = sorted(map(tuple, files.store_arrival_sla(spark, str(tmp_path)).collect()))
    assert got == [("A", "2026-03", 4, 3, 0.75, 2.0), ("B", "2026-03", 1, 0, 0.0, None)]


def test_retry_detection_finds_an_identical_reupload(spark, tmp_path, sf_small):
    import pandas as pd
    import pyarrow.parquet as pq

    from orderlake.sources.tables import table_path

    # Made up for the test: a copy of the small tables where one file is uploaded again,
    # unchanged, a day later.
    drops = pq.read_table(table_path(sf_small, "order_drops")).to_pandas()
    manifest = pq.read_table(table_path(sf_small, "drop_files")).to_pandas()
    first = drops["source_file"].iloc[0]
    again = drops[drops["source_file"] == first].assign(source_file=first + ".again")
    row = manifest[manifest["source_file"] == first].copy()
    row["source_file"] = first + ".again"
    row["arrived_at"] = row["arrived_at"] + pd.Timedelta(days=1)
    root = str(tmp_path)
    pd.concat([drops, again]).to_parquet(table_path(root, "order_drops"))
    pd.concat([manifest, row]).to_parquet(table_path(root, "drop_files"), coerce_timestamps="us")
    got = [tuple(r) for r in files.retry_file_detection(spark, root).collect()]
    assert (first + ".again", first, len(again)) in got


def test_resent_orders_shuffle_no_whole_rows(spark, data_dir):
    plan = audits.resent_orders(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert grouped and not any("product_name" in line for line in grouped)


def test_row_digest_tells_nulls_and_borders_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("", "ab"), (None, "ab"), ("-", "ab"), ("ab", None), ("a", "b")]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(audits.row_digest(["x", "y"])).distinct().count() == 6
