"""Publishing semantics on small tables built here: partition replacement, incremental
merges, the gate and restarts."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from orderlake.operators.merging import merge_by_key, replace_partitions, upsert_changes
from orderlake.schemas import RAW_COLUMNS


def raw_rows(spark, rows):
    """Raw drops made up for the test; rows are (order_id, order_date, quantity, file)."""
    data = []
    for oid, when, qty, src in rows:
        region = "US"
        rec = dict.fromkeys(RAW_COLUMNS)
        rec.update(order_id=oid, order_date=when, quantity=qty, unit_price="10.00", currency="USD",
                   region=region, date=when[:10] if when else "2026-01-01")
        data.append(tuple(rec[c] for c in RAW_COLUMNS) + (src,))
    schema = ", ".join(f"{c} {'bigint' if c == 'quantity' else 'string'}" for c in RAW_COLUMNS)
    return spark.createDataFrame(data, schema + ", source_file string")


def manifest(spark, files):
    base = dt.datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(f, base + dt.timedelta(days=i)) for i, f in enumerate(files)], "source_file string, arrived_at timestamp")


def ids_by_month(df):
    return sorted(((r["order_id"], r["month"]) for r in df.collect()), key=repr)


class Stopped(Exception):
    """Stands for a process that ends in the middle of a replacement."""


def test_merge_and_replace_operators(spark):
    cols = "order_id string, v string, region string, year int, month int"
    old = spark.createDataFrame([("a", "1", "US", 2026, 1), ("b", "1", "US", 2026, 1),
                                 ("c", "1", "US", None, None)], cols)
    new = spark.createDataFrame([("a", "2", "US", 2026, 2), ("d", "2", "US", None, None)], cols)
    merged = sorted(tuple(r) for r in merge_by_key(old, new).collect())
    assert merged == [("a", "2", "US", 2026, 2), ("b", "1", "US", 2026, 1),
                      ("c", "1", "US", None, None), ("d", "2", "US", None, None)]
    replaced = sorted(tuple(r) for r in replace_partitions(old, new).collect())
    assert replaced == [("a", "1", "US", 2026, 1), ("a", "2", "US", 2026, 2), ("b", "1", "US", 2026, 1),
                        ("d", "2", "US", None, None)]


def test_upsert_change_tags(spark):
    cols = "order_id string, v double"
    target = spark.createDataFrame([("a", 1.0), ("b", float("nan")), ("c", 1.0), ("c", 2.0), (None, 1.0)], cols)
    incoming = spark.createDataFrame([("a", 1.0), ("b", float("nan")), ("c", 1.0), ("d", 1.0)], cols)
    got = sorted((r["order_id"] or "", r["change"]) for r in upsert_changes(target, incoming).collect())
    assert got == [("", "kept"), ("a", "unchanged"), ("b", "unchanged"), ("c", "updated"), ("d", "inserted")]


def test_upsert_shuffles_each_side_once(spark):
    from orderlake.operators.cleaning import dedup_any

    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        rows = spark.range(100).selectExpr("string(id) AS order_id", "double(id) AS v")
        plan = upsert_changes(rows, dedup_any(rows))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_partition_filter_edge_cases(spark):
    from orderlake.operators.merging import rows_in, rows_outside

    cols = "order_id string, region string, year int, month int"
    # Made-up region codes, including one with a slash and spaces.
    df = spark.createDataFrame([("a", "US", 2026, 1), ("b", "US", None, None), ("c", "U S/1", 2026, 1),
                                ("d", "US", 2026, None)], cols)
    assert rows_in(df, []).count() == 0 and rows_outside(df, []).count() == 4
    pick = [{"region": "US", "year": None, "month": None}, {"region": "U S/1", "year": 2026, "month": 1}]
    assert sorted(r[0] for r in rows_in(df, pick).collect()) == ["b", "c"]
    assert sorted(r[0] for r in rows_outside(df, pick).collect()) == ["a", "d"]
