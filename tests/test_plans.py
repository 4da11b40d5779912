"""Physical-plan shape: shuffles, Python evaluation, column pruning and partition pruning."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from orderlake.plans import audits, reports
from orderlake.plans.rebuild import clean_orders
from orderlake.sources.lake import read_curated, write_partitioned
from orderlake.sources.tables import OrderLake


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_cleaning_chain_has_one_shuffle_and_no_python(spark, sf_small):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(clean_orders(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "EvalPython" not in text and "ArrowEvalPython" not in text


def test_reports_stay_in_the_jvm_and_dedup_map_side(spark, sf_small):
    text = plan_text(reports.revenue_by_region_month_currency(spark, sf_small))
    assert "EvalPython" not in text
    # The survivor pick runs a partial group limit before its shuffle.
    assert "WindowGroupLimit" in text


def test_scans_read_only_needed_columns(spark, sf_small):
    text = formatted(audits.discover_partitions(spark, sf_small))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert set(f.split(":")[0] for f in schema.split(",")) == {"region", "date", "source_file"}


def test_curated_reads_prune_partitions(spark, sf_small, tmp_path):
    path = str(tmp_path / "orders")
    write_partitioned(OrderLake(spark, sf_small).published_orders, path)
    df = read_curated(spark, path).where((F.col("region") == "US") & (F.col("year") == 2026))
    text = formatted(df)
    assert re.search(r"PartitionFilters: \[[^\]]*region", text)
    assert df.count() == OrderLake(spark, sf_small).published_orders.where(
        (F.col("region") == "US") & (F.col("year") == 2026)).count()


def test_dedup_limits_each_key_before_the_shuffle(spark, sf_small):
    from orderlake.plans.rebuild import curated_from_raw

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(curated_from_raw(spark, sf_small))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    partial = text.index("Partial")
    exchange = text.index("Exchange hashpartitioning(order_id")
    # The plan prints top-down: the partial limit sits below (after) the exchange.
    assert "WindowGroupLimit" in text and partial > exchange


def test_touched_partitions_are_pruned_not_joined(spark, sf_small, tmp_path):
    from orderlake.operators.merging import rows_in, rows_outside

    path = str(tmp_path / "orders")
    write_partitioned(OrderLake(spark, sf_small).published_orders, path)
    live = read_curated(spark, path)
    touched = [{"region": "US", "year": 2026, "month": 1}, {"region": "EU", "year": None, "month": None}]
    inside = rows_in(live, touched)
    text = formatted(inside)
    line = next(x for x in text.splitlines() if x.startswith("PartitionFilters:"))
    assert "concat_ws" in line and (" IN " in line or "INSET" in line)
    assert "Exchange" not in text and "Join" not in text
    assert inside.count() + rows_outside(live, touched).count() == live.count()
    assert inside.count() == live.where(
        ((F.col("region") == "US") & (F.col("year") == 2026) & (F.col("month") == 1))
        | ((F.col("region") == "EU") & F.col("year").isNull())).count()


def test_reports_shuffle_only_columns_they_use(spark, sf_small):
    text = formatted(reports.partition_row_counts(spark, sf_small))
    shuffled = [inputs for inputs, keys in re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]\nArguments: hashpartitioning\(([^,]*)", text) if "order_id" in keys]
    assert shuffled
    for columns in shuffled:
        names = {c.split("#")[0].strip() for c in columns.split(",")}
        assert names <= {"order_id", "customer_id", "order_date", "region", "arrived_at", "source_file", "_content"}
