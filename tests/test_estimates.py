"""Approximate reports held to their error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.functions.money import is_finite
from orderlake.plans import estimates
from orderlake.plans.rebuild import curated_from_raw


def test_distinct_customers_within_bounds(spark, sf_mid):
    rows = curated_from_raw(spark, sf_mid).where(F.col("customer_id").isNotNull())
    exact = rows.groupBy("region", "year", "month").agg(
        F.count(F.lit(1)).alias("rows_x"), F.count_distinct("customer_id").alias("exact"))
    got = estimates.distinct_customers_approx(spark, sf_mid)
    keys = ["region", "year", "month"]
    joined = got.alias("g").join(
        exact.alias("e"), [F.col(f"g.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys], "full").collect()
    assert joined
    for r in joined:
        assert r["rows"] == r["rows_x"]
        err = abs(r["customers_estimate"] - r["exact"])
        assert err <= (2 if r["exact"] < 40 else 0.05 * r["exact"]), r


def test_quantiles_within_one_percent_of_rank(spark, sf_mid):
    rows = curated_from_raw(spark, sf_mid).where(
        F.col("currency_clean").isNotNull() & is_finite("line_total"))
    got = {r["currency_clean"]: r for r in estimates.line_total_quantiles_approx(spark, sf_mid).collect()}
    values = {}
    for r in rows.select("currency_clean", "line_total").collect():
        values.setdefault(r[0], []).append(r[1])
    for cur, vals in values.items():
        vals.sort()
        n = len(vals)
        g = got[cur]
        assert g["n"] == n and g["p50"] <= g["p90"] <= g["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = next(i for i, v in enumerate(vals) if v == g[col]) + 1
            hi = max(i for i, v in enumerate(vals) if v == g[col]) + 1
            target = q * n
            assert min(abs(lo - target), abs(hi - target)) <= 0.01 * n + 1 or lo <= target <= hi, (cur, col)


def test_heavy_hitters_include_and_exclude(spark, sf_mid):
    rows = curated_from_raw(spark, sf_mid).where(F.col("product_id").isNotNull())
    exact = rows.groupBy("region", "product_id").count().withColumn(
        "share", F.col("count") / F.sum("count").over(Window.partitionBy("region"))).collect()
    got = {(r["region"], r["product_id"]): r for r in estimates.heavy_hitter_products_approx(spark, sf_mid).collect()}
    totals = {}
    for r in exact:
        totals[r["region"]] = totals.get(r["region"], 0) + r["count"]
    for r in exact:
        key = (r["region"], r["product_id"])
        if r["share"] >= 0.012:
            assert key in got
        if r["share"] < 0.008:
            assert key not in got
        if key in got:
            assert abs(got[key]["orders_estimate"] - r["count"]) <= 0.001 * totals[r["region"]]


def test_sample_size_and_repeatability(spark, sf_mid):
    sample = estimates.stratified_sample(spark, sf_mid)
    counts = dict(sample.groupBy("region").count().collect())
    sizes = dict(curated_from_raw(spark, sf_mid).groupBy("region").count().collect())
    for region, n in sizes.items():
        expected = 0.01 * n
        assert abs(counts.get(region, 0) - expected) <= 3 * math.sqrt(expected) + 1, region
    again = estimates.stratified_sample(spark, sf_mid)
    assert sorted(r[0] or "" for r in sample.select("order_id").collect()) == \
        sorted(r[0] or "" for r in again.select("order_id").collect())
    assert sample.count() == sample.select("order_id").distinct().count()
