"""Approximate reports and samples over the rebuilt orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import is_finite
from orderlake.operators.sketches import approx_distinct, approx_quantiles, bernoulli_sample, heavy_hitters
from orderlake.plans.rebuild import curated_from_raw


def distinct_customers_approx(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers per region and order month (HyperLogLog++)."""
    rows = curated_from_raw(spark, root).where(F.col("customer_id").isNotNull())
    return approx_distinct(rows, ["region", "year", "month"], "customer_id").withColumnRenamed(
        "customer_id_estimate", "customers_estimate")


def line_total_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finite line totals per currency."""
    rows = curated_from_raw(spark, root).where(
        F.col("currency_clean").isNotNull() & is_finite("line_total"))
    return approx_quantiles(rows, ["currency_clean"], "line_total", [0.5, 0.9, 0.99])


def heavy_hitter_products_approx(spark: SparkSession, root: str) -> DataFrame:
    """Products with about 1% or more of their region's orders."""
    rows = curated_from_raw(spark, root).where(F.col("product_id").isNotNull())
    return heavy_hitters(rows, ["region"], "product_id", 0.01)


def stratified_sample(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A repeatable ~1% sample of cleaned orders, drawn independently in every region."""
    return bernoulli_sample(curated_from_raw(spark, root), "order_id", fraction, seed)
