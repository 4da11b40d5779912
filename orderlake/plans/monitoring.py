"""Watching each store's daily volume against its own recent past."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import OrderLake

# Calendar days before a day that say what is usual.
USUAL_DAYS = 28


def daily_volumes(drops: DataFrame, usual_days: int = USUAL_DAYS) -> DataFrame:
    """One row per store and calendar day from its first to its last, with and without orders.

    Orders are counted per store and day first, so a store's calendar is all that one task
    has to put in order.
    """
    day = F.when(F.col("date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp("date", F.lit("yyyy-MM-dd")).cast("date"))
    sent = drops.select("store_id", day.alias("day"), "order_id").dropna(subset=["store_id", "day"])
    counted = sent.groupBy("store_id", "day").agg(F.count_distinct("order_id").alias("orders"))
    calendar = counted.groupBy("store_id").agg(F.min("day").alias("first"), F.max("day").alias("last")).select(
        "store_id", F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(counted, ["store_id", "day"], "left").fillna(0, ["orders"])

    by_day = Window.partitionBy("store_id").orderBy("day")
    before = F.array_sort(F.collect_list("orders").over(by_day.rowsBetween(-usual_days, -1)))
    half = F.size("before") / 2
    middle = (F.get("before", F.ceil(half).cast("int") - 1) + F.get("before", F.floor(half).cast("int"))) / 2
    number = F.row_number().over(by_day)
    last_sale = F.coalesce(F.max(F.when(F.col("orders") > 0, F.col("number"))).over(by_day), F.lit(0))
    return filled.withColumn("before", before).withColumn("number", number).withColumn("usual_orders", middle).select(
        "store_id", "day", "orders", "usual_orders",
        F.when(F.col("usual_orders") > 0, F.col("orders") / F.col("usual_orders")).alias("ratio"),
        (F.col("number") - last_sale).alias("silent_days"))


def store_volume_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Orders of every store and day against the median of the 28 days before, and how long
    the store has been silent, to catch missing, half-sent and doubled days."""
    return daily_volumes(OrderLake(spark, root).order_drops)


# DuckDB statement of the monitor.
STORE_VOLUME_MONITOR_SQL = """
WITH counted AS (
  SELECT store_id, CAST(TRY_CAST(date AS DATE) AS DATE) AS day, count(DISTINCT order_id) AS orders FROM order_drops
  WHERE store_id IS NOT NULL AND regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL GROUP BY ALL
), calendar AS (
  SELECT store_id, CAST(unnest(generate_series(min(day)::TIMESTAMP, max(day)::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM counted GROUP BY store_id
), filled AS (SELECT store_id, day, coalesce(orders, 0) AS orders FROM calendar LEFT JOIN counted USING (store_id, day)),
judged AS (
  SELECT *, median(orders) OVER (PARTITION BY store_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual_orders,
    max(CASE WHEN orders > 0 THEN day END) OVER (PARTITION BY store_id ORDER BY day) AS last_sale, min(day) OVER (PARTITION BY store_id) AS first
  FROM filled)
SELECT store_id, day, orders, usual_orders, CASE WHEN usual_orders > 0 THEN orders / usual_orders END AS ratio,
  CAST(coalesce(day - last_sale, day - first + 1) AS INTEGER) AS silent_days FROM judged
"""
