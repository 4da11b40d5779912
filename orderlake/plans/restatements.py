"""How reported revenue changed since it was first reported.

A month is first reported by the daily run at 02:00 UTC on the first day of the next month,
from the files that had arrived by then. Later files add orders, move them to other months and
currencies, or change their totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.money import sum_cents
from orderlake.operators.cleaning import CONTENT, clean, keep_latest, with_content_hash
from orderlake.plans.rebuild import REBUILT_ORDERS_SQL, raw_drops
from orderlake.sources.tables import OrderLake

GROUP = ["region", "year", "month", "currency_clean"]
RUN_HOUR = 2


def restated_revenue(drops: DataFrame, files: DataFrame, run_hour: int = RUN_HOUR) -> DataFrame:
    """Orders and revenue per region, month and currency at first and now, with the orders
    added, gone and changed in between.

    All months are judged in one pass: a version of an order was known when its own month was
    first reported if it had arrived and the next version had not. Files without a known
    arrival and orders without an id or a readable date are left out.
    """
    arrivals = files.select("source_file", "arrived_at")
    sent = with_content_hash(drops.where(F.col("order_id").isNotNull())).join(arrivals, "source_file")
    # One version per order and file, chosen before versions are compared.
    versions = clean(keep_latest(sent, ["order_id", "source_file"], [F.desc_nulls_last("arrived_at"), F.col(CONTENT)]),
                     keep=["source_file", "arrived_at"])
    by_arrival = Window.partitionBy("order_id").orderBy(F.asc_nulls_first("arrived_at"), "source_file")
    report = F.timestamp_add("HOUR", F.lit(run_hour), F.timestamp_add("MONTH", F.lit(1), F.date_trunc("month", "order_date_parsed")))
    judged = versions.select(
        "order_id", *GROUP, "line_total", "arrived_at", report.alias("report"),
        F.lead("arrived_at").over(by_arrival).alias("next_arrival"),
        F.lead(F.lit(True), 1, False).over(by_arrival).alias("replaced"))
    first = F.coalesce((F.col("arrived_at") <= F.col("report")) & (~F.col("replaced") | (F.col("next_arrival") > F.col("report"))), F.lit(False))
    judged = judged.where(F.col("year").isNotNull()).select("*", first.alias("first"), (~F.col("replaced")).alias("current")).where("first OR current")

    def side(name: str):
        return F.max(F.when(F.col(name), F.struct("line_total"))).alias(name)

    orders = judged.groupBy("order_id", *GROUP).agg(side("first"), side("current"))
    then, now = F.col("first"), F.col("current")
    return orders.groupBy(*GROUP).agg(
        F.count(then).alias("first_orders"), F.count(now).alias("current_orders"),
        sum_cents(then["line_total"]).alias("first_revenue"), sum_cents(now["line_total"]).alias("current_revenue"),
        F.count_if(then.isNull()).alias("added_orders"), F.count_if(now.isNull()).alias("gone_orders"),
        F.count_if(then.isNotNull() & now.isNotNull() & ~then["line_total"].eqNullSafe(now["line_total"])).alias("changed_orders"))


def revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Each month's revenue as first reported and as known now, per region and currency."""
    lake = OrderLake(spark, root)
    return restated_revenue(raw_drops(lake), lake.drop_files)


def _rebuilt_by(limit: str) -> str:
    known = f"SELECT * FROM drop_files WHERE arrived_at <= {limit}"
    return f"""WITH order_drops AS (SELECT * FROM order_drops WHERE order_id IS NOT NULL AND source_file IN (SELECT source_file FROM ({known})))
      {REBUILT_ORDERS_SQL.strip().replace("WITH arrived", ", arrived", 1)}"""


def revenue_restatements_sql(months: list[str]) -> str:
    """DuckDB statement of the same figures that rebuilds the orders anew for each of ``months``
    (``yyyy-MM-01``), as every month's first report did."""
    first = " UNION ALL ".join(
        f"""SELECT * FROM ({_rebuilt_by(f"TIMESTAMP '{m}' + INTERVAL 1 MONTH + INTERVAL 2 HOUR")}) WHERE date_trunc('month', order_date_parsed) = DATE '{m}'"""
        for m in months)
    money = "CAST(sum(CASE WHEN isfinite({0}.line_total) THEN CAST({0}.line_total AS DECIMAL(18,2)) END) AS DECIMAL(18,2))"
    return f"""
WITH f AS ({first}),
c AS (SELECT * FROM ({_rebuilt_by("TIMESTAMP '9999-01-01'")}) WHERE order_date_parsed IS NOT NULL)
SELECT coalesce(f.region, c.region) AS region, coalesce(f.year, c.year) AS year, coalesce(f.month, c.month) AS month,
  coalesce(f.currency_clean, c.currency_clean) AS currency_clean,
  count(f.order_id) AS first_orders, count(c.order_id) AS current_orders, {money.format("f")} AS first_revenue, {money.format("c")} AS current_revenue,
  count_if(f.order_id IS NULL) AS added_orders, count_if(c.order_id IS NULL) AS gone_orders,
  count_if(f.order_id IS NOT NULL AND c.order_id IS NOT NULL AND f.line_total IS DISTINCT FROM c.line_total) AS changed_orders
FROM f FULL JOIN c ON f.order_id = c.order_id AND f.region IS NOT DISTINCT FROM c.region AND f.year = c.year AND f.month = c.month
  AND f.currency_clean IS NOT DISTINCT FROM c.currency_clean
GROUP BY ALL
"""
