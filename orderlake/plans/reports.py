"""Business reports over the rebuilt curated orders.

Each report is one lazy plan over :func:`orderlake.plans.rebuild.curated_from_raw` (or any
curated table passed to the ``*_of`` variant), so Catalyst prunes the columns it does not
need and partial aggregation runs before every shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.money import is_finite, sum_cents
from orderlake.operators.reporting import (
    month_text,
    order_totals,
    share_of_group,
    top_n_per_group,
    units,
)
from orderlake.plans.rebuild import curated_from_raw

# Each sending region's own currency.
REGION_CURRENCY = {"US": "USD", "EU": "EUR", "UK": "GBP", "IN": "INR"}


def revenue_by_region_month_currency_of(orders: DataFrame) -> DataFrame:
    return order_totals(orders, ["region", "year", "month", "currency_clean"])


def revenue_by_region_month_currency(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and revenue per region, order month and currency (all statuses)."""
    return revenue_by_region_month_currency_of(curated_from_raw(spark, root))


def daily_orders_by_region_of(orders: DataFrame) -> DataFrame:
    rows = orders.where(F.col("order_date_parsed").isNotNull()).withColumn(
        "order_day", F.to_date("order_date_parsed"))
    return rows.groupBy("region", "order_day", "currency_clean").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        units().alias("units"),
        sum_cents("line_total").alias("revenue"),
    )


def daily_orders_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Daily orders, distinct customers, units and revenue per region and currency."""
    return daily_orders_by_region_of(curated_from_raw(spark, root))


def top_products_by_revenue_of(orders: DataFrame, n: int = 10) -> DataFrame:
    keys = ["region", "year", "month", "currency_clean"]
    rows = orders.where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
        & F.col("currency_clean").isNotNull() & F.col("product_id").isNotNull())
    per_product = rows.groupBy(*keys, "product_id").agg(
        F.count(F.lit(1)).alias("orders"), sum_cents("line_total").alias("revenue"))
    ranked = top_n_per_group(
        per_product, keys, [F.col("revenue").desc_nulls_last(), F.col("product_id").asc()], n)
    return ranked.select(*keys, "rank", "product_id", "orders", "revenue")


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the most revenue per region, month and currency."""
    return top_products_by_revenue_of(curated_from_raw(spark, root))


def customer_order_summary_of(orders: DataFrame) -> DataFrame:
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("currency_clean").isNotNull())
    return rows.groupBy("customer_id", "currency_clean").agg(
        F.count(F.lit(1)).alias("orders"),
        units().alias("units"),
        sum_cents("line_total").alias("revenue"),
        F.min("order_date_parsed").alias("first_order_at"),
        F.max("order_date_parsed").alias("last_order_at"),
    )


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units, revenue and first/last order time per customer and currency."""
    return customer_order_summary_of(curated_from_raw(spark, root))


def top_customers_of(orders: DataFrame, n: int = 20) -> DataFrame:
    total = orders.select(F.count(F.lit(1))).scalar()
    per_customer = (orders.where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders")))
    top = per_customer.orderBy(F.col("orders").desc(), F.col("customer_id").asc()).limit(n)
    ranked = top_n_per_group(top, [], [F.col("orders").desc(), F.col("customer_id").asc()], n)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "customer_id", "orders",
        (F.col("orders") / total).alias("share"))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The twenty customers with the most orders and their share of all orders."""
    return top_customers_of(curated_from_raw(spark, root))


def payment_method_mix_of(orders: DataFrame) -> DataFrame:
    counts = orders.groupBy("region", "payment_method").agg(F.count(F.lit(1)).alias("orders"))
    return counts.withColumn("share", share_of_group("orders", ["region"]))


def payment_method_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders by payment method per region, missing methods included."""
    return payment_method_mix_of(curated_from_raw(spark, root))


STATUSES = ["completed", "cancelled", "refunded", "pending"]


def status_mix_by_store_month_of(orders: DataFrame) -> DataFrame:
    status = F.lower(F.trim(F.col("status")))
    known = status.isin(*STATUSES)
    return orders.groupBy("store_id", "year", "month").agg(
        F.count(F.lit(1)).alias("orders"),
        *[F.count_if(status == s).alias(s) for s in STATUSES],
        F.count_if(known.isNull() | ~known).alias("other"),
    )


def status_mix_by_store_month(spark: SparkSession, root: str) -> DataFrame:
    """Completed, cancelled, refunded, pending and other orders per store and month."""
    return status_mix_by_store_month_of(curated_from_raw(spark, root))


def refund_rate_by_product_of(orders: DataFrame) -> DataFrame:
    status = F.lower(F.trim(F.col("status")))
    agg = orders.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(status == "refunded").alias("refunded"),
        F.count_if(status == "cancelled").alias("cancelled"),
    )
    return agg.withColumn("refund_rate", F.col("refunded") / F.col("orders")).withColumn(
        "cancel_rate", F.col("cancelled") / F.col("orders"))


def refund_rate_by_product(spark: SparkSession, root: str) -> DataFrame:
    """Refund and cancellation rates per product."""
    return refund_rate_by_product_of(curated_from_raw(spark, root))


def customer_cohorts_of(orders: DataFrame) -> DataFrame:
    rows = orders.where(F.col("customer_id").isNotNull() & F.col("order_date_parsed").isNotNull())
    # One row per customer and active month first; the placeholder account collapses
    # map-side, so the per-customer window below sees at most one row per month.
    active = rows.select("customer_id", month_text(F.col("order_date_parsed")).alias("activity_month")).distinct()
    from pyspark.sql import Window

    with_cohort = active.withColumn(
        "cohort", F.min("activity_month").over(Window.partitionBy("customer_id")))
    counts = with_cohort.groupBy("cohort", "activity_month").agg(
        F.count(F.lit(1)).alias("customers"))

    def month_index(c):
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    return counts.select(
        "cohort", "activity_month",
        (month_index(F.col("activity_month")) - month_index(F.col("cohort"))).cast("int").alias("months_since"),
        "customers",
    )


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Customers per first-order month and later active month."""
    return customer_cohorts_of(curated_from_raw(spark, root))


def price_change_detection_of(orders: DataFrame) -> DataFrame:
    rows = orders.where(
        F.col("product_id").isNotNull() & F.col("currency_clean").isNotNull()
        & is_finite("unit_price"))
    per_price = rows.groupBy("product_id", "currency_clean", "unit_price").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("order_date_parsed").alias("first_seen"),
        F.max("order_date_parsed").alias("last_seen"),
    )
    from pyspark.sql import Window

    w = Window.partitionBy("product_id", "currency_clean")
    return per_price.withColumn("prices_for_product", F.count(F.lit(1)).over(w))


def price_change_detection(spark: SparkSession, root: str) -> DataFrame:
    """Every unit price each product sold at per currency, with first and last sighting."""
    return price_change_detection_of(curated_from_raw(spark, root))


def partition_row_counts_of(orders: DataFrame) -> DataFrame:
    total = orders.select(F.count(F.lit(1))).scalar()
    agg = orders.groupBy("region", "year", "month").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("customer_id").alias("customers"))
    return agg.select("region", "year", "month", "rows", (F.col("rows") / total).alias("share"),
                      "customers")


def partition_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows, share and distinct customers per curated output partition."""
    return partition_row_counts_of(curated_from_raw(spark, root))


def region_currency(region_col: str = "region"):
    expr = F.lit(None).cast("string")
    for region, cur in reversed(list(REGION_CURRENCY.items())):
        expr = F.when(F.col(region_col) == region, F.lit(cur)).otherwise(expr)
    return expr


def currency_region_mismatch_of(orders: DataFrame) -> DataFrame:
    counts = orders.groupBy("region", "currency_clean").agg(F.count(F.lit(1)).alias("rows"))
    shares = counts.withColumn("share", share_of_group("rows", ["region"]))
    home = region_currency()
    mismatch = F.col("currency_clean").isNotNull() & ~F.col("currency_clean").eqNullSafe(home)
    return shares.where(mismatch).select("region", "currency_clean", "rows", "share")


def currency_region_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned orders whose currency is not their region's currency."""
    return currency_region_mismatch_of(curated_from_raw(spark, root))


def late_orders_of(orders: DataFrame) -> DataFrame:
    rows = orders.where(F.col("order_date_parsed").isNotNull())
    drop_day = F.try_to_date("date", "yyyy-MM-dd")
    lag = F.datediff(drop_day, F.to_date("order_date_parsed")).cast("int")
    other_month = ~((F.col("year") == F.year(drop_day)) & (F.col("month") == F.month(drop_day)))
    return rows.groupBy("region", lag.alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(other_month, F.lit(True))).alias("cross_month"),
    )


def late_orders(spark: SparkSession, root: str) -> DataFrame:
    """Days from order to drop per region, and how many orders land in another month."""
    return late_orders_of(curated_from_raw(spark, root))


def _money(col: str = "line_total") -> str:
    return (f"CAST(sum(CASE WHEN isfinite({col}) THEN CAST({col} AS DECIMAL(18,2)) END) "
            "AS DECIMAL(18,2))")


# DuckDB statements of the reports over the rebuilt rows, used to test the plans above.
REVENUE_BY_REGION_MONTH_CURRENCY_SQL = f"""
SELECT region, year, month, currency_clean, count(*)::BIGINT AS orders,
  coalesce(sum(quantity), 0)::BIGINT AS units, {_money()} AS revenue
FROM rebuilt GROUP BY ALL
"""

DAILY_ORDERS_BY_REGION_SQL = f"""
SELECT region, CAST(order_date_parsed AS DATE) AS order_day, currency_clean,
  count(*)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers,
  coalesce(sum(quantity), 0)::BIGINT AS units, {_money()} AS revenue
FROM rebuilt WHERE order_date_parsed IS NOT NULL GROUP BY ALL
"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT * FROM (
  SELECT region, year, month, currency_clean,
    CAST(row_number() OVER (PARTITION BY region, year, month, currency_clean
                            ORDER BY revenue DESC NULLS LAST, product_id) AS INTEGER) AS rank,
    product_id, orders, revenue
  FROM (SELECT region, year, month, currency_clean, product_id, count(*)::BIGINT AS orders,
               {_money()} AS revenue
        FROM rebuilt
        WHERE year IS NOT NULL AND month IS NOT NULL AND currency_clean IS NOT NULL
          AND product_id IS NOT NULL
        GROUP BY ALL))
WHERE rank <= 10
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
SELECT customer_id, currency_clean, count(*)::BIGINT AS orders,
  coalesce(sum(quantity), 0)::BIGINT AS units, {_money()} AS revenue,
  min(order_date_parsed) AS first_order_at, max(order_date_parsed) AS last_order_at
FROM rebuilt WHERE customer_id IS NOT NULL AND currency_clean IS NOT NULL GROUP BY ALL
"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, customer_id) AS INTEGER) AS rank,
  customer_id, orders, orders / (SELECT count(*) FROM rebuilt) AS share
FROM (SELECT customer_id, count(*)::BIGINT AS orders FROM rebuilt
      WHERE customer_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 20
"""

PAYMENT_METHOD_MIX_SQL = """
SELECT region, payment_method, orders, orders / sum(orders) OVER (PARTITION BY region) AS share
FROM (SELECT region, payment_method, count(*)::BIGINT AS orders FROM rebuilt GROUP BY ALL)
"""

STATUS_MIX_BY_STORE_MONTH_SQL = """
SELECT store_id, year, month, count(*)::BIGINT AS orders,
  count_if(lower(trim(status)) = 'completed')::BIGINT AS completed,
  count_if(lower(trim(status)) = 'cancelled')::BIGINT AS cancelled,
  count_if(lower(trim(status)) = 'refunded')::BIGINT AS refunded,
  count_if(lower(trim(status)) = 'pending')::BIGINT AS pending,
  count_if(status IS NULL OR lower(trim(status))
           NOT IN ('completed', 'cancelled', 'refunded', 'pending'))::BIGINT AS other
FROM rebuilt GROUP BY ALL
"""

REFUND_RATE_BY_PRODUCT_SQL = """
SELECT product_id, orders, refunded, cancelled, refunded / orders AS refund_rate,
  cancelled / orders AS cancel_rate
FROM (SELECT product_id, count(*)::BIGINT AS orders,
        count_if(lower(trim(status)) = 'refunded')::BIGINT AS refunded,
        count_if(lower(trim(status)) = 'cancelled')::BIGINT AS cancelled
      FROM rebuilt WHERE product_id IS NOT NULL GROUP BY ALL)
"""

CUSTOMER_COHORTS_SQL = """
WITH active AS (
  SELECT DISTINCT customer_id, strftime(order_date_parsed, '%Y-%m') AS activity_month
  FROM rebuilt WHERE customer_id IS NOT NULL AND order_date_parsed IS NOT NULL
), cohorts AS (
  SELECT customer_id, min(activity_month) AS cohort FROM active GROUP BY ALL
)
SELECT cohort, activity_month,
  CAST((CAST(substr(activity_month, 1, 4) AS INTEGER) * 12 + CAST(substr(activity_month, 6, 2) AS INTEGER))
     - (CAST(substr(cohort, 1, 4) AS INTEGER) * 12 + CAST(substr(cohort, 6, 2) AS INTEGER)) AS INTEGER)
    AS months_since,
  count(*)::BIGINT AS customers
FROM active JOIN cohorts USING (customer_id) GROUP BY ALL
"""

PRICE_CHANGE_DETECTION_SQL = """
SELECT product_id, currency_clean, unit_price, count(*)::BIGINT AS rows,
  min(order_date_parsed) AS first_seen, max(order_date_parsed) AS last_seen,
  count(*) OVER (PARTITION BY product_id, currency_clean)::BIGINT AS prices_for_product
FROM rebuilt
WHERE product_id IS NOT NULL AND currency_clean IS NOT NULL AND isfinite(unit_price)
GROUP BY product_id, currency_clean, unit_price
"""

PARTITION_ROW_COUNTS_SQL = """
SELECT region, year, month, count(*)::BIGINT AS rows,
  count(*) / (SELECT count(*) FROM rebuilt) AS share,
  count(DISTINCT customer_id)::BIGINT AS customers
FROM rebuilt GROUP BY ALL
"""

CURRENCY_REGION_MISMATCH_SQL = """
SELECT * FROM (
  SELECT region, currency_clean, count(*)::BIGINT AS rows,
    count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
  FROM rebuilt GROUP BY region, currency_clean)
WHERE currency_clean IS NOT NULL
  AND currency_clean IS DISTINCT FROM CASE region WHEN 'US' THEN 'USD' WHEN 'EU' THEN 'EUR'
                                                  WHEN 'UK' THEN 'GBP' WHEN 'IN' THEN 'INR' END
"""

LATE_ORDERS_SQL = """
SELECT region, CAST(CAST(date AS DATE) - CAST(order_date_parsed AS DATE) AS INTEGER) AS lag_days,
  count(*)::BIGINT AS rows,
  count_if(year IS DISTINCT FROM year(CAST(date AS DATE))
           OR month IS DISTINCT FROM month(CAST(date AS DATE)))::BIGINT AS cross_month
FROM rebuilt WHERE order_date_parsed IS NOT NULL GROUP BY ALL
"""
