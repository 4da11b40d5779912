"""Which products the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.sources.tables import OrderLake

# Customers with more products than this are paired up in several tasks.
PRODUCTS_A_TASK = 1000


def pair_products(purchases: DataFrame, products_a_task: int = PRODUCTS_A_TASK) -> DataFrame:
    """Pairs of products with a common customer, from (customer_id, product_id) rows.

    An account that bought very many products has a pair for any two of them. Its products
    are dealt into parts, and each part is paired with all of them on its own.
    """
    bought = purchases.dropna().distinct()
    basket = Window.partitionBy("customer_id")
    bought = bought.withColumn("parts", F.ceil(F.count("*").over(basket) / products_a_task))
    first = bought.select("customer_id", F.col("product_id").alias("product_a"), F.pmod(F.xxhash64("product_id"), "parts").alias("part"))
    second = bought.select("customer_id", F.col("product_id").alias("product_b"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    both = first.join(second, ["customer_id", "part"]).where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("customers_both"))
    buyers = bought.groupBy("product_id").agg(F.count("*").alias("customers"))
    everyone = bought.agg(F.count_distinct("customer_id")).scalar()
    return both.join(buyers.toDF("product_a", "customers_a"), "product_a").join(buyers.toDF("product_b", "customers_b"), "product_b").select(
        "product_a", "product_b", "customers_both", "customers_a", "customers_b",
        (F.col("customers_both") * everyone / (F.col("customers_a") * F.col("customers_b"))).alias("lift"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Every pair of products with a common customer, and how much likelier than by chance
    (``lift``) a customer of one buys the other."""
    return pair_products(OrderLake(spark, root).order_drops.select("customer_id", "product_id"))


# DuckDB statement of the pairs.
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM order_drops WHERE customer_id IS NOT NULL AND product_id IS NOT NULL),
buyers AS (SELECT product_id, count(*) AS customers FROM bought GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS customers_both
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, customers_both, a.customers AS customers_a, b.customers AS customers_b,
  customers_both * (SELECT count(DISTINCT customer_id) FROM bought) / (a.customers * b.customers) AS lift
FROM pairs JOIN buyers a ON a.product_id = product_a JOIN buyers b ON b.product_id = product_b
"""
