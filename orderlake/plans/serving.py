"""A star schema of the curated table for dashboards: one fact table and four dimensions.

Facts refer to customers, products and stores by number. A number is given out once and kept
in a table of its own, so that later loads, and whatever was saved from earlier ones, agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.session import new_work_path
from orderlake.sources.lake import has_files
from orderlake.sources.tables import OrderLake

KEYED = ("customer", "product", "store")
COPIED = ["region", "currency_clean", "payment_method", "status", "quantity", "unit_price", "line_total"]

_KEYS = "id string, key bigint"


def lasting_keys(ids: DataFrame, path: str) -> DataFrame:
    """(id, key) of all ids ever seen at ``path``, after numbers were given to new ones.

    Numbers start at 1 and leave gaps: every task counts in a range of its own above the
    greatest number in use, so no task has to see all ids.
    """
    spark = ids.sparkSession
    known = spark.read.schema(_KEYS).parquet(path) if has_files(spark, path) else spark.createDataFrame([], _KEYS)
    top = known.agg(F.max("key")).first()[0] or 0
    new = ids.toDF("id").dropna().distinct().join(known, "id", "left_anti")
    new.select("id", (F.monotonically_increasing_id() + top + 1).alias("key")).write.mode("append").parquet(path)
    return spark.read.schema(_KEYS).parquet(path)


def load_star_schema(orders: DataFrame, target: str) -> None:
    """Write ``orders`` as a fact table and its dimensions below ``target``.

    Tables ``fact_orders``, ``customer``, ``product``, ``store`` and ``day`` are replaced; the
    numbers in ``keys`` are only added to. Missing ids and dates have number 0.
    """
    date_key = F.coalesce(F.date_format("order_date_parsed", "yyyyMMdd").cast("int"), F.lit(0))
    facts = orders.withColumn("date_key", date_key)
    nothing = orders.sparkSession.range(1)
    for name in KEYED:
        keys = lasting_keys(orders.select(f"{name}_id"), f"{target}/keys/{name}")
        facts = facts.join(keys.toDF(f"{name}_id", f"{name}_key"), f"{name}_id", "left").fillna(0, [f"{name}_key"])
        dimension = keys.select(F.col("key").alias(f"{name}_key"), F.col("id").alias(f"{name}_id"))
        dimension = dimension.unionByName(nothing.select(F.lit(0).cast("long").alias(f"{name}_key"), F.lit(None).cast("string").alias(f"{name}_id")))
        if name == "product":
            named = orders.dropna(subset=["product_name"]).groupBy("product_id", "product_name").count()
            usual = named.groupBy("product_id").agg(F.min(F.struct(-F.col("count"), "product_name")).alias("first"))
            usual = usual.select(F.col("product_id").alias("of"), "first.product_name")
            dimension = dimension.join(usual, F.col("product_id").eqNullSafe(F.col("of")), "left").drop("of")
        dimension.write.mode("overwrite").parquet(f"{target}/{name}")
    day = F.to_date("order_date_parsed")
    days = orders.select(date_key.alias("date_key"), day.alias("day")).distinct()
    days = days.unionByName(nothing.select(F.lit(0).alias("date_key"), F.lit(None).cast("date").alias("day"))).distinct()
    days.select("date_key", "day", F.year("day").alias("year"), F.month("day").alias("month")).write.mode("overwrite").parquet(f"{target}/day")
    facts.select("order_id", *[f"{name}_key" for name in KEYED], "date_key", *COPIED).write.mode("overwrite").parquet(f"{target}/fact_orders")


def facts_with_ids(spark: SparkSession, target: str) -> DataFrame:
    """The fact table with customer, product and store ids looked up in their dimensions."""
    facts = spark.read.parquet(f"{target}/fact_orders")
    for name in KEYED:
        facts = facts.join(spark.read.parquet(f"{target}/{name}").select(f"{name}_key", f"{name}_id"), f"{name}_key")
    return facts.select("order_id", *[f"{name}_key" for name in KEYED], *[f"{name}_id" for name in KEYED], "date_key", *COPIED)


def serving_star_schema(spark: SparkSession, root: str) -> DataFrame:
    """The published orders loaded into a star schema, read back through it."""
    target = new_work_path(spark, "star_schema")
    load_star_schema(OrderLake(spark, root).published_orders, target)
    return facts_with_ids(spark, target)
