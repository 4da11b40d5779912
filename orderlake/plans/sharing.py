"""Sharing the lake: registering tables by name, ad-hoc SQL and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.plans.reports import revenue_by_region_month_currency
from orderlake.schemas import CURATED_COLUMNS
from orderlake.session import new_work_path
from orderlake.sources.lake import drop_registration, export_csv, register_table as register_folder, write_partitioned
from orderlake.sources.tables import OrderLake, table_path

REVENUE_EXPORT_SCHEMA = T.StructType([
    T.StructField("region", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("currency_clean", T.StringType()),
    T.StructField("orders", T.LongType()),
    T.StructField("units", T.LongType()),
    T.StructField("revenue", T.DecimalType(18, 2)),
])


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its header; empty fields are null, quoted empties are ''.

    The parser hands an unquoted empty field over as ``nullValue``; a marker that cannot
    occur in the text keeps it apart from a quoted empty string.
    """
    return (spark.read.schema(schema).option("header", "true").option("nullValue", "\u0000")
            .option("emptyValue", "").csv(path))


def export_query_result(spark: SparkSession, root: str) -> DataFrame:
    """Export the revenue report as CSV with a header into a new folder and return the
    rows as read back from the files."""
    out = new_work_path(spark, "export") + "/revenue_by_region_month_currency"
    export_csv(revenue_by_region_month_currency(spark, root), out)
    return read_csv_export(spark, out, REVENUE_EXPORT_SCHEMA)


def register_table(spark: SparkSession, root: str, name: str = "orderlake_published_orders") -> DataFrame:
    """Register a curated folder by name, then pick up a partition written after that.

    The published table is written without its newest month, registered, the newest
    month is added as a new partition folder, and registering again makes it visible.
    """
    published = OrderLake(spark, root).published_orders.select(*CURATED_COLUMNS)
    folder = new_work_path(spark, "registered") + "/orders"
    latest = published.agg(F.max(F.struct("year", "month")).alias("m")).select("m.year", "m.month")
    newest = published.join(latest, ["year", "month"], "left_semi").select(*CURATED_COLUMNS)
    older = published.join(latest, ["year", "month"], "left_anti").select(*CURATED_COLUMNS)
    write_partitioned(older, folder)
    if spark.catalog.tableExists(name):
        drop_registration(spark, name)
    register_folder(spark, name, folder)
    newest.write.mode("append").partitionBy("region", "year", "month").parquet(folder)
    return register_folder(spark, name, folder)


# An analyst's question over the raw and curated tables: raw rows, distinct orders sent,
# and curated rows per region.
DEFAULT_ADHOC_SQL = """
SELECT r.region, r.raw_rows, r.orders_sent, c.curated_rows
FROM (SELECT region, count(*) AS raw_rows, count(DISTINCT order_id) AS orders_sent
      FROM orderlake_raw GROUP BY region) r
LEFT JOIN (SELECT region, count(*) AS curated_rows FROM orderlake_curated GROUP BY region) c
  ON r.region = c.region
"""


def run_adhoc_sql(spark: SparkSession, root: str, sql: str, output: str) -> DataFrame:
    """Expose the raw zone as ``orderlake_raw`` and the curated table as
    ``orderlake_curated``, run ``sql`` and save its result as CSV under ``output``."""
    lake = OrderLake(spark, root)
    lake.order_drops.createOrReplaceTempView("orderlake_raw")
    lake.published_orders.createOrReplaceTempView("orderlake_curated")
    result = spark.sql(sql)
    export_csv(result, output)
    return spark.read.option("header", "true").option("inferSchema", "false").csv(output)


def adhoc_sql(spark: SparkSession, root: str) -> DataFrame:
    """Run the example analyst query and return its saved result."""
    lake = OrderLake(spark, root)
    lake.order_drops.createOrReplaceTempView("orderlake_raw")
    lake.published_orders.createOrReplaceTempView("orderlake_curated")
    out = new_work_path(spark, "adhoc") + "/result"
    result = spark.sql(DEFAULT_ADHOC_SQL)
    export_csv(result, out)
    return result


__all__ = ["adhoc_sql", "export_query_result", "register_table", "run_adhoc_sql", "table_path"]
