"""Access to the order lake's tables stored as Parquet under one root folder.

``root`` holds one ``<name>.parquet`` per table: the crawled raw zone (``order_drops``),
the landing zone's raw lines (``order_json_lines``), the file manifest (``drop_files``),
the consumption log (``bookmark_log``), the curated table as found (``published_orders``)
and the history of validation runs (``quality_reports``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "order_drops",
    "order_json_lines",
    "drop_files",
    "bookmark_log",
    "published_orders",
    "quality_reports",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class OrderLake:
    """Lazy readers for the lake tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.root, name))

    @property
    def order_drops(self) -> DataFrame:
        return self.table("order_drops")

    @property
    def order_json_lines(self) -> DataFrame:
        return self.table("order_json_lines")

    @property
    def drop_files(self) -> DataFrame:
        return self.table("drop_files")

    @property
    def bookmark_log(self) -> DataFrame:
        return self.table("bookmark_log")

    @property
    def published_orders(self) -> DataFrame:
        return self.table("published_orders")

    @property
    def quality_reports(self) -> DataFrame:
        return self.table("quality_reports")
