"""Versioned histories built from ordered events (slowly changing records)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def status_versions(events: DataFrame, key: str, status: str, at: str, tie: str) -> DataFrame:
    """Collapse consecutive equal statuses per key into versions with validity intervals.

    ``events`` holds (key, status, at, tie). Repeated events of one file collapse first,
    so a key re-sent many times costs one row per file before the per-key window.
    """
    distinct = events.select(key, status, at, tie).distinct()
    w = Window.partitionBy(key).orderBy(at, tie, status)
    marked = distinct.withColumn("_prev", F.lag(status).over(w)).where(
        F.col("_prev").isNull() | (F.col("_prev") != F.col(status)))
    v = Window.partitionBy(key).orderBy(at, tie, status)
    out = marked.select(
        key,
        F.row_number().over(v).cast("int").alias("version"),
        F.col(status).alias("status"),
        F.col(at).alias("valid_from"),
    ).withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("version")))
    return out.withColumn("is_current", F.col("valid_to").isNull())
