"""Joins against the file manifest and the consumption log.

The manifest has one row per landed file, so it grows with the number of files, not rows.
Joins against it go through the planner: with adaptive execution on, the manifest side is
broadcast only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``;
otherwise a shuffle join is used, and a file holding a large share of the rows is split by
the adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_arrival(drops: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each raw row's file arrival time (null for files absent from the manifest)."""
    arrivals = files.select("source_file", "arrived_at")
    return drops.join(arrivals, "source_file", "left")


def consumed_files(bookmarks: DataFrame) -> DataFrame:
    """Files with a committed bookmark row: their records were consumed by an earlier run."""
    return bookmarks.where(F.col("committed_at").isNotNull()).select("source_file").distinct()


def unconsumed(drops: DataFrame, bookmarks: DataFrame) -> DataFrame:
    """Raw rows whose file no committed run has consumed yet."""
    return drops.join(consumed_files(bookmarks), "source_file", "left_anti")
