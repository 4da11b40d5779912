"""Merging a cleaned batch into a curated table.

Two semantics are offered:

* :func:`replace_partitions` - the daily job's rule: every (region, year, month)
  partition the batch produces is replaced whole; others are kept as they are.
* :func:`merge_by_key` - incremental publishing: an incoming key replaces every older copy
  of it, wherever it lives, and all other rows stay.

Partition values and keys compare null-safely (a null month is one partition, a null
order_id one key). Joins are against the batch's keys, whose size is that of the batch,
not the table; the planner broadcasts them when they are small. A partition list already
collected from a batch becomes a partition filter instead of a join, so a partitioned
table is pruned to those folders when the scan is planned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.schemas import PARTITION_COLUMNS


def _null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    return [left[c].eqNullSafe(right[c]) for c in cols]


def partitions_of(df: DataFrame, parts: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    return df.select(*parts).distinct()


def replace_partitions(
    existing: DataFrame, batch: DataFrame, parts: Sequence[str] = PARTITION_COLUMNS
) -> DataFrame:
    """The table after replacing, whole, every partition present in ``batch``."""
    touched = partitions_of(batch, parts)
    kept = existing.join(touched, _null_safe(existing, touched, parts), "left_anti")
    return batch.unionByName(kept)


def touched_partitions(
    existing: DataFrame, batch: DataFrame, key: str = "order_id",
    parts: Sequence[str] = PARTITION_COLUMNS,
) -> DataFrame:
    """Partitions of the batch rows and of existing rows whose key is in the batch."""
    incoming = batch.select(key)
    moved = existing.join(incoming, existing[key].eqNullSafe(incoming[key]), "left_semi")
    return partitions_of(batch.select(*parts).unionByName(moved.select(*parts)), parts)


def merge_by_key(existing: DataFrame, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """The table after merging: every batch row plus every existing row whose key the batch
    does not carry."""
    incoming = batch.select(key)
    kept = existing.join(incoming, existing[key].eqNullSafe(incoming[key]), "left_anti")
    return batch.unionByName(kept)


# Separator and null marker of the text key used to name a partition in a filter; neither
# can occur in a region code or in the text of a year or month.
_KEY_SEP = "\u0001"
_KEY_NULL = "\u0000"


def partition_key(parts: Sequence[str] = PARTITION_COLUMNS):
    """One text value per partition (a null value has its own marker)."""
    return F.concat_ws(_KEY_SEP, *[F.coalesce(F.col(c).cast("string"), F.lit(_KEY_NULL)) for c in parts])


def partition_predicate(partitions: Sequence, parts: Sequence[str] = PARTITION_COLUMNS):
    """A filter true exactly for rows in one of the listed partitions (a null value
    matches null) and false otherwise, never null.

    It is one set-membership test on the partition key, so on a partitioned table the
    folders are pruned when the scan is planned and no row of another partition is read
    or shuffled. Meant for lists collected from a batch, bounded by the partition count.
    """
    keys = sorted({_KEY_SEP.join(_KEY_NULL if p[c] is None else str(p[c]) for c in parts)
                   for p in partitions})
    if not keys:
        return F.lit(False)
    return partition_key(parts).isin(keys)


def rows_in(df: DataFrame, partitions, parts: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Rows of ``df`` in the given partitions: a DataFrame of partition values (joined
    null-safely) or a collected list of them (a partition filter)."""
    if isinstance(partitions, DataFrame):
        return df.join(partitions, _null_safe(df, partitions, parts), "left_semi")
    return df.where(partition_predicate(partitions, parts))


def rows_outside(df: DataFrame, partitions, parts: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    """Rows of ``df`` outside the given partitions (see :func:`rows_in`)."""
    if isinstance(partitions, DataFrame):
        return df.join(partitions, _null_safe(df, partitions, parts), "left_anti")
    return df.where(~partition_predicate(partitions, parts))


def row_equal(left_cols: Sequence, right_cols: Sequence):
    """Null-safe equality of two column lists (NaN equals NaN in Spark comparisons)."""
    cond = F.lit(True)
    for a, b in zip(left_cols, right_cols):
        cond = cond & a.eqNullSafe(b)
    return cond


def match_rows(target: DataFrame, incoming: DataFrame, key: str = "order_id") -> DataFrame:
    """All rows of both with what an upsert makes of them.

    ``change`` tags incoming rows 'inserted', 'unchanged' or 'updated' and target rows whose key
    is not incoming 'kept'; it is null for target rows that are replaced. ``moves`` is true for
    all rows of a key if the upsert changes the table there.
    """
    cols = incoming.columns
    # Incoming rows that lie by key already are not shuffled again: the union keeps their places.
    rows = incoming.withColumn("_new", F.lit(True)).unionByName(target.select(*cols).repartition(key).withColumn("_new", F.lit(False)))
    same_key, new = Window.partitionBy(key), F.col("_new")
    rows = rows.withColumn("_sent", F.first(F.when(new, F.struct(*cols)), ignorenulls=True).over(same_key))
    equal = row_equal([F.col(c) for c in cols], [F.col("_sent")[c] for c in cols])
    rows = rows.withColumns({"_copies": F.count_if(~new).over(same_key), "_equal": F.bool_and(F.when(~new, equal)).over(same_key)})
    sent, copies, all_equal = F.col("_sent").isNotNull(), F.col("_copies"), F.col("_equal")
    change = F.when(new, F.when(copies == 0, "inserted").when(all_equal, "unchanged").otherwise("updated")).when(~sent, "kept")
    return rows.select(*cols, change.alias("change"), (sent & ((copies != 1) | ~all_equal)).alias("moves"))


def upsert_changes(target: DataFrame, incoming: DataFrame, key: str = "order_id") -> DataFrame:
    """Every incoming row tagged 'inserted', 'unchanged' or 'updated' against the target,
    plus every target row whose key is not incoming, tagged 'kept'."""
    return match_rows(target, incoming, key).where("change is not null").drop("moves")
