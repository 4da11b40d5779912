"""Deduplication and the cleaning chain.

Deduplication removes rows; cleaning never does, it only flags what it cannot read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.errors import RAW_DATA_EMPTY, OrderLakeError
from orderlake.functions.currency import clean_currency
from orderlake.functions.dates import parse_order_date
from orderlake.functions.prices import parse_price
from orderlake.schemas import CURATED_COLUMNS, RAW_COLUMNS


def require_rows(df: DataFrame, table: str) -> None:
    """Stop with RAW_DATA_EMPTY if ``table``, whose rows ``df`` holds, has none."""
    if df.isEmpty():
        raise OrderLakeError(RAW_DATA_EMPTY, f"{table} has no rows to clean")


def dedup_any(df: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """One arbitrary row per key; null is one key. Identical copies always collapse."""
    return df.dropDuplicates(list(keys))


def keep_latest(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    tie_break: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the first row under ``order`` (then ``tie_break`` columns, ascending).

    Planned as ``row_number() = 1``, which Spark turns into a partial per-partition group
    limit before the shuffle, so a key holding a large share of the rows is reduced to one
    row per input partition before it is sent anywhere.
    """
    tie = [F.col(c).asc_nulls_first() for c in (tie_break or [])]
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order, *tie)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


CONTENT = "_content"


def with_content_hash(drops: DataFrame, columns: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """``drops`` with a short hash that stands for a row's values, nulls and their places included.

    Added before rows are joined or shuffled, it can decide ties later without the columns.
    SQL engines compute it too, so that statements over the same tables choose the same rows.
    """
    values = [F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("-")) for c in columns]
    return drops.withColumn(CONTENT, F.substring(F.md5(F.concat_ws("\x1f", *values)), 1, 16))


def keep_latest_arrival(drops: DataFrame, arrival: Column, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """One row per order_id, from the file that arrived last (then the greatest file name).

    Differing rows of one file are resolved by a hash of their values, so that the survivor
    is repeatable and only columns that are used afterwards are shuffled.
    """
    if CONTENT not in drops.columns:
        drops = with_content_hash(drops)
    order = [arrival.desc_nulls_last(), F.col("source_file").desc_nulls_last(), F.col(CONTENT)]
    return keep_latest(drops, keys, order).drop(CONTENT)


def clean(
    df: DataFrame, date_formats: Sequence[str] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """The curated columns of raw orders, in one projection; ``keep`` columns stay as they are.

    Each text that needs interpreting (date, currency, price) is read once, and its flag
    says that nothing could be read. Totals and calendar columns follow from what was.
    """
    placed = parse_order_date("order_date", date_formats)
    price = parse_price("unit_price")
    code = clean_currency("currency")
    made = {
        "order_date_parsed": placed, "date_parse_failed": placed.isNull(),
        "currency_clean": code, "currency_invalid": code.isNull(),
        "unit_price": price, "price_missing": price.isNull(), "line_total": price * F.col("quantity"),
        "year": F.year(placed), "month": F.month(placed),
    }
    return df.select(*[made[c].alias(c) if c in made else F.col(c) for c in CURATED_COLUMNS], *keep)


def clean_orders(df: DataFrame, date_formats: Sequence[str] | None = None) -> DataFrame:
    """Dedup by order_id (any survivor), then clean: the whole daily cleaning chain."""
    return clean(dedup_any(df.select(*RAW_COLUMNS)), date_formats)
