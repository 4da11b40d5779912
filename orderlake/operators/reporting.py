"""Aggregations shared by the order reports.

Money is summed only within one currency and in exact cents (see
:mod:`orderlake.functions.money`). Shares use a scalar subquery for their denominator, or
a window over already-aggregated rows, never a window over raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.money import sum_cents


def units(col: str = "quantity") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast("bigint")


def order_totals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """orders, units and revenue (exact cents) per key."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        units().alias("units"),
        sum_cents("line_total").alias("revenue"),
    )


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], order: Sequence[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``n`` rows of each group under ``order`` with a 1-based rank.

    Spark plans ``row_number() <= n`` with a partial group limit before the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def share_of_group(count_col: str, groups: Sequence[str]) -> Column:
    """``count_col`` over its group's total, for rows that are already aggregated."""
    w = Window.partitionBy(*groups)
    return F.col(count_col) / F.sum(count_col).over(w)


def month_text(ts: Column) -> Column:
    return F.date_format(ts, "yyyy-MM")
