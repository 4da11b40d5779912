"""Approximate and sampled summaries that stay cheap at any scale.

* distinct counts use HyperLogLog++ (``approx_count_distinct``), mergeable map-side;
* quantiles use Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters count per (group, item) with partial aggregation: the hash map holds one
  entry per distinct item per task, so even an item with a third of all rows costs one
  entry, and the shares are exact (well within any error bound);
* the sample is a per-row Bernoulli draw from a seeded hash of the row's key, so it is
  repeatable, independent of partitioning, and every row has the same chance.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNIT = float(1 << 53)


def approx_distinct(df: DataFrame, groups: Sequence[str], col: str, rsd: float = 0.01) -> DataFrame:
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(col, rsd).alias(f"{col}_estimate"))


def approx_quantiles(
    df: DataFrame, groups: Sequence[str], col: str, qs: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    agg = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, list(qs), accuracy).alias("_q"))
    return agg.select(*groups, "n", *[F.col("_q")[i].alias(f"p{int(round(q * 100))}") for i, q in enumerate(qs)])


def heavy_hitters(df: DataFrame, groups: Sequence[str], item: str, min_share: float) -> DataFrame:
    """Items holding at least ``min_share`` of their group's rows, with counts and shares."""
    counts = df.groupBy(*groups, item).agg(F.count(F.lit(1)).alias("orders_estimate"))
    # Totals are summed apart and joined back, so no task gets all items of a group.
    totals = df.groupBy(*[F.col(g).alias(f"_{g}") for g in groups]).agg(F.count(F.lit(1)).alias("_total"))
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"_{g}")) for g in groups])
    shared = counts.join(totals, same).select(*groups, item, "orders_estimate", (F.col("orders_estimate") / F.col("_total")).alias("share_estimate"))
    return shared.where(F.col("share_estimate") >= F.lit(min_share))


def uniform_draw(key: Column, seed: int) -> Column:
    """A repeatable uniform number in [0, 1) per key value."""
    h = F.xxhash64(F.lit(seed), key)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(_UNIT)


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    return df.where(uniform_draw(F.col(key), seed) < F.lit(fraction))
