"""Mixing sources to target sizes by entropy balancing.

Every document gets a rate: how often the mix takes it on average. Among all rates that
give each source its target number of words, entropy balancing picks those closest to
taking every document once. With rates bounded by ``MOST_COPIES`` they have the form
``2 / (1 + exp(-t * size))``, an exponential tilt by document size with one parameter
``t`` per source, which Newton steps on the convex dual problem find. Only counts of
documents per source and size enter these steps. Rates are then rounded to copies along
the documents ordered by size, so that rounding errors cancel within each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import keep, read_table

SOURCE_WEIGHTS = (5, 2, 1)
TOTAL_SHARE = 1.5
MOST_COPIES = 2
_MOST_STEPS = 60
_TOLERANCE = 1e-6
_STRIPES = 16


def word_count(text: Column) -> Column:
    """Number of runs of bytes other than space and the controls 0x09-0x0D."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """(source, source_size, target) from rows of (source, size).

    Sources, in code point order with null last, take the weights in turn and share
    ``total_share`` of all words by them. No target exceeds twice its source's size; the
    excess goes to the other sources by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn + 1))
    # Sources that stop at their bound are those with the least bound per weight: walk up
    # in that order until the rest can be shared without meeting another bound.
    everything = Window.partitionBy()
    up = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = weighted.withColumn("bound", F.col("source_size") * float(MOST_COPIES)).withColumn("fill", F.col("bound") / F.col("weight"))
    filled = filled.select("*", (F.sum("bound").over(up) - F.col("bound")).alias("below"), (F.sum("weight").over(up) - F.col("weight")).alias("passed"),
                           F.sum("weight").over(everything).alias("weights"), (F.sum("source_size").over(everything) * total_share).alias("total"))
    level = (F.col("total") - F.col("below")) / (F.col("weights") - F.col("passed"))
    return filled.withColumn("level", F.when(level <= F.col("fill"), level)).withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", F.when(F.col("source_size") == 0, 0.0).otherwise(F.least("bound", F.coalesce(F.col("level") * F.col("weight"), F.col("bound")))).alias("target"))


def _rate(tilt: Column, size: Column) -> Column:
    return MOST_COPIES / (1 + F.exp(-F.greatest(F.least(tilt * size, F.lit(700.0)), F.lit(-700.0))))


def _at_bound() -> Column:
    return F.col("target") >= MOST_COPIES * F.col("source_size") * (1 - _TOLERANCE)


def balance(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """(source, tilt): the dual parameter that makes each source's expected words its target.

    Sources whose target is their bound are left out: they need every document twice.
    """
    counts = keep(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")), "size-counts")
    mean = F.col("source_size") / F.col("documents")
    documents = counts.groupBy("source").agg(F.sum("n").alias("documents"))
    # The parameter is kept per mean document size; `low` and `high` enclose the solution.
    state = keep(targets.where(~_at_bound()).join(documents, targets["source"].eqNullSafe(documents["source"])).select(
        targets["source"], "target", mean.alias("mean"), F.lit(0.0).alias("tilt"), F.lit(-1e4).alias("low"), F.lit(1e4).alias("high")), "tilts")
    for _ in range(_MOST_STEPS):
        rate = _rate(F.col("tilt") / F.col("mean"), F.col("size"))
        words = F.col("n") * F.col("size") * rate
        sums = counts.withColumnRenamed("source", "of").join(state.drop("miss"), F.col("of").eqNullSafe(F.col("source"))).groupBy(
            "source", "target", "mean", "tilt", "low", "high").agg(
            (F.sum(words) - F.col("target")).alias("off"), F.sum(words * (1 - rate / MOST_COPIES) * F.col("size") / F.col("mean")).alias("slope"))
        low = F.when(F.col("off") < 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(F.col("off") > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") - F.try_divide("off", "slope")
        state = keep(sums.select(
            "source", "target", "mean", low.alias("low"), high.alias("high"), (F.abs("off") / F.col("target")).alias("miss"),
            F.when(F.col("off") == 0, F.col("tilt")).when((newton > low) & (newton < high), newton).otherwise((low + high) / 2).alias("tilt")), "tilts")
        if not state.where((F.col("miss") > _TOLERANCE) & (F.col("high") - F.col("low") > 1e-9)).head(1):
            break
    return state.select("source", (F.col("tilt") / F.col("mean")).alias("tilt"))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
        weights: tuple[float, ...] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE) -> DataFrame:
    """``docs`` without the text, with (size, source_size, target, rate, copies) of every row.

    ``copies`` is 0, 1 or 2; the copies of a source's documents together hold about its
    target number of words. Null texts have size 0 and, like all texts without words,
    no copy. A null source is a source of its own. Repeated rows are mixed like others,
    and the same rows always give the same copies. Columns of ``docs`` that have the names
    of new ones are replaced.
    """
    added = (id_column, source_column, text_column, "size", "source_size", "target", "rate", "copies")
    own = {c: f"own{i}" for i, c in enumerate(docs.columns) if c not in added}
    sizes = keep(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
                             F.xxhash64(text_column).alias("key"), *(F.col(c).alias(o) for c, o in own.items())), "sizes")
    targets = keep(source_targets(sizes.select("source", "size")), "targets")
    tilts = balance(sizes.select("source", "size"), targets)
    per_source = targets.join(tilts.withColumnRenamed("source", "of"), targets["source"].eqNullSafe(F.col("of")), "left").drop("of").withColumnRenamed("source", "of")
    rated = sizes.join(F.broadcast(per_source), sizes["source"].eqNullSafe(F.col("of"))).drop("of").withColumn(
        "rate", F.when(F.col("size") == 0, 0.0).when(_at_bound(), float(MOST_COPIES)).otherwise(F.coalesce(_rate(F.col("tilt"), F.col("size")), F.lit(0.0))))
    # Running totals of rates along the documents by size, in two steps: totals of bins of
    # similar size, split into stripes so that no bin is large, then within each bin.
    binned = rated.withColumn("bin", F.floor(F.log2(F.col("size") + 1) * 16)).withColumn("stripe", F.pmod(F.xxhash64("id", "size"), F.lit(_STRIPES)))
    bins = binned.groupBy("source", "bin", "stripe").agg(F.sum(F.col("rate").cast("decimal(28,12)")).alias("own"))
    before = Window.partitionBy("source").orderBy("bin", "stripe").rowsBetween(Window.unboundedPreceding, -1)
    starts = bins.select(F.col("source").alias("s"), F.col("bin").alias("b"), F.col("stripe").alias("t"), F.coalesce(F.sum("own").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("source", "bin", "stripe").orderBy("size", "id", "key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = binned.withColumn("sum", F.sum(F.col("rate").cast("decimal(28,12)")).over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("b")) & (F.col("stripe") == F.col("t")))
    until = F.col("start") + F.col("sum") + F.lit(0.5).cast("decimal(2,1)")
    copies = F.floor(until) - F.floor(until - F.col("rate").cast("decimal(28,12)"))
    return placed.select(F.col("id").alias(id_column), F.col("source").alias(source_column), "size", "source_size", "target", "rate",
                         F.least(copies, F.lit(MOST_COPIES)).cast("long").alias("copies"), *(F.col(o).alias(c) for c, o in own.items()))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix(read_table(spark, root, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
