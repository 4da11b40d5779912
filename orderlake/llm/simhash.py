"""Near-duplicate documents by SimHash with deletion-variant signatures.

A document's fingerprint has one bit per bit position of its shingles' hashes: set when
more than half of the hashes set it. To find fingerprints at most ``max_bits`` apart
without comparing all of them, each is cut into ``max_bits // 2 + 1`` segments, so that
one segment differs by at most one bit. Every segment is indexed as it is and once per
bit with that bit left out; equal index entries are joined and the whole fingerprints
verified. An entry with a left-out bit is only joined across the two values of that bit,
so a pair meets once per segment and not once per bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from orderlake.llm.components import connected_components
from orderlake.llm.storage import keep, read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
_COUNTED_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of UTF-8 text; 0 when it has no word."""
    words = (text or b"").lower().split()  # for bytes: A-Z only, and ASCII white space
    if not words:
        return 0
    if len(words) < shingle_words:
        words, shingle_words = [b" ".join(words)], 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    count = len(words) - shingle_words + 1
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.dtype(">u8"), count)
    ones = np.zeros(64, np.int64)
    for at in range(0, count, _COUNTED_AT_ONCE):
        bits = np.unpackbits(hashes[at:at + _COUNTED_AT_ONCE].view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def add_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, bits): the fingerprint of each text as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1).cast(pa.binary())),
                                np.uint64, batch.num_rows)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], ["id", "bits"])

    kind = docs.schema[id_column].dataType
    return docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).mapInArrow(
        run, T.StructType([T.StructField("id", kind), T.StructField("bits", T.LongType())]))


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between distinct values of ``bits`` that differ in 1 to ``max_bits`` bits."""
    segments = max_bits // 2 + 1
    width = -(-64 // segments)
    mask = -1 if width == 64 else (1 << width) - 1
    index = (
        prints.select("bits", F.explode(F.sequence(F.lit(0), F.lit(segments * (width + 1) - 1))).alias("slot"))
        .withColumn("part", F.expr(f"shiftrightunsigned(bits, (slot div {width + 1}) * {width}) & {mask}L"))
        .withColumn("left_out", F.expr(f"slot % {width + 1}"))
        .withColumn("whole", F.col("left_out") == width)
        .withColumn("one", F.expr("shiftright(part, left_out) & 1L"))
        .withColumn("part", F.expr("if(whole, part, part & ~shiftleft(1L, left_out))"))
    )
    low = index.where("whole or one = 0").select("slot", "part", F.col("bits").alias("a"))
    high = index.where("whole or one = 1").select("slot", "part", F.col("bits").alias("b"), "whole")
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Spark's size estimates leave out that rows are multiplied above, so it would broadcast the index.
    return low.join(high.hint("merge"), ["slot", "part"]).where((~F.col("whole") | (F.col("a") < F.col("b"))) & apart.between(1, max_bits)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    Rows with equal or linked fingerprints share ``component_id``, the smallest id that
    any chain of links reaches. Null and empty texts have fingerprint zero and are
    linked like others. Repeated ids keep a row each; rows with a null id are
    fingerprinted and may link others, but never name a component that has another id.
    """
    prints = keep(add_fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = keep(prints.groupBy("bits").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(distinct.select("bits"), max_bits))
    # Tables with a row per fingerprint are joined by sorting: a broadcast would pass through the driver.
    rooted = distinct.join(roots.hint("merge"), distinct["bits"] == roots["node"], "left").select(
        "bits", "least", F.coalesce("root", "bits").alias("root"))
    named = rooted.join(rooted.groupBy("root").agg(F.min("least").alias("component_id")).hint("merge"), "root").select("bits", "component_id")
    return prints.join(named.hint("merge"), "bits").select(
        F.col("id").alias(id_column), F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def simhash_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents: fingerprint and group of every document."""
    return near_duplicate_groups(read_table(spark, root, "documents"))
