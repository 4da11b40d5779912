"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers. Blocks of rows are stored as bitmaps: one per
component and binary digit, with a bit per row. A query's scores over a block are the sum
of shifted slices, added with bitmap arithmetic for all rows at once. The best rows are
then selected from the most significant slice of the sum downward, and rows that tie at
the boundary are taken by least id, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import keep, read_table

SCALE = 256
ROWS_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 256


def _blocks(df: DataFrame, size: int) -> DataFrame:
    """Deal the rows of each vector length out to ``block`` numbers of about ``size`` rows."""
    counts = df.groupBy("width").agg(F.ceil(F.count("*") / size).alias("blocks"))
    return df.join(F.broadcast(counts), "width").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))


def _sliced(table: pa.Table) -> pa.Table:
    table = table.sort_by("id")
    ids = table["id"].to_numpy()
    width = table["width"][0].as_py()
    values = table["values"].combine_chunks().flatten().to_numpy().reshape(len(ids), width)
    least = int(values.min()) if values.size else 0
    bits = (int(values.max()) - least).bit_length() if values.size else 0
    shifted = values.T.astype(np.uint64) - np.uint64(least % (1 << 64))
    slices = [np.packbits((shifted >> np.uint64(b) & np.uint64(1)).astype(bool), axis=1) for b in range(bits)]
    data = np.stack(slices).tobytes() if slices else b""
    return pa.table({"width": pa.array([width], pa.int32()), "least": [least], "bits": pa.array([bits], pa.int32()), "ids": [ids.tobytes()], "slices": [data]})


def _add_slices(planes: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Bitmaps of the sum's digits; ``planes[w]`` holds the bitmaps that count 2**w each."""
    digits, weight = [], 0
    while weight < len(planes):
        now = np.concatenate(planes[weight]) if planes[weight] else None
        while now is not None and len(now) > 1:
            third = len(now) // 3
            if third:
                a, b, c, rest = now[:third], now[third:2 * third], now[2 * third:3 * third], now[3 * third:]
                half = a ^ b
                carry = a & b | half & c
                now = np.concatenate([half ^ c, rest])
            else:
                carry = now[:1] & now[1:]
                now = now[:1] ^ now[1:]
            if weight + 1 == len(planes):
                planes.append([])
            planes[weight + 1].append(carry)
        digits.append(now[0] if now is not None and len(now) else None)
        weight += 1
    return digits


def _best(digits: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` largest sums among the set bits of ``rows``; ties by row."""
    sure, open_rows = np.zeros_like(rows), rows
    for digit in reversed(digits):
        if digit is None:
            continue
        high = open_rows & digit
        n = int(np.bitwise_count(sure | high).sum())
        if n > k:
            open_rows = high
        else:
            sure = sure | high
            open_rows = open_rows & ~digit
            if n == k:
                return np.flatnonzero(np.unpackbits(sure.view(np.uint8)))
    first = np.flatnonzero(np.unpackbits(sure.view(np.uint8)))
    return np.concatenate([first, np.flatnonzero(np.unpackbits(open_rows.view(np.uint8)))[:k - len(first)]])


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["ids"], np.int64)
                width, bits, least = row["width"], row["bits"], row["least"]
                bytes_each = -(-len(ids) // 8)
                words = -(-bytes_each // 8) * 8
                slices = np.zeros((bits, width, words), np.uint8)
                slices[:, :, :bytes_each] = np.frombuffer(row["slices"], np.uint8).reshape(bits, width, bytes_each)
                slices = slices.view(np.uint64)
                everyone = np.zeros(words, np.uint8)
                everyone[:bytes_each] = np.packbits(np.ones(len(ids), bool))
                everyone = everyone.view(np.uint64)
                found: list[tuple[np.ndarray, ...]] = []
                query_ids = np.frombuffer(row["query_ids"], np.int64)
                queries = np.frombuffer(row["query_values"], np.int64).reshape(len(query_ids), width)
                for query_id, query in zip(query_ids.tolist(), queries, strict=True):
                    # A negative factor counts the complement: -q * v = q * (top - v) - q * top.
                    factor, negative = np.abs(query), query < 0
                    signed = np.where(negative[None, :, None], ~slices, slices)
                    length = int(factor.max()).bit_length() if width else 0
                    planes: list[list[np.ndarray]] = [[] for _ in range(length + bits)]
                    for digit in range(length):
                        chosen = np.flatnonzero(factor >> digit & 1)
                        for b in range(bits):
                            planes[digit + b].append(signed[b, chosen])
                    digits = _add_slices(planes)
                    others = everyone
                    own = int(np.searchsorted(ids, query_id))
                    if own < len(ids) and ids[own] == query_id:
                        mask = np.unpackbits(everyone.view(np.uint8))
                        mask[own] = 0
                        others = np.packbits(mask).view(np.uint64)
                    best = _best(digits, others, k)
                    # Scores are whole numbers of any size here; one beyond 64 bits is an error below.
                    set_digits = [(weight, np.unpackbits(digit.view(np.uint8))[best].tolist()) for weight, digit in enumerate(digits) if digit is not None]
                    offset = sum(query.tolist()) * least - sum(factor[negative].tolist()) * ((1 << bits) - 1)
                    score = np.array([offset + sum(bit << weight for weight, each in set_digits if (bit := each[i])) for i in range(len(best))], object)
                    found.append((np.full(len(best), query_id), ids[best], score))
                if found:
                    yield pa.record_batch([pa.array(np.concatenate(c), pa.int64()) for c in zip(*found, strict=True)], ["query_id", "vec_id", "score"])

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding",
                       scale: int = SCALE) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` best rows for each query, ties by least id.

    The score is the inner product of the components, each ``floor(scale * x)``. A
    query's own row is no candidate, and vectors are compared with those of equal length.
    Rows whose id or vector is null, or whose vector holds a null or non-finite component,
    take no part. A component or score that exceeds 64 bits when scaled is an error. Of rows that repeat an id, the one
    with the least vector counts.
    """
    def whole(x: Column) -> Column:
        value = F.floor(x.cast("double") * scale)
        return F.when(F.abs(x.cast("double") * scale) < float(1 << 62), value).otherwise(F.raise_error(F.lit("a vector component is too large to be scaled")).cast("long"))

    scaled = F.transform(F.col(vector_column), whole)
    fine = F.forall(F.col(vector_column), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & F.col(vector_column).isNotNull()).where(fine).select(
        F.col(id_column).cast("long").alias("id"), scaled.cast("array<long>").alias("values"), F.coalesce(is_query, F.lit(False)).alias("query"))
    rows = keep(rows.groupBy("id").agg(
        F.min(F.struct("values", "query")).alias("v")).select("id", "v.*", F.size("v.values").alias("width")), "vectors")
    index = keep(_blocks(rows, ROWS_PER_BLOCK).select("id", "values", "width", "block").groupBy("width", "block").applyInArrow(
        _sliced, "width int, least long, bits int, ids binary, slices binary"), "bit-slices")
    asked = _blocks(rows.where("query"), QUERIES_PER_BLOCK).select("id", "values", "width", "block").groupBy("width", "block").applyInArrow(
        _query_block, "width int, query_block long, query_ids binary, query_values binary")
    asked = keep(asked, "queries")
    # Every block of queries meets every block of rows of its vector length once.
    blocks = asked.groupBy("width").agg(F.collect_set("query_block").alias("query_blocks"))
    pairs = index.join(blocks, "width").withColumn("query_block", F.explode("query_blocks")).drop("query_blocks").join(asked, ["width", "query_block"])
    best = pairs.select("width", "least", "bits", "ids", "slices", "query_ids", "query_values").repartition(
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))).mapInArrow(_search(k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("vec_id").alias(id_column), "score")


def _query_block(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    values = table["values"].combine_chunks().flatten().to_numpy().astype(np.int64)
    return pa.table({"width": pa.array([key[0].as_py()], pa.int32()), "query_block": pa.array([key[1].as_py()], pa.int64()),
                     "query_ids": [table["id"].to_numpy().astype(np.int64).tobytes()], "query_values": [values.tobytes()]})


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return top_inner_products(read_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
