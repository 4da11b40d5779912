"""Exact removal of long repeated passages with a column-wise suffix order.

A byte is removed when it lies in a string of ``length`` bytes that also starts somewhere
else in the corpus. Whether one does is read from the order of all suffixes: a suffix
repeats for ``length`` bytes exactly when its common prefix with a neighbour in that
order is so long.

The order is built column by column for many texts at once: each round puts one more
symbol in front of every text's current suffix, re-sorts the suffixes by that symbol
(their previous order breaks ties, as in a Burrows-Wheeler transform) and updates the
common prefixes of neighbours. Symbols are read from a file that holds the columns one
after another, so only the order and the common prefixes stay in memory.

To deal this over a cluster, texts are first cut so that equal strings meet in one task
and in one column. Every window of ``length`` bytes has an anchor: its least frequent
short substring, ties broken by hash and then by place. Equal windows have equal anchors
at equal offsets, so a window only has to be compared within its anchor's group.
Consecutive windows with one anchor form a run. Anchors that occur once are dropped,
equal runs of one anchor are counted once, and the rest is ordered as above. Preferring
infrequent anchors keeps passages that a large share of all documents hold from pulling
these documents' other text into one group: runs inside such a passage are equal and
collapse before they are dealt out.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from orderlake.llm.storage import keep, read_table
from orderlake.llm.words import mix, text_blocks, utf8_buffers

LENGTH = 400
_GRAM = 32  # a power of two
_BUCKETS = 1 << 20
_SLICE = 1 << 14
_BLOCK = 1 << 18
_PAD = 255  # never part of UTF-8 text


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``_GRAM`` bytes that start at each place."""
    h, width = data.astype(np.uint64) + np.uint64(1), 1
    factor = 0x9E3779B97F4A7C15
    while width < _GRAM:
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor = factor * 0xD6E8FEB86659FD93 & (1 << 64) - 1
        width *= 2
    return mix(h)


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    return np.minimum(values[:len(values) - (width - done)], values[width - done:]) if width > done else values


def _runs(data: np.ndarray, bounds: np.ndarray, length: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, count, anchor, offset of the anchor from the start) of each run."""
    hashes = _gram_hashes(data)
    place = np.arange(len(hashes), dtype=np.uint64)
    rank = common[hashes >> np.uint64(44)].astype(np.uint64) << np.uint64(61)
    rank |= (hashes >> np.uint64(35)) << np.uint64(32) | place
    anchor_at = (_sliding_least(rank, length - _GRAM + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int8)
    long = np.flatnonzero(np.diff(bounds) >= length)
    inside[bounds[long]] += 1
    inside[bounds[long + 1] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(inside[:len(anchor_at)], dtype=np.int8))
    at = anchor_at[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(at) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(new)
    count = np.diff(first, append=len(starts))
    start, at = starts[first], at[first]
    text = np.searchsorted(bounds, start, "right") - 1
    return text, start - bounds[text], count, hashes[at], at - start


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many substrings fall in each bucket, as (slice of buckets, packed counts)."""
    seen, waiting, size = np.zeros(_BUCKETS, np.int64), [], 0
    for batch in batches:
        data, bounds = utf8_buffers(batch.column(0))
        for at, to in text_blocks(bounds, _BLOCK):
            waiting.append((_gram_hashes(data[bounds[at]:bounds[to]]) >> np.uint64(44)).astype(np.int32))
            size += len(waiting[-1])
            if size >= _BUCKETS:
                seen += np.bincount(np.concatenate(waiting), minlength=_BUCKETS)
                waiting, size = [], 0
    if waiting:
        seen += np.bincount(np.concatenate(waiting), minlength=_BUCKETS)
    if seen.any():
        slices = seen.reshape(-1, _SLICE)
        yield pa.record_batch([pa.array(np.arange(len(slices), dtype=np.int32)),
                               pa.array([n.astype(np.min_scalar_type(n.max())).tobytes() for n in slices], pa.binary())], ["slice", "counts"])


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of packed counts by slice."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for at, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            total[at] = total.get(at, 0) + np.frombuffer(counts, f"u{len(counts) // _SLICE}").astype(np.int64)
    for at, counts in total.items():
        yield pa.record_batch([pa.array([at], pa.int32()), pa.array([counts.tobytes()], pa.binary())], ["slice", "counts"])


def _common_grams(texts: DataFrame) -> np.ndarray:
    """Levels 0 to 7 of how frequent substrings are in all ``texts``, by hash.

    They only steer how work is dealt out: results are the same for any levels.
    """
    schema = "slice int, counts binary"
    sums = texts.select("text").mapInArrow(_count_grams, schema).repartition("slice").mapInArrow(_add_counts, schema)
    seen = np.zeros((_BUCKETS // _SLICE, _SLICE), np.int64)
    for row in sums.collect():
        seen[row["slice"]] = np.frombuffer(row["counts"], np.int64)
    usual = max(16.0, 4 * float(np.median(seen)))
    return np.clip(np.log2(np.maximum(seen.ravel() / usual, 0.5)) + 1, 0, 7).astype(np.uint8)


def _order_columns(blocks: list[np.ndarray], first: np.ndarray, count: np.ndarray, length: int) -> np.ndarray:
    """Marks, one packed row of bits for each text, of the starts whose window repeats.

    ``blocks`` hold the texts' symbols as (column, text) arrays; text ``i`` has windows
    starting in columns ``first[i]`` to ``first[i] + count[i] - 1``.
    """
    texts, columns = len(first), blocks[0].shape[0]
    marks = np.zeros((texts, -(-columns // 8)), np.uint8)
    order = np.arange(texts)
    # order[k - 1] and order[k] agree from the current column up to, not including, reach[k].
    reach = np.full(texts, columns, np.int16 if columns < 1 << 15 else np.int32)
    reach[0] = 0
    for column in range(columns - 1, -1, -1):
        symbols = np.concatenate([b[column] for b in blocks])[order]
        moved = np.argsort(symbols, kind="stable")
        symbols = symbols[moved]
        gap = np.diff(moved)
        new = np.empty_like(reach)
        new[0] = 0
        new[1:] = reach[moved[1:]]
        apart = np.flatnonzero((gap > 1) & (symbols[1:] == symbols[:-1]))
        if len(apart):
            # The least reach between both old places, from minima over powers of two.
            level = np.frexp(gap[apart].astype(np.float64))[1] - 1
            left, right = moved[apart] + 1, moved[apart + 1] + 1
            least = reach
            for power in range(int(level.max()) + 1):
                now = np.flatnonzero(level == power)
                if len(now):
                    new[apart[now] + 1] = np.minimum(least[left[now]], least[right[now] - (1 << power)])
                least = np.minimum(least[:-(1 << power)], least[1 << power:]) if len(least) > 1 << power else least
        new[1:][symbols[1:] != symbols[:-1]] = column
        order, reach = order[moved], new
        if column + length <= columns:
            alike = reach >= column + length
            alike[:-1] |= alike[1:]
            found = order[alike]
            offset = column - first[found]
            ok = (offset >= 0) & (offset < count[found])
            found, offset = found[ok], offset[ok]
            marks[found, offset >> 3] |= (128 >> (offset & 7)).astype(np.uint8)
    return marks


def _repeated_starts(length: int):
    """Task function: marks of the repeated windows of a group-complete set of runs."""
    before = length - _GRAM

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with tempfile.TemporaryFile() as spool:
            sizes, kept, seen = [], [], set()
            for batch in batches:
                rows = []
                for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if row[:2] not in seen:  # a repeated document brings its runs again
                        seen.add(row[:2])
                        rows.append(row)
                for at in range(0, len(rows), 8192):
                    part = rows[at:at + 8192]
                    symbols = np.full((len(part), before + length), _PAD, np.uint8)
                    for i, (_, _, offset, _, text) in enumerate(part):
                        symbols[i, before - offset:before - offset + len(text)] = np.frombuffer(text, np.uint8)
                    spool.write(np.ascontiguousarray(symbols.T).data)
                    sizes.append(len(part))
                    kept += [row[:4] for row in part]
            if not kept:
                return
            del seen
            spool.flush()
            blocks, at = [], 0
            for n in sizes:
                blocks.append(np.memmap(spool, np.uint8, "r", at, (before + length, n)))
                at += (before + length) * n
            anchor, content, offset, count = (np.array(c, np.int64) for c in zip(*kept, strict=True))
            marks = _order_columns(blocks, before - offset, count, length)
            any_marked = np.flatnonzero(marks.any(axis=1))
            for at in range(0, len(any_marked), 10_000):
                now = any_marked[at:at + 10_000]
                yield pa.record_batch([pa.array(anchor[now]), pa.array(content[now]), pa.array([marks[i].tobytes() for i in now], pa.binary())],
                                      ["anchor", "content", "marks"])

    return run


def _spans(runs: list[dict], length: int) -> list[tuple[int, int]]:
    """Maximal removed ranges of one text from its runs with repeated starts."""
    found = []
    for r in runs:
        if r["marks"] is None:
            found.append((r["start"], r["start"] + r["n"] - 1 + length))
            continue
        bits = np.unpackbits(np.frombuffer(r["marks"], np.uint8), count=r["n"])
        edges = np.flatnonzero(np.diff(bits, prepend=0, append=0).astype(bool)).tolist()
        found += [(r["start"] + a, r["start"] + b - 1 + length) for a, b in zip(edges[::2], edges[1::2], strict=True)]
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def _same_text(a: DataFrame, b: DataFrame) -> Column:
    return a["id"].eqNullSafe(b["id"]) & (a["key"] == b["key"])


def remove_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   length: int = LENGTH, whole_characters: bool = False) -> DataFrame:
    """``docs`` with (n_bytes, spans, kept) for the text: it without the bytes of repeated strings.

    A string of ``length`` bytes repeats when it also starts anywhere else: in another
    row, or elsewhere in the same text. ``spans`` are the maximal removed ranges
    (start, stop) in bytes and ``kept`` the remaining UTF-8 bytes. With
    ``whole_characters``, characters that are only partly covered are kept whole.
    Null texts count as empty; texts shorter than ``length`` are returned as they are;
    repeated rows are copies of each other, so both lose all their bytes if long enough.
    Every row keeps its other columns; those that have the names of new ones are replaced.
    """
    if length < 2 * _GRAM:
        raise ValueError(f"length must be at least {2 * _GRAM}")
    others = [f for f in docs.schema.fields if f.name not in (id_column, text_column, "n_bytes", "spans", "kept")]
    own = [f"own{i}" for i in range(len(others))]
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       *(F.col(f.name).alias(o) for f, o in zip(others, own, strict=True))).withColumn("key", F.xxhash64("text"))
    texts = rows.select("id", "text", "key")
    long = texts.where(F.octet_length("text") >= length)
    common = _common_grams(long)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8_buffers(batch.column(2))
            for at, to in text_blocks(bounds, _BLOCK):
                low = bounds[at]
                block = data[low:bounds[to]]
                text, start, count, anchor, offset = _runs(block, bounds[at:to + 1] - low, length, common)
                view, place = memoryview(block), start + (bounds[at:to] - low)[text]
                content = np.fromiter((xxh3_64_intdigest(view[a:b]) for a, b in zip(
                    place.tolist(), (place + count + length - 1).tolist(), strict=True)), np.uint64, len(place))
                pick = pa.array(text + at)
                yield pa.record_batch([batch.column(0).take(pick), batch.column(1).take(pick), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                                       pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(offset.astype(np.int32))], names)

    id_type = texts.schema["id"].dataType
    names = ["id", "key", "anchor", "content", "start", "n", "offset"]
    schema = T.StructType([T.StructField("id", id_type), *(T.StructField(n, T.LongType()) for n in names[1:4]),
                           *(T.StructField(n, T.IntegerType()) for n in names[4:])])
    runs = keep(long.select("id", "key", "text").mapInArrow(cut, schema), "runs")
    again = runs.groupBy("anchor").agg(F.count("*").alias("c"), (F.min("content") != F.max("content")).alias("several")).where("c > 1")
    runs = keep(runs.join(again.drop("c"), "anchor"), "repeated-anchors")
    kinds = keep(runs.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.max("several").alias("several"), F.min(F.struct("id", "key", "start", "n", "offset")).alias("one")), "run-kinds")

    wanted = kinds.where("several").groupBy("one.id", "one.key").agg(
        F.collect_list(F.struct("anchor", "content", "one.start", "one.n", "one.offset")).alias("cuts"))
    piece = long.join(wanted, _same_text(long, wanted)).select(F.encode("text", "UTF-8").alias("text"), F.explode("cuts").alias("c"))
    piece = piece.select("c.anchor", "c.content", "c.offset", "c.n", F.expr(f"substring(text, c.start + 1, c.n + {length - 1})").alias("text"))
    marks = keep(piece.repartition("anchor").mapInArrow(_repeated_starts(length), "anchor long, content long, marks binary"), "marks")
    repeated = kinds.select("anchor", "content", "copies").join(marks, ["anchor", "content"], "left").where("copies > 1 or marks is not null")
    per_text = runs.select("id", "key", "anchor", "content", "start", "n").join(repeated, ["anchor", "content"]).groupBy("id", "key").agg(
        F.collect_set(F.struct("start", "n", F.expr("if(copies > 1, null, marks)").alias("marks"))).alias("runs"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, sizes = [], [], []
            for text, found in zip(batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                text, found = text.as_py(), found.as_py()
                now, left, at = [], [], 0
                for a, b in _spans(found, length) if found else []:
                    if whole_characters:
                        while a < b and text[a] & 0xC0 == 0x80:
                            a += 1
                        while b > a and b < len(text) and text[b] & 0xC0 == 0x80:
                            b -= 1
                    left.append(text[at:a])
                    now.append({"start": a, "stop": b})
                    at = b
                spans.append(now)
                kept.append(b"".join([*left, text[at:]]) if now else text)
                sizes.append(len(text))
            yield pa.record_batch([batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                                   pa.array(kept, pa.binary()), *batch.columns[3:]], ["id", "n_bytes", "spans", "kept", *own])

    out = T.StructType([T.StructField(id_column, id_type), T.StructField("n_bytes", T.LongType()),
                        T.StructField("spans", T.ArrayType(T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType())]))),
                        T.StructField("kept", T.BinaryType()), *others])
    return rows.join(per_text, _same_text(rows, per_text), "left").select(rows["id"], "text", "runs", *own).mapInArrow(drop, out)


def suffix_array_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What removing every repeated 400-byte string takes from each document, and what is left:
    ``text`` reads characters that were cut apart as replacement marks."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["stop"] - s["start"])
    return remove_repeats(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
