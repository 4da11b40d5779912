"""Document quality from random Fourier features of text statistics.

Each text is summarised by a few statistics: lengths, shares of kinds of characters,
repetition. Random Fourier features turn them into coordinates whose inner products
approximate a Gaussian kernel, so a linear ridge fit on them is a kernel fit. Its normal
equations are sums over rows: every task adds up its own and Spark adds the tasks'. An
isotonic curve then maps raw scores to shares of the label among similar scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.columns import fold_of, with_text_columns
from orderlake.llm.storage import keep, read_table
from orderlake.llm.words import scan_words, utf8_buffers

FEATURES = 256
RIDGE = 1.0
_BINS = 2000

# Kinds of bytes: upper case, lower case, digits, line ends, other white space, sentence
# marks, other ASCII, and bytes of other characters.
_KIND = np.full(256, 6, np.uint8)
_KIND[128:] = 7
_KIND[ord("A"):ord("Z") + 1] = 0
_KIND[ord("a"):ord("z") + 1] = 1
_KIND[ord("0"):ord("9") + 1] = 2
_KIND[ord("\n")] = 3
_KIND[list(b" \t\r\x0b\x0c")] = 4
_KIND[list(b".,;:'\"?-()")] = 5
STATISTICS = 8 + 6


def text_statistics(column: pa.Array) -> np.ndarray:
    """(text, statistic): all zero for texts without a byte."""
    data, bounds = utf8_buffers(column)
    out = np.zeros((len(column), STATISTICS))
    for block in scan_words(column):
        texts, sizes = len(block.bounds) - 1, np.diff(block.bounds)
        edges = bounds[block.first:block.first + texts + 1]
        length = np.diff(edges)
        kinds = np.bincount(np.repeat(np.arange(texts) * 8, length) + _KIND[data[edges[0]:edges[-1]]], minlength=texts * 8).reshape(texts, 8)
        text = np.repeat(np.arange(texts), sizes)
        order = np.lexsort((block.hashes, text))
        again = np.zeros(len(order), bool)
        again[1:] = (block.hashes[order][1:] == block.hashes[order][:-1]) & (text[1:] == text[:-1])
        marked = _KIND[block.last_bytes]
        many, words = np.maximum(length, 1), np.maximum(sizes, 1)
        own = out[block.first:block.first + texts]
        own[:, :8] = np.sqrt(kinds / many[:, None])
        own[:, 8] = np.log1p(length) / 10
        own[:, 9] = np.log1p(length / words) / 3
        own[:, 10] = np.bincount(text[again], minlength=texts) / words
        own[:, 11] = np.bincount(text, marked == 6, texts) / words
        own[:, 12] = np.bincount(text, marked == 5, texts) / words
        own[:, 13] = np.log1p(kinds[:, 3]) / 5
        own[length == 0] = 0
    return out


@dataclass
class QualityModel:
    center: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    levels: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        waves = np.cos((statistics - self.center) / self.spread @ self.directions + self.shifts)
        return np.concatenate([waves * np.sqrt(2 / len(self.shifts)), np.ones((len(statistics), 1))], axis=1)

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.raw(statistics), self.steps, self.levels), 0, 1)


def _isotonic(ones: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Non-decreasing shares closest to ``ones / n``, by pooling neighbours out of order."""
    pools: list[list[float]] = []
    for a, b in zip(ones.tolist(), n.tolist(), strict=True):
        pools.append([a, b, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [x + y for x, y in zip(pools[-1], last, strict=True)]
    return np.concatenate([np.full(int(k), a / b) for a, b, k in pools])


def _sum_arrays(rows: DataFrame) -> np.ndarray:
    """The sum of (slot, values) rows by slot, as a matrix."""
    found = rows.select("slot", F.posexplode("values").alias("at", "value")).groupBy("slot", "at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros((int(found["slot"].max()) + 1, int(found["at"].max()) + 1))
    out[found["slot"], found["at"]] = found["value"]
    return out


def train_quality(rows: DataFrame, features: int = FEATURES, ridge: float = RIDGE) -> QualityModel:
    """Fit on all rows of (statistics array<double>, label 0/1).

    Without a labelled row, every text scores 0.5.
    """
    each = [F.struct(F.avg(F.col("statistics")[i]), F.stddev_pop(F.col("statistics")[i])) for i in range(STATISTICS)]
    about = rows.agg(F.count("*").alias("n"), F.array(*each).alias("each")).first()
    rng = np.random.default_rng(11)
    center, spread = np.zeros(STATISTICS), np.ones(STATISTICS)
    if about["n"]:
        center, spread = np.array([[*e] for e in about["each"]]).T
    model = QualityModel(center, np.where(spread > 1e-9, spread, 1.0), rng.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, features)),
                         rng.uniform(0, 2 * np.pi, features), np.zeros(features + 1), np.array([0.0]), np.array([0.5]))
    if not about["n"]:
        return model

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return batch.column(0).flatten().to_numpy().reshape(-1, STATISTICS), batch.column(1).to_numpy().astype(float)

    def normal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((features + 1, features + 2))
        for batch in batches:
            statistics, label = read(batch)
            x = model.features(statistics)
            total += x.T @ np.column_stack([x, label])
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(list(total))], ["slot", "values"])

    sums = _sum_arrays(rows.mapInArrow(normal, "slot long, values array<double>"))
    model.weights = np.linalg.solve(sums[:, :-1] + ridge * np.eye(features + 1), sums[:, -1])

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, _BINS))
        for batch in batches:
            statistics, label = read(batch)
            place = np.clip((model.raw(statistics) + 0.5) / 2 * _BINS, 0, _BINS - 1).astype(np.int64)
            total += np.bincount(place, label, _BINS), np.bincount(place, minlength=_BINS)
        yield pa.record_batch([pa.array([0, 1]), pa.array(list(total))], ["slot", "values"])

    ones, n = _sum_arrays(rows.mapInArrow(calibrate, "slot long, values array<double>"))
    used = np.flatnonzero(n)
    model.steps, model.levels = (used + 0.5) / _BINS * 2 - 0.5, _isotonic(ones[used], n[used])
    return model


def add_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with ``statistics`` of each whole text; a column of that name is replaced."""
    return with_text_columns(docs, text_column, [T.StructField("statistics", T.ArrayType(T.DoubleType()))],
                             lambda texts: [pa.array(list(text_statistics(texts)), pa.list_(pa.float64()))])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs``, which have ``statistics``, with ``score`` from 0 to 1; null and empty texts are scored too."""
    return with_text_columns(docs, "statistics", [T.StructField("score", T.DoubleType())],
                             lambda found: [pa.array(model.score(found.flatten().to_numpy().reshape(-1, STATISTICS)))])


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(fold_of("doc_id", 5) == 0, F.lit(True))
    docs = keep(add_statistics(read_table(spark, root, "documents").select("doc_id", "text")).drop("text"), "statistics")
    labels = read_table(spark, root, "labels").where(~held_out & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    model = train_quality(keep(docs.join(labels, "doc_id").select("statistics", "label"), "labelled"))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
