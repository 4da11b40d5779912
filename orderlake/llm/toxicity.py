"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, every term has a short vector, and the inner product of two
terms' vectors is the weight of their meeting in one text: an insult next to the mention
of a group can count for more than both alone. Terms are represented by hashes. The
terms chosen are those most associated with the label, alone or where two of them meet:
words that are harmless alone can be toxic together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.columns import fold_of, with_text_columns
from orderlake.llm.storage import keep, read_table
from orderlake.llm.words import HashIndex, scan_words

MOST_TRAINING_ROWS = 20_000
LEAST_DOCUMENTS = 3
LEAST_ASSOCIATION = 3.5  # standard deviations from the average share of labelled texts
LEAST_PAIR_ASSOCIATION = 6.0  # as above, from the share of the pair's more telling term; high, as pairs are many
FACTORS = 4
_PAIRED_AT_ONCE = 256
_TEXTS_AT_ONCE = 1024


@dataclass
class FactorizationMachine:
    """score = sigmoid(bias + sum of weights + sum over pairs of terms of their vectors' product)."""

    terms: HashIndex
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def raw(self, terms: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Scores before the sigmoid; text ``i`` has ``terms[edges[i]:edges[i + 1]]``."""
        text, n = np.repeat(np.arange(len(edges) - 1), np.diff(edges)), len(edges) - 1
        total = self.bias + np.bincount(text, self.weights[terms], n)
        for v in self.vectors.T:
            own = v[terms]
            total += (np.bincount(text, own, n) ** 2 - np.bincount(text, own ** 2, n)) / 2
        return total


def _distinct_terms(column: pa.Array, terms: HashIndex | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, terms, edges) per block: each text's distinct words, or the known ones' numbers."""
    for block in scan_words(column):
        text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
        values = block.hashes
        if terms is not None:
            where, values = terms.find(values)
            text = text[where]
        order = np.lexsort((values, text))
        text, values = text[order], values[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
        yield block.first, values[new], np.searchsorted(text[new], np.arange(len(block.bounds)))


def _term_counts(rows: DataFrame) -> DataFrame:
    """(term, n, ones): in how many texts, and in how many labelled 1, each term stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
            for first, terms, edges in _distinct_terms(batch.column(0)):
                found, which = np.unique(terms, return_inverse=True)
                label = np.repeat(labels[first:first + len(edges) - 1], np.diff(edges))
                yield pa.record_batch([pa.array(found.view(np.int64)), pa.array(np.bincount(which, minlength=len(found))),
                                       pa.array(np.bincount(which, label, len(found)).astype(np.int64))], ["term", "n", "ones"])

    return rows.mapInArrow(count, "term long, n long, ones long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"))


def _associated_terms(counts: DataFrame, mean: float) -> np.ndarray:
    """Hashes of the terms whose share of labelled texts differs clearly from the average."""
    spread = F.sqrt(F.col("n") * mean * (1 - mean)) + 0.5
    strengths = counts.withColumn("strength", F.abs(F.col("ones") - F.col("n") * mean) / spread)
    chosen = strengths.where((F.col("n") >= LEAST_DOCUMENTS) & (F.col("strength") >= LEAST_ASSOCIATION))
    return chosen.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64)


def _excess(found: np.ndarray, n: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Standard deviations by which ``found`` of ``n`` texts exceed ``share``."""
    return (found - n * share) / (np.sqrt(n * share * (1 - share)) + 0.5)


def _least_meetings(share: float) -> int:
    """The fewest texts of a label with this share that can make a pair associated with it."""
    n = np.arange(1, MOST_TRAINING_ROWS * 100)
    enough = _excess(n, n, np.float64(share)) >= LEAST_PAIR_ASSOCIATION
    return int(n[enough.argmax()]) if enough.any() else len(n)


def _paired_terms(rows: DataFrame, counts: DataFrame, mean: float) -> np.ndarray:
    """Hashes of the terms of all pairs that tell clearly more of the label than either term.

    All pairs are counted whose terms stand in enough texts to be associated at all.
    """
    often = counts.where((F.col("ones") >= _least_meetings(mean)) | (F.col("n") - F.col("ones") >= _least_meetings(1 - mean))).toPandas()
    hashes = often["term"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    index, share = HashIndex(hashes), (often["ones"] / often["n"]).to_numpy(float)[order]
    terms, edges, labels = _known_terms(rows, index)
    text, size = np.repeat(np.arange(len(labels)), np.diff(edges)), len(hashes)

    def meetings(first: int, label: int) -> np.ndarray:
        """In how many texts with ``label`` the terms from ``first`` on meet all later ones."""
        total = np.zeros((min(_PAIRED_AT_ONCE, size - first), size - first), np.float32)
        chosen = np.flatnonzero(labels == label)
        place = np.full(len(labels), -1)
        place[chosen] = np.arange(len(chosen))
        use = (place[text] >= 0) & (terms >= first)
        row, column = place[text[use]], terms[use] - first
        for at in range(0, len(chosen), _TEXTS_AT_ONCE):
            a, b = np.searchsorted(row, [at, at + _TEXTS_AT_ONCE])
            holds = np.zeros((_TEXTS_AT_ONCE, size - first), np.float32)
            holds[row[a:b] - at, column[a:b]] = 1
            total += holds[:, :len(total)].T @ holds
        return total

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in batch.column(0).to_pylist():
                ones, zeros = meetings(first, 1), meetings(first, 0)
                own, other = share[first:first + len(ones), None], share[None, first:]
                strength = np.maximum(_excess(ones, ones + zeros, np.maximum(np.maximum(own, other), mean)),
                                      _excess(zeros, ones + zeros, 1 - np.minimum(np.minimum(own, other), mean)))
                a, b = np.nonzero(np.triu(strength >= LEAST_PAIR_ASSOCIATION, 1))
                yield pa.record_batch([pa.array(np.union1d(a, b) + first)], ["term"])

    blocks = -(-size // _PAIRED_AT_ONCE)
    pairs = rows.sparkSession.range(0, blocks * _PAIRED_AT_ONCE, _PAIRED_AT_ONCE, max(1, blocks)).mapInArrow(compare, "term long")
    return index.keys[pairs.distinct().toPandas()["term"].to_numpy(np.int64)]


def _known_terms(rows: DataFrame, index: HashIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(terms, edges, labels) of all texts, with terms as their numbers in ``index``."""

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, terms, edges in _distinct_terms(batch.column(0), index):
                yield pa.record_batch([pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(terms, pa.int32())),
                                       batch.column(1).slice(first, len(edges) - 1)], ["terms", "label"])

    found = rows.mapInArrow(known, "terms array<int>, label int").toArrow()
    lists = found["terms"].combine_chunks()
    edges = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64)
    return lists.flatten().to_numpy(), edges, found["label"].to_numpy()


def _fit(terms: np.ndarray, edges: np.ndarray, labels: np.ndarray, index: HashIndex, steps: int = 300, penalty: float = 0.3) -> FactorizationMachine:
    """Minimise the penalised log loss with Adam steps over all rows."""
    size, n = len(index.keys), len(labels)
    text = np.repeat(np.arange(n), np.diff(edges))
    mean = min(max(labels.mean() if n else 0.5, 1e-3), 1 - 1e-3)
    model = FactorizationMachine(index, float(np.log(mean / (1 - mean))), np.zeros(size), np.random.default_rng(7).normal(0, 0.05, (size, FACTORS)))
    if not n or not size:
        return model
    state = np.concatenate([[model.bias], model.weights, model.vectors.ravel()])
    first, second = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(model.raw(terms, edges), -30, 30))) - labels
        slopes = [np.array([error.sum()]), np.bincount(terms, error[text], size) + penalty * model.weights]
        factors = np.empty_like(model.vectors)
        for f, v in enumerate(model.vectors.T):
            own = v[terms]
            factors[:, f] = np.bincount(terms, error[text] * (np.bincount(text, own, n)[text] - own), size) + 5 * penalty * v
        slope = np.concatenate([*slopes, factors.ravel()])
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope ** 2
        state = state - 0.05 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        model.bias, model.weights, model.vectors = float(state[0]), state[1:size + 1], state[size + 1:].reshape(size, FACTORS)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
                   most_rows: int = MOST_TRAINING_ROWS) -> FactorizationMachine:
    """Fit on at most ``most_rows`` labelled documents, picked by a hash of their id.

    The model has every term that is associated with the label in these documents, alone or
    in a pair with another. Other columns of both tables are not looked at.
    """
    picked = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull()).groupBy(F.col(id_column).alias("id")).agg(
        F.max(F.col(label_column).cast("int")).alias("label")).orderBy(F.xxhash64("id"), "id").limit(most_rows)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    rows = keep(texts.join(F.broadcast(picked), "id").select("text", "label"), "labelled")
    mean, counts = rows.agg(F.avg("label")).first()[0] or 0.0, keep(_term_counts(rows), "term-counts")
    index = HashIndex(np.union1d(_associated_terms(counts, mean), _paired_terms(rows, counts, mean)))
    terms, edges, labels = _known_terms(rows, index)
    return _fit(terms.astype(np.int64), edges, labels.astype(float), index)


def score_toxicity(docs: DataFrame, model: FactorizationMachine, text_column: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability of the label, from 0 to 1.

    Texts that are null, empty or without known terms get the score of a text without
    terms. A column of ``docs`` named ``score`` is replaced.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        out = np.full(len(column), model.bias)
        for first, terms, edges in _distinct_terms(column, model.terms):
            out[first:first + len(edges) - 1] = model.raw(terms, edges)
        return [pa.array(1 / (1 + np.exp(-np.clip(out, -30, 30))))]

    return with_text_columns(docs, text_column, [T.StructField("score", T.DoubleType())], compute)


def held_out(folds: int, left_out: int) -> Column:
    return F.coalesce(fold_of("doc_id", folds) == left_out, F.lit(True))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~held_out(3, 1))
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
