"""I-Match document fingerprints over randomised lexicons.

Only terms within a band of inverse document frequency count: terms that most documents
hold say nothing about a text, and terms found almost nowhere are often errors. Many random
subsets of that lexicon are fixed in advance, from half of its terms down to one in a
thousand. A fingerprint holds one hash for each subset, over all distinct terms that the text
shares with it. An edit changes the hashes of large subsets almost surely and those of small
ones seldom; small subsets in turn hold no term of a short text. Two texts are therefore
compared by those subsets of which they hold few terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.columns import with_text_columns
from orderlake.llm.storage import read_table
from orderlake.llm.words import HashIndex, mix, scan_words

LEAST_SHARE, MOST_SHARE = 0.001, 0.05
SIZES = 10
SUBSETS = 32  # of each size
_SPLITS = 64


def lexicon(docs: DataFrame, text_column: str = "text", least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> HashIndex:
    """Hashes of the terms found in ``least_share`` to ``most_share`` of all documents.

    A document counts once for each of its terms, so at most the mean number of terms of
    a document, divided by ``least_share``, can be in the lexicon.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in scan_words(batch.column(0)):
                text = np.repeat(np.arange(len(block.bounds) - 1), np.diff(block.bounds))
                order = np.lexsort((text, block.hashes))
                terms, text = block.hashes[order], text[order]
                new = np.ones(len(terms), bool)
                new[1:] = (terms[1:] != terms[:-1]) | (text[1:] != text[:-1])
                found.append(np.unique(terms[new], return_counts=True))
            terms, which = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
            n = np.bincount(which, np.concatenate([f[1] for f in found]), len(terms)).astype(np.int32)
            yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(n)], ["term", "n"])

    total = docs.count()
    counts = docs.select(text_column).mapInArrow(count, "term long, n int").groupBy("term").agg(F.sum("n").alias("n"))
    chosen = counts.where(F.col("n").between(least_share * total, most_share * total)).select("term").toPandas()
    return HashIndex(chosen["term"].to_numpy(np.int64).view(np.uint64))


def _hashes(column: pa.Array, terms: HashIndex) -> np.ndarray:
    """One byte for each text, size and subset; 0 if the text holds none of the subset's terms."""
    out = np.zeros((len(column), SIZES, SUBSETS), np.uint8)
    for block in scan_words(column):
        texts = len(block.bounds) - 1
        text = np.repeat(np.arange(texts), np.diff(block.bounds))
        where, _ = terms.find(block.hashes)
        # A text without any lexicon term is described by all its words instead.
        known = np.bincount(text[where], minlength=texts) > 0
        use = ~known[text]
        use[where] = True
        text, values = text[use], block.hashes[use]
        order = np.lexsort((values, text))
        text, values = text[order], values[order]
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
        text, values = text[new] + block.first, values[new]
        for subset in range(SUBSETS):
            owner, drawn = text, mix(values + np.uint64((subset + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
            for size in range(SIZES):
                # A term belongs to the subset of this size if its draw lies below 2 ** -(size + 1).
                inside = drawn < np.uint64(1 << 63 - size)
                owner, drawn = owner[inside], drawn[inside]
                if not len(owner):
                    break
                starts = np.flatnonzero(np.diff(owner, prepend=-1))
                out[owner[starts], size, subset] = mix(np.add.reduceat(drawn, starts)) % np.uint64(255) + np.uint64(1)
    return out


def _digits(hashes: np.ndarray) -> pa.Array:
    digits, width = hashes.tobytes().hex(), 2 * SIZES * SUBSETS
    return pa.array([digits[i * width:(i + 1) * width] for i in range(len(hashes))], pa.string())


def _likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes, from 0 to 1, among subsets that hold a term of either text. Sizes
    at which more than three quarters of the subsets do are left out, unless all others are empty."""
    filled = (a > 0) | (b > 0)
    held, same = filled.sum(2), (filled & (a == b)).sum(2)
    few = held <= SUBSETS * 3 // 4
    few |= ((held * few).sum(1) == 0)[:, None]
    held, same = (held * few).sum(1), (same * few).sum(1)
    return np.where(held > 0, same / np.maximum(held, 1), 1.0)


def add_fingerprint(docs: DataFrame, terms: HashIndex, text_column: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with a fingerprint of each whole text: two hexadecimal digits for each subset.

    Equal texts have equal fingerprints; null and empty texts and texts without words
    have all zeros. A column of ``docs`` called ``name`` is replaced.
    """
    return with_text_columns(docs, text_column, [T.StructField(name, T.StringType())], lambda texts: [_digits(_hashes(texts, terms))])


def compare_texts(rows: DataFrame, terms: HashIndex, text_column: str, others: list[str]) -> DataFrame:
    """The fingerprint of ``text_column`` against those of ``others``, text columns as well.

    Every text column is replaced by its fingerprint; ``near_<other>`` is the likeness of the
    first one's to the other's. Texts without words are alike.
    """
    texts = [text_column, *others]
    kept = [c for c in rows.columns if c not in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = {c: _hashes(batch.column(c), terms) for c in texts}
            near = [pa.array(_likeness(hashes[text_column], hashes[c])) for c in others]
            yield pa.record_batch([*[batch.column(c) for c in kept], *map(_digits, hashes.values()), *near],
                                  [*kept, *texts, *[f"near_{c}" for c in others]])

    made = [T.StructField(c, T.StringType()) for c in texts] + [T.StructField(f"near_{c}", T.DoubleType()) for c in others]
    return rows.select(*kept, *texts).mapInArrow(run, T.StructType([*rows.select(*kept).schema.fields, *made]))


def with_next_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, text, next_text): each text and that of the next lower id; the first id follows the last.

    Documents are dealt out by ranges of ids. The highest document of each range also
    goes to the range above, whose lowest document it follows. Null texts become empty;
    rows with a null id come last, and rows that repeat an id follow each other by text.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    cuts = sorted(set(rows.select(F.percentile_approx("id", [i / _SPLITS for i in range(1, _SPLITS)])).first()[0] or []))
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda c: c < F.col("id"))) if cuts else F.lit(0)
    ranged = rows.withColumn("range", F.when(F.col("id").isNull(), -1).otherwise(place)).withColumn("digest", F.xxhash64("text"))
    tops = {r["range"]: r["top"] for r in ranged.groupBy("range").agg(F.max(F.struct("id", "digest")).alias("top")).collect()}
    order = sorted(tops)
    guest = F.lit(None).cast("int")
    for i, low in enumerate(order):
        is_top = F.col("id").eqNullSafe(F.lit(tops[low]["id"])) & (F.col("digest") == tops[low]["digest"])
        guest = F.when((F.col("range") == low) & is_top, order[(i + 1) % len(order)]).otherwise(guest)
    both = F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("guest")), F.struct(guest.alias("range"), F.lit(True).alias("guest")))
    dealt = ranged.select("id", "text", "digest", F.explode(both).alias("to")).where("to.range is not null").select("id", "text", "digest", "to.*")
    following = F.lead("text").over(Window.partitionBy("range").orderBy("guest", F.desc_nulls_last("id"), F.desc("digest")))
    return dealt.withColumn("next_text", following).where("not guest").select(F.col("id").alias(id_column), F.col("text").alias(text_column), "next_text")


def edited_document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How well fingerprints tell an edited copy of a document from another document.

    The edited text ends in the beginning of the next document instead of its own last
    third.
    """
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    terms = lexicon(docs)
    n, third = F.char_length("text"), F.floor(F.char_length("text") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (n - third).cast("int")), F.substring("next_text", F.lit(1), third))
    texts = with_next_text(docs).select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2(edited, 256).alias("edited_sha256"), "text", edited.alias("edited"), F.col("next_text").alias("next"))
    return compare_texts(texts, terms, "text", ["edited", "next"]).select(
        "doc_id", "n_chars", "edited_sha256", F.col("text").alias("fingerprint"), F.col("edited").alias("edited_fingerprint"), "near_edited", "near_next")
