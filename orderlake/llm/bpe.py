"""Byte-level BPE encoding and decoding with DuckDB queries inside Spark tasks.

A text is cut into pieces by the tokenizer's split pattern and every piece is encoded by
itself. Each task keeps a table of the pieces it has met; new ones are encoded together:
their bytes become token rows, and a recursive query joins neighbouring tokens with the
merge table and contracts each piece's leftmost pair of least rank, until none is left.
Decoding joins token rows with the vocabulary and aggregates their bytes in order.
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.columns import with_text_columns
from orderlake.llm.storage import read_table
from orderlake.llm.words import text_blocks, utf8_buffers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # the Unicode property White_Space
_LONG_PIECE = 200
_KEPT_BYTES = 128 << 20  # of words and their ids, with what Python needs for each
_WORD_BYTES = 200
_ENCODED_AT_ONCE = 50_000
_TEXT_AT_ONCE = 4 << 20
_DECODED_AT_ONCE = 1000

# Token rows (piece, first byte, end, id). `merges` holds per pair of ids one number made
# of the merged id, 32 bits for a place and the merged length, so that the least number of
# a piece names its leftmost pair of least rank.
CONTRACT_PAIRS_SQL = """
WITH RECURSIVE tokens(piece, lo, hi, id, done) AS (
  SELECT piece, lo, lo + 1, id, false FROM start
  UNION ALL
  (WITH best AS (
    SELECT a.piece, min(merged | (a.lo << 8)) AS b
    FROM tokens a JOIN tokens n ON n.lo = a.hi AND n.piece = a.piece JOIN merges ON pair = (a.id << 32) + n.id
    WHERE NOT a.done GROUP BY a.piece)
  SELECT piece, lo, CASE WHEN lo = (b >> 8) & 4294967295 THEN lo + (b & 255) ELSE hi END,
    CASE WHEN lo = (b >> 8) & 4294967295 THEN b >> 40 ELSE id END, b IS NULL
  FROM tokens LEFT JOIN best USING (piece)
  WHERE NOT done AND (b IS NULL OR lo <= (b >> 8) & 4294967295 OR lo >= ((b >> 8) & 4294967295) + (b & 255)))
)
SELECT piece, id FROM tokens WHERE done ORDER BY lo
"""

# The same for long pieces: all places of the least pair are contracted in one step where
# no later merge of the new token can rank below it (`every`); in a row of equal tokens,
# every second place counts.
CONTRACT_LONG_SQL = """
WITH RECURSIVE tokens(piece, lo, id, done) AS (
  SELECT piece, lo, id, false FROM start
  UNION ALL
  (WITH near AS (
    SELECT piece, lo, id, lead(id) OVER w AS next, row_number() OVER w AS n, id IS DISTINCT FROM lag(id) OVER w AS turn
    FROM tokens WHERE NOT done WINDOW w AS (PARTITION BY piece ORDER BY lo)),
  pairs AS (
    SELECT near.*, merged, every, n - max(CASE WHEN turn THEN n END) OVER (PARTITION BY piece ORDER BY lo) AS since
    FROM near LEFT JOIN merges ON pair = (id << 32) + next),
  best AS (SELECT piece, min(merged | (lo << 8)) AS b FROM pairs GROUP BY piece),
  hits AS (
    SELECT piece, lo, id, b, coalesce(merged >> 40 = b >> 40 AND (lo = (b >> 8) & 4294967295 OR every AND (id <> next OR since % 2 = 0)), false) AS hit
    FROM pairs JOIN best USING (piece)),
  marked AS (SELECT *, lag(hit, 1, false) OVER (PARTITION BY piece ORDER BY lo) AS gone FROM hits)
  SELECT piece, lo, CASE WHEN hit THEN b >> 40 ELSE id END, b IS NULL FROM marked WHERE NOT gone)
)
SELECT piece, id FROM tokens WHERE done ORDER BY lo
"""

DECODE_SQL = """
SELECT doc, string_agg(text, '' ORDER BY place) FROM ids JOIN vocabulary USING (id) GROUP BY doc
"""


class Lists(NamedTuple):
    """Lists of numbers one after another: list ``i`` is ``values[edges[i]:edges[i + 1]]``."""

    values: np.ndarray
    edges: np.ndarray

    def take(self, which: np.ndarray) -> Lists:
        sizes = np.diff(self.edges)[which]
        edges = np.concatenate([[0], np.cumsum(sizes)])
        return Lists(self.values[np.arange(edges[-1]) + np.repeat(self.edges[which] - edges[:-1], sizes)], edges)


class KnownWords:
    """Token ids of the words a task has met, up to a size in memory."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.place: dict[str, int] = {}
        self.size = 0
        self.lists = Lists(np.zeros(0, np.int32), np.zeros(1, np.int64))

    def add(self, words: list[str], ids: Lists) -> None:
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words)), strict=True))
        self.size += sum(map(len, words)) + _WORD_BYTES * len(words) + ids.values.nbytes
        old = self.lists
        self.lists = Lists(np.concatenate([old.values, ids.values]), np.concatenate([old.edges, ids.edges[1:] + old.edges[-1]]))


class BytePairTokenizer:
    """Ranks of a byte-level BPE vocabulary, and the DuckDB tables made from them."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = pattern

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN) -> BytePairTokenizer:
        """Read a rank file (one base64 token and its rank a line) by any path Spark reads."""
        if "://" in path:
            lines = spark.read.text(path).toPandas()["value"]
        else:
            with open(path) as file:
                lines = file.read().splitlines()
        return cls({base64.b64decode(token): int(rank) for token, rank in map(str.split, filter(None, lines))}, pattern)

    def __reduce__(self):
        return BytePairTokenizer, (self.ranks, self.pattern)

    @cached_property
    def _pieces(self):
        return regex.compile(self.pattern)

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        ranks = self.ranks
        found = [(ranks[t[:i]], ranks[t[i:]], rank, len(t)) for t, rank in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        left, right, made, size = np.array(found, np.int64).reshape(-1, 4).T
        least = np.full(max(ranks.values(), default=0) + 1, np.iinfo(np.int64).max)  # rank of a token's first merge with another
        np.minimum.at(least, left, made)
        np.minimum.at(least, right, made)
        parts = pa.table({"pair": (left << 32) + right, "merged": made << 40 | size, "every": least[made] > made})
        tokens = pa.table({"id": pa.array(ranks.values(), pa.int64()), "text": [t.decode("latin-1") for t in ranks]})
        con = duckdb.connect(config={"threads": 1, "memory_limit": "500MB"})
        con.register("parts", parts)
        con.register("tokens_of", tokens)
        con.execute("CREATE TABLE merges AS SELECT * FROM parts")
        con.execute("CREATE TABLE vocabulary AS SELECT * FROM tokens_of")
        return con

    def encode_pieces(self, pieces: list[bytes]) -> Lists:
        """Token ids of each piece; a piece that is a token is that token."""
        whole = [i for i, p in enumerate(pieces) if p in self.ranks]
        owners, ids = [np.array(whole, np.int64)], [np.array([self.ranks[pieces[i]] for i in whole], np.int32)]
        byte_ids = np.array([self.ranks.get(bytes([b]), -1) for b in range(256)], np.int64)
        short = np.array([i for i, p in enumerate(pieces) if p not in self.ranks and len(p) <= _LONG_PIECE], np.int64)
        long = np.array([i for i, p in enumerate(pieces) if p not in self.ranks and len(p) > _LONG_PIECE], np.int64)
        for sql, group in ((CONTRACT_PAIRS_SQL, short), (CONTRACT_LONG_SQL, long)):
            for at in range(0, len(group), _ENCODED_AT_ONCE):
                part = group[at:at + _ENCODED_AT_ONCE]
                data = np.frombuffer(b"".join(pieces[i] for i in part), np.uint8)
                start = pa.table({"piece": np.repeat(part, [len(pieces[i]) for i in part]), "lo": np.arange(len(data)), "id": byte_ids[data]})
                self._database.register("start", start)
                found = self._database.sql(sql).to_arrow_table()
                owners.append(found["piece"].to_numpy())
                ids.append(found["id"].to_numpy().astype(np.int32))
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return Lists(np.concatenate(ids)[order], np.searchsorted(owner[order], np.arange(len(pieces) + 1)))

    def encode_texts(self, column: pa.Array, known: KnownWords) -> pa.Array:
        """Ids of each text. ``known`` keeps the ids of the words met so far."""
        # No piece continues from a visible character to white space, so a text can be cut
        # there and each distinct word be looked up.
        cut = re.compile(f"[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
        data, bounds = utf8_buffers(column)
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        view = memoryview(data)
        for at, to in text_blocks(bounds, _TEXT_AT_ONCE):
            words = [cut.findall(str(view[a:b], "utf-8")) for a, b in zip(bounds[at:to].tolist(), bounds[at + 1:to + 1].tolist(), strict=True)]
            if known.size > _KEPT_BYTES:
                known.clear()
            new = list(set().union(*words).difference(known.place))
            split = [self._pieces.findall(w) for w in new]
            piece_at: dict[str, int] = {}
            of_word = np.fromiter((piece_at.setdefault(p, len(piece_at)) for s in split for p in s), np.int64)
            found = self.encode_pieces([p.encode() for p in piece_at]).take(of_word)
            known.add(new, Lists(found.values, found.edges[np.cumsum([0, *map(len, split)])]))
            sizes = np.array([len(w) for w in words])
            used = known.lists.take(np.fromiter(map(known.place.__getitem__, chain.from_iterable(words)), np.int64, sizes.sum()))
            ids.append(used.values)
            counts.append(np.diff(used.edges[np.cumsum([0, *sizes])]))
        return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(counts)), pa.int32()), pa.array(np.concatenate(ids)))

    def decode_ids(self, column: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for; null or unknown ids stand for none."""
        out: list[bytes] = []
        for at in range(0, len(column), _DECODED_AT_ONCE):
            part = column.slice(at, _DECODED_AT_ONCE)
            ids = part.flatten()
            self._database.register("ids", pa.table({"doc": pc.list_parent_indices(part), "place": np.arange(len(ids)), "id": ids}))
            texts = [b""] * len(part)
            for doc, text in self._database.sql(DECODE_SQL).fetchall():
                texts[doc] = text.encode("latin-1")
            out += texts
        return pa.array(out, pa.binary())


def encode(docs: DataFrame, tokenizer: BytePairTokenizer, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text.

    No special tokens are used. Null and empty texts have no ids. A column of ``docs``
    named ``ids`` is replaced.
    """
    known = KnownWords()
    return with_text_columns(docs, text_column, [T.StructField("ids", T.ArrayType(T.IntegerType()))], lambda texts: [tokenizer.encode_texts(texts, known)])


def decode(docs: DataFrame, tokenizer: BytePairTokenizer, ids_column: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``, the bytes that the ids in ``ids_column`` stand for."""
    return with_text_columns(docs, ids_column, [T.StructField("decoded", T.BinaryType())], lambda ids: [tokenizer.decode_ids(ids)])


def encode_and_decode(docs: DataFrame, tokenizer: BytePairTokenizer, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded`` as :func:`encode` and :func:`decode` make them, in
    one pass: a task needs the vocabulary and its database once."""
    known = KnownWords()

    def both(texts: pa.Array) -> list[pa.Array]:
        ids = tokenizer.encode_texts(texts, known)
        return [ids, tokenizer.decode_ids(ids)]

    return with_text_columns(docs, text_column, [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.BinaryType())], both)


def byte_pair_round_trip(spark: SparkSession, root: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them.

    ``ranks_path`` defaults to the multilingual vocabulary in the folder TOKENIZER_DIR.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    tokenizer = BytePairTokenizer.from_file(spark, path)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encode_and_decode(docs, tokenizer).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
