"""Language identification of mixed-language text.

Each word gets a score per language from counts of its letter triples. The word's script
narrows the candidates: languages whose training text hardly uses that script are out.
Viterbi decoding with a penalty for switching then labels spans of words, so a single
odd word does not start a span of its own. A text's language is the one that holds most
of its letters.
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
from orderlake.llm.storage import read_table
from orderlake.llm.words import text_blocks, utf8_buffers

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0
LEAST_SCRIPT_SHARE = 0.001
_TRIPLES = 1 << 16
_BLOCK = 1 << 20
_DECODED_AT_ONCE = 16 << 20

# First and last code point of letters by script; other letters count as Latin.
SCRIPTS = {
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F), (0x1C80, 0x1C8F), (0x2DE0, 0x2DFF)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x77F), (0x8A0, 0x8FF), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Indic": [(0x900, 0xDFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}


class _Letters:
    """Per code point: 0 if no letter, else 1 + its script; and its lower case."""

    tables: tuple[np.ndarray, np.ndarray] | None = None

    @classmethod
    def get(cls) -> tuple[np.ndarray, np.ndarray]:
        if cls.tables is None:
            kind = np.fromiter(map(str.isalpha, map(chr, range(0x110000))), np.uint8, 0x110000)
            letters = kind == 1
            for number, ranges in enumerate(SCRIPTS.values(), 2):
                for low, high in ranges:
                    kind[low:high + 1] = np.where(letters[low:high + 1], number, 0)
            lower = np.arange(0x110000, dtype=np.uint32)
            for code in np.flatnonzero(letters[:0x1E944]).tolist():
                small = chr(code).lower()
                if len(small) == 1:
                    lower[code] = ord(small)
            cls.tables = kind, lower
        return cls.tables


def _letter_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Letters of a block of texts: (triple, script) of each, the first letter of each
    word, each word's text and its place in that text in characters."""
    kind_of, lower = _Letters.get()
    view = data.tobytes()
    texts = [view[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    edges = np.cumsum([0, *(len(t) + 1 for t in texts)])
    codes = np.frombuffer(("\n".join(["", *texts, ""])).encode("utf-32-le"), np.uint32)  # a line end around each text
    kind = kind_of[codes]
    at = np.flatnonzero(kind)
    codes = np.where(kind > 0, lower[codes], np.uint32(32))
    triple = codes[at - 1] * np.uint32(0x9E3779B1) ^ codes[at] * np.uint32(0x85EBCA77) ^ codes[at + 1] * np.uint32(0xC2B2AE3D)
    triple = (triple ^ triple >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)
    first = np.flatnonzero(kind[at - 1] == 0)
    text = np.searchsorted(edges, at[first] - 1, "right") - 1
    return triple, kind[at] - 1, first, text, at[first] - 1 - edges[text]


@dataclass
class LanguageModel:
    """Log likelihoods of letter triples and script shares, by language."""

    languages: list[str]
    triples: np.ndarray  # (language, triple)
    scripts: np.ndarray  # (script, language)


def train_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Count letter triples and scripts of all rows that have a language.

    What reaches the driver is one fixed-size table per language, whatever the number
    of documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            data, bounds = utf8_buffers(batch.column(0))
            found, codes = np.unique(np.array(batch.column(1).to_pylist(), object), return_inverse=True)
            sums = np.zeros((len(found), _TRIPLES + len(SCRIPTS) + 1), np.int64)
            for at, to in text_blocks(bounds, _BLOCK):
                triple, script, first, text, _ = _letter_words(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
                row = np.repeat(codes[at:to][text] * sums.shape[1], np.diff(first, append=len(triple)))
                sums += np.bincount(row + triple, minlength=sums.size).reshape(sums.shape)
                sums += np.bincount(row + script + _TRIPLES, minlength=sums.size).reshape(sums.shape)
            for lang, own in zip(found.tolist(), sums, strict=True):
                total[lang] = total[lang] + own if lang in total else own
        for lang, sums in total.items():
            used = np.flatnonzero(sums)
            yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(sums[used])], ["lang", "slot", "n"])

    rows = (docs.where(F.col(lang_column).isNotNull() & F.col(text_column).isNotNull()).select(text_column, lang_column)
            .mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((_TRIPLES + len(SCRIPTS) + 1, len(languages)))
    counts[rows["slot"], np.searchsorted(languages, rows["lang"]) if languages else []] = rows["n"]
    triples, scripts = counts[:_TRIPLES], counts[_TRIPLES:]
    likely = np.log((triples + 0.5) / (triples.sum(axis=0) + 0.5 * _TRIPLES))
    return LanguageModel(languages, np.ascontiguousarray(likely.T, np.float32), scripts / np.maximum(scripts.sum(axis=0), 1))


def _decode(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of each word; texts are decoded side by side.

    ``scores`` is (language, word); text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1] - 1``.
    """
    lengths = np.diff(bounds)
    by_length = np.argsort(-lengths, kind="stable")
    lane = np.empty(len(lengths), np.int64)
    lane[by_length] = np.arange(len(lengths))
    lengths_down = lengths[by_length]
    longest = int(lengths_down[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths_down, -np.arange(longest), "left")
    # Words in the order they are decoded: the first word of every text, then the second ...
    edges = np.concatenate([[0], np.cumsum(active)])
    languages, words = scores.shape
    place = edges[np.arange(words) - np.repeat(bounds[:-1], lengths)] + np.repeat(lane, lengths)
    by_step = np.empty_like(scores)
    by_step[:, place] = scores
    came = np.zeros((languages, words), np.int8 if languages < 128 else np.int32)
    total = np.zeros((languages, len(lengths)), np.float32)
    own = np.arange(languages, dtype=came.dtype)[:, None]
    steps = list(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True))
    for t, (a, b) in enumerate(steps):
        now = total[:, :b - a]
        if t:
            other = now.max(axis=0) - np.float32(penalty)
            switch = now < other
            if switch.any():
                came[:, a:b] = np.where(switch, now.argmax(axis=0), own)
                np.maximum(now, other, out=now)
            else:
                came[:, a:b] = own
        now += by_step[:, a:b]
    path = np.zeros(words, came.dtype)
    label = total.argmax(axis=0)
    for a, b in reversed(steps):
        path[a:b] = label[:b - a]
        label[:b - a] = came[label[:b - a], np.arange(a, b)]
    return path[place]


def _label_block(model: LanguageModel, data: np.ndarray, bounds: np.ndarray, penalty: float) -> tuple[list, list, list]:
    languages, texts = model.languages, len(bounds) - 1
    scores, owners, sizes, places = [], [], [], []
    allowed = model.scripts >= LEAST_SCRIPT_SHARE
    allowed[~allowed.any(axis=1)] = True  # a script that no language uses tells nothing
    for at, to in text_blocks(bounds, _BLOCK):
        triple, script, first, text, place = _letter_words(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at])
        if len(first):
            word = np.stack([np.add.reduceat(row[triple], first) for row in model.triples])
            scores.append(np.where(allowed[script[first]].T, word, word - np.float32(1000)))
            owners.append(text + at)
            sizes.append(np.diff(first, append=len(triple)))
            places.append(place)
    if not scores:
        return [UNDETERMINED] * texts, [0.0] * texts, [[] for _ in range(texts)]
    owner, size, place = map(np.concatenate, (owners, sizes, places))
    word_bounds = np.searchsorted(owner, np.arange(texts + 1))
    path = _decode(np.concatenate(scores, axis=1), word_bounds, penalty)
    letters = np.stack([np.bincount(owner, np.where(path == k, size, 0), texts) for k in range(len(languages))])
    best, all_letters = letters.argmax(axis=0), letters.sum(axis=0)
    share = letters.max(axis=0) / np.maximum(all_letters, 1)
    labels = [languages[k] if n else UNDETERMINED for k, n in zip(best.tolist(), all_letters.tolist(), strict=True)]
    turns = np.flatnonzero(np.diff(owner, prepend=-1).astype(bool) | np.diff(path, prepend=-1).astype(bool))
    spans: list[list[dict]] = [[] for _ in range(texts)]
    last = np.append(turns[1:], len(path)) - 1
    for text, start, stop, k in zip(owner[turns].tolist(), place[turns].tolist(), (place[last] + size[last]).tolist(), path[turns].tolist(), strict=True):
        spans[text].append({"start": start, "stop": stop, "lang": languages[k]})
    return labels, share.tolist(), spans


def label_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text",
                    switch_penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``lang_spans``.

    ``score`` is the share of the text's letters in spans of ``lang_pred``; equal shares
    go to the first language by name. ``lang_spans`` holds (start, stop, lang) in
    characters. Texts that are null or have no letter are ``und`` with score 0 and no
    span, and so are all texts when the model has seen no language. Columns of ``docs``
    with these names are replaced.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        data, bounds = utf8_buffers(column)
        labels, scores, spans = [], [], []
        for at, to in text_blocks(bounds, _DECODED_AT_ONCE):
            if model.languages:
                found = _label_block(model, data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at], switch_penalty)
            else:
                found = [UNDETERMINED] * (to - at), [0.0] * (to - at), [[]] * (to - at)
            labels += found[0]
            scores += found[1]
            spans += found[2]
        kind = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("lang", pa.string())]))
        return [pa.array(labels, pa.string()), pa.array(scores, pa.float64()), pa.array(spans, kind)]

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("stop", T.LongType()), T.StructField("lang", T.StringType())])
    return with_text_columns(docs, text_column, [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                                                 T.StructField("lang_spans", T.ArrayType(span))], compute)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold_of("doc_id", 4) == 2, F.lit(True))
    model = train_languages(docs.where(~held_out))
    return label_languages(docs.drop("lang"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
