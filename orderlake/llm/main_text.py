"""Main text of web pages by a recurrent block labeller.

A page is a sequence of text blocks. Each is described by the elements around it and by its
words, both hashed into short vectors, and a bidirectional LSTM reads the sequence from both
ends, so that every block is judged with the whole page in view. The network learns from
pages that mark their article themselves. Their blocks are also placed into other layouts,
with further menus, notices, comments and the like around and inside the article, so that
it works on pages that are built differently.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.llm.html_blocks import Block, page_blocks
from orderlake.llm.storage import read_table
from orderlake.llm.words import scan_words

# The network learns from at most this many different pages, and this many blocks of each.
TRAINING_PAGES = 500
TRAINING_BLOCKS = 48

PATH_SLOTS = 512
WORD_SLOTS = 32
_STATS = WORD_SLOTS + 3
CELLS = 24
STEPS = 300
_PAGES_A_STEP = 24
_BLOCKS_AT_ONCE = 1 << 16

# Elements, and words in the class, id or role of elements, that hold the main text.
MAIN = frozenset("article main".split())
# The same for everything around it.
AROUND = frozenset(
    "nav header footer aside form dialog menu ad ads advert banner cookie consent notice sidebar comments comment related share newsletter promo popup breadcrumb".split())

# Layouts that training pages are placed into: homes of the article, homes of other text,
# and elements within those.
MAIN_HOMES = (
    "article", "main", "main article", "div .article .body", "div .post .content", "div .entry .content", "section .story", "div .main .content", "div .content")
OTHER_HOMES = (
    "nav", "header", "footer", "aside", "form", "dialog", "menu", "div .menu", "div .navigation", "div .sidebar", "div .widget", "div .ad", "div .ads", "div .advert",
    "div .advertisement", "div .sponsored", "div .banner", "div .cookie .banner", "div .cookie .notice", "div .consent", "div .notice", "div .alert", "section .comments",
    "div .comments", "div .comment", "ol .comment .list", "div .reply", "div .related", "div .share", "div .social", "div .newsletter", "div .subscribe", "div .promo",
    "div .popup", "div .modal", "ul .breadcrumb", "div .breadcrumbs", "div .footer", "div .header", "div .login", "div .search")
INNER = ("", "p", "p", "div", "div p", "ul li", "h2", "h3", "article p")


def home_of(path: str) -> bool | None:
    """True for a block in an element marked as main text, False for one in something
    around it, None if neither is marked. The innermost mark counts; the header of an
    article belongs to it."""
    found = None
    for word in path.replace(".", "").split():
        if word in MAIN:
            found = True
        elif word in AROUND and not (word == "header" and found):
            found = False
    return found


@lru_cache(1 << 14)
def _path_slots(path: str) -> tuple[int, ...]:
    return tuple({zlib.crc32(word.encode()) % PATH_SLOTS for word in path.split()})


def path_vectors(paths: list[str]) -> np.ndarray:
    out = np.zeros((len(paths), PATH_SLOTS), np.float32)
    for i, path in enumerate(paths):
        out[i, list(_path_slots(path))] = 1
    return out


def block_statistics(blocks: list[Block]) -> np.ndarray:
    """(block, value): shares of hashed words, length, share of links, share of sentence ends."""
    out = np.zeros((len(blocks), _STATS), np.float32)
    for words in scan_words(pa.array([b.text for b in blocks], pa.large_string())):
        sizes = np.diff(words.bounds)
        block = np.repeat(np.arange(len(sizes)), sizes)
        many = np.maximum(sizes, 1)
        slots = (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int64)
        own = out[words.first:words.first + len(sizes)]
        own[:, :WORD_SLOTS] = np.bincount(block * WORD_SLOTS + slots, minlength=len(sizes) * WORD_SLOTS).reshape(-1, WORD_SLOTS) / many[:, None]
        own[:, WORD_SLOTS] = np.log1p(sizes) / 5
        own[:, WORD_SLOTS + 2] = np.bincount(block, np.isin(words.last_bytes, np.frombuffer(b".!?", np.uint8)), len(sizes)) / many
    out[:, WORD_SLOTS + 1] = [min(b.linked / len(b.text), 1) for b in blocks]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _both_ways(lengths: np.ndarray, steps: int) -> np.ndarray:
    """(step, sequence): the place read at each step from the end; places beyond it stay."""
    at = np.arange(steps)[:, None]
    return np.where(at < lengths, lengths - 1 - at, at)


@dataclass
class BlockLabeller:
    """Weights of both directions: of paths, of statistics, of the last state, and offsets."""

    paths: np.ndarray  # (PATH_SLOTS, 2 * 4 * CELLS)
    stats: np.ndarray  # (_STATS, 2 * 4 * CELLS)
    states: np.ndarray  # (2, CELLS, 4 * CELLS)
    offsets: np.ndarray  # (2 * 4 * CELLS,)
    out: np.ndarray  # (2 * CELLS + 1,)

    @classmethod
    def fresh(cls, seed: int = 7) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        gates = 8 * CELLS
        offsets = np.zeros((2, 4, CELLS), np.float32)
        offsets[:, 1] = 1  # remember, to begin with
        return cls(*[rng.normal(0, s, shape).astype(np.float32) for s, shape in (
            (0.3, (PATH_SLOTS, gates)), (0.3, (_STATS, gates)), (0.2, (2, CELLS, 4 * CELLS)))], offsets.ravel(), rng.normal(0, 0.2, 2 * CELLS + 1).astype(np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.paths, self.stats, self.states, self.offsets, self.out]

    def read(self, inputs: np.ndarray, trace: list | None = None) -> np.ndarray:
        """(step, direction, sequence, cell) states for inputs (step, direction, sequence, gate)."""
        steps, _, n, _ = inputs.shape
        state, memory = np.zeros((2, n, CELLS), np.float32), np.zeros((2, n, CELLS), np.float32)
        out = np.zeros((steps, 2, n, CELLS), np.float32)
        for t in range(steps):
            z = inputs[t] + state @ self.states
            gates, fresh = _sigmoid(z[..., :3 * CELLS]), np.tanh(z[..., 3 * CELLS:])
            before = memory
            memory = gates[..., CELLS:2 * CELLS] * memory + gates[..., :CELLS] * fresh
            seen = np.tanh(memory)
            out[t] = state = gates[..., 2 * CELLS:] * seen
            if trace is not None:
                trace.append((gates, fresh, before, seen))
        return out

    def score(self, pages: list[tuple[np.ndarray, np.ndarray]], projected: np.ndarray) -> list[np.ndarray]:
        """For each page, given as (path numbers, statistics), how likely each block is main text.

        ``projected`` holds the paths' vectors times their weights. Pages of similar length
        are read side by side.
        """
        found: list[np.ndarray] = [np.zeros(0, np.float32)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p[0])), key=lambda i: -len(pages[i][0]))
        while order:
            steps = len(pages[order[0]][0])
            group, order = order[:max(1, _BLOCKS_AT_ONCE // steps)], order[max(1, _BLOCKS_AT_ONCE // steps):]
            lengths = np.array([len(pages[i][0]) for i in group])
            inputs = np.zeros((steps, 2, len(group), 4 * CELLS), np.float32)
            for at, i in enumerate(group):
                path, stats = pages[i]
                x = (projected[path] + stats @ self.stats + self.offsets).reshape(len(path), 2, 4 * CELLS)
                inputs[:len(path), 0, at], inputs[:len(path), 1, at] = x[:, 0], x[::-1, 1]
            states = self.read(inputs)
            ahead = np.take_along_axis(states[:, 1], _both_ways(lengths, steps)[:, :, None], 0)
            scores = _sigmoid(states[:, 0] @ self.out[:CELLS] + ahead @ self.out[CELLS:-1] + self.out[-1])
            for at, i in enumerate(group):
                found[i] = scores[:lengths[at], at]
        return found

    def gradients(self, paths: np.ndarray, stats: np.ndarray, labels: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Of the mean log loss over (step, sequence) blocks, for all weights in order."""
        steps, n = labels.shape
        # Few of the slots occur in a batch; the others have no gradient.
        used = np.flatnonzero(paths.any(axis=(0, 1)))
        paths = paths[:, :, used]
        turn = _both_ways(lengths, steps)[:, :, None]
        project = lambda p, s: (p @ self.paths[used] + s @ self.stats + self.offsets).reshape(steps, n, 2, 4 * CELLS)
        back_paths, back_stats = np.take_along_axis(paths, turn, 0), np.take_along_axis(stats, turn, 0)
        inputs = np.stack([project(paths, stats)[:, :, 0], project(back_paths, back_stats)[:, :, 1]], axis=1)
        trace: list = []
        states = self.read(inputs, trace)
        ahead = np.take_along_axis(states[:, 1], turn, 0)
        real = np.arange(steps)[:, None] < lengths
        off = (_sigmoid(states[:, 0] @ self.out[:CELLS] + ahead @ self.out[CELLS:-1] + self.out[-1]) - labels) * real / real.sum()
        out = np.concatenate([np.einsum("tn,tnc->c", off, states[:, 0]), np.einsum("tn,tnc->c", off, ahead), [off.sum()]])
        wanted = np.stack([off[:, :, None] * self.out[:CELLS], np.take_along_axis(off[:, :, None] * self.out[CELLS:-1], turn, 0)], axis=1)
        grown = np.zeros_like(inputs)
        recurrent = np.zeros_like(self.states)
        state, memory = np.zeros_like(states[0]), np.zeros_like(states[0])
        for t in reversed(range(steps)):
            gates, fresh, before, seen = trace[t]
            take, hold, show = gates[..., :CELLS], gates[..., CELLS:2 * CELLS], gates[..., 2 * CELLS:]
            state = state + wanted[t]
            memory = memory + state * show * (1 - seen ** 2)
            slopes = np.concatenate([memory * fresh, memory * before, state * seen], axis=-1) * gates * (1 - gates)
            grown[t] = np.concatenate([slopes, memory * take * (1 - fresh ** 2)], axis=-1)
            if t:
                recurrent += states[t - 1].transpose(0, 2, 1) @ grown[t]
            state, memory = grown[t] @ self.states.transpose(0, 2, 1), memory * hold
        ways = [(paths, stats, grown[:, 0]), (back_paths, back_stats, grown[:, 1])]
        flat = lambda a: a.reshape(-1, a.shape[-1])
        by_path, by_stats = (np.concatenate([flat(w[k]).T @ flat(w[2]) for w in ways], axis=1) for k in (0, 1))
        every_path = np.zeros_like(self.paths)
        every_path[used] = by_path
        return [every_path, by_stats, recurrent, np.concatenate([flat(w[2]).sum(axis=0) for w in ways]), out]


def _relaid(page: tuple, pool: list[np.ndarray], rng: random.Random) -> tuple[list[str], list[np.ndarray], list[bool]]:
    """A page's blocks in another layout, with texts of ``pool`` in further homes around and inside the article."""
    paths, stats, labels = page
    home = f"html body {rng.choice(('', 'div', 'div .page', 'div .wrapper'))} {rng.choice(MAIN_HOMES)}"
    blocks = []
    for path, stat, main in zip(paths, stats, labels, strict=True):
        if main:
            inner = path.split()[-1]
            path = f"{home} {'header' if inner == 'h1' and rng.random() < 0.3 else ''} {inner if inner not in MAIN else ''}"
        blocks.append((path, stat, main))
    for _ in range(rng.randint(0, 4)):
        main = [i for i, b in enumerate(blocks) if b[2]]
        inside = rng.random() < 0.4
        at = rng.choice([main[0], main[-1] + 1]) if not inside else rng.choice(main)
        around = f"{home if inside else 'html body'} {rng.choice(OTHER_HOMES[2:] if inside else OTHER_HOMES)} {rng.choice(INNER)}"
        blocks[at:at] = [(around, rng.choice(pool), False) for _ in range(rng.randint(1, 6))]
    return tuple(map(list, zip(*blocks, strict=True)))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(paths, statistics, labels) of pages that mark their main text: a stretch of blocks of each."""
    for batch in batches:
        for page in batch.column(0).to_pylist():
            blocks = page_blocks(page)
            main = [home_of(b.path) is True for b in blocks]
            if any(main):
                # A long page is read from shortly before its article, or up to the end of it.
                first = main.index(True) if zlib.crc32(page[:4096].encode()) % 2 else len(main) - main[::-1].index(True) - TRAINING_BLOCKS // 2
                first = max(0, min(first - 8, len(blocks) - TRAINING_BLOCKS))
                blocks, main = blocks[first:first + TRAINING_BLOCKS], main[first:first + TRAINING_BLOCKS]
                yield pa.record_batch([pa.array([[b.path for b in blocks]]), pa.array([block_statistics(blocks).ravel()]), pa.array([main])], ["paths", "stats", "labels"])


def train_labeller(pages: DataFrame, html_column: str = "html", most: int = TRAINING_PAGES, steps: int = STEPS) -> BlockLabeller | None:
    """Learn from at most ``most`` different pages that mark their main text; None without any."""
    key = F.xxhash64(html_column)
    marked = pages.select(F.col(html_column).alias("html")).where(F.col("html").rlike(r"(?i)<(article|main)\b"))
    chosen = [r[0] for r in marked.select(key.alias("key")).distinct().orderBy("key").limit(most).collect()]
    described = marked.where(key.isin(chosen)).withColumn("key", key).dropDuplicates(["key"]).select("html").mapInArrow(
        _described, "paths array<string>, stats array<float>, labels array<boolean>")
    found = [(r["paths"], np.array(r["stats"], np.float32).reshape(-1, _STATS), r["labels"]) for r in described.collect()]
    found = sorted((p for p in found if any(p[2])), key=lambda p: (p[0], p[1].tobytes()))
    if not found:
        return None
    rng = random.Random(7)
    pool = [s for p in found for s in p[1]]
    model = BlockLabeller.fresh()
    weights = model.weights()
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        batch = [_relaid(p, pool, rng) if rng.random() < 0.8 else p for p in rng.choices(found, k=_PAGES_A_STEP)]
        lengths = np.array([len(p[0]) for p in batch])
        paths = np.zeros((lengths.max(), len(batch), PATH_SLOTS), np.float32)
        stats, labels = np.zeros((*paths.shape[:2], _STATS), np.float32), np.zeros(paths.shape[:2], np.float32)
        for i, page in enumerate(batch):
            paths[:lengths[i], i], stats[:lengths[i], i], labels[:lengths[i], i] = path_vectors(page[0]), np.stack(list(page[1])), page[2]
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, a, b in zip(weights, model.gradients(paths, stats, labels, lengths), first, second, strict=True):
            a += 0.1 * (g - a)
            b += 0.01 * (g * g - b)
            w -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.99 ** step)) + 1e-8)
    return model


def extract_main_text(pages: DataFrame, model: BlockLabeller | None, html_column: str = "html") -> DataFrame:
    """``pages`` with ``text``, the page's main text, in place of the HTML column.

    Blocks follow each other in page order, with an empty line between; inside a block white
    space is one space and character references are decoded. A null or empty page, and one
    without main text, has the empty text. Without a model all blocks are kept. A column
    named ``text`` is replaced; all others stay as they are.
    """
    pages = pages.select(*[c for c in pages.columns if c not in (html_column, "text")], F.col(html_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = [page_blocks(page or "") for page in batch.column(batch.num_columns - 1).to_pylist()]
            kept = [[True] * len(b) for b in blocks]
            if model is not None:
                numbers: dict[str, int] = {}
                flat = block_statistics([b for page in blocks for b in page])
                at, described = 0, []
                for page in blocks:
                    described.append((np.array([numbers.setdefault(b.path, len(numbers)) for b in page], np.int64), flat[at:at + len(page)]))
                    at += len(page)
                projected = np.concatenate([path_vectors([path]) @ model.paths for path in numbers] or [np.zeros((0, 8 * CELLS), np.float32)])
                kept = [scores >= 0.5 for scores in model.score(described, projected)]
            texts = ["\n\n".join(b.text for b, k in zip(page, keep, strict=True) if k) for page, keep in zip(blocks, kept, strict=True)]
            yield pa.record_batch([*batch.columns[:-1], pa.array(texts, pa.string())], batch.schema.names)

    return pages.mapInArrow(run, T.StructType([*pages.schema.fields[:-1], T.StructField("text", T.StringType())]))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, train_labeller(pages)).withColumn("n_chars", F.char_length("text").cast("long"))
