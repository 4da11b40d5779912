"""Cutting pages into blocks, the labeller's gradients, and extraction of main text.

All pages are made up for the tests.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlake.llm import html_blocks, main_text

PAGES = "page_id long, url string, html string, text string, stats string"


@pytest.mark.parametrize("page, texts", [
    ("", []),
    ("plain  text", ["plain text"]),
    ("<p>one<p>two<b> three<br>four</p>five", ["one", "two three four", "five"]),
    ("<p>a &amp; b&nbsp;&#233; &lt;p&gt;</p>", ["a & b é <p>"]),
    ("<title>t</title><script>if (a<b) '<p>'</script><style>p{}</style><p>x<!-- <p>y --></p>", ["x"]),
    ("<p title='a > b' class=c>x</p><p title=it's>y</p>", ["x", "y"]),
    ("<div>a<p>b</div>c < d <p", ["a", "b", "c < d"]),
    ("<ul><li>a<li>b</ul><script>never closed <p>z", ["a", "b"]),
])
def test_blocks_of_untidy_pages(page, texts):
    assert [b.text for b in html_blocks.page_blocks(page)] == texts


def test_blocks_know_their_surroundings():
    blocks = html_blocks.page_blocks('<body><div class="Side-Bar x" id=box><a href="/">home</a> page</div><p>text')
    assert blocks == [("home page", "body div .side .bar .x .box", 4), ("text", "body p", 0)]


def test_gradients_match_small_changes_of_weights():
    rng = np.random.default_rng(1)
    model = main_text.BlockLabeller(*[w.astype(float) for w in main_text.BlockLabeller.fresh().weights()])
    lengths = np.array([5, 3])
    paths, stats = (rng.random((5, 2, main_text.PATH_SLOTS)) < 0.01).astype(float), rng.random((5, 2, main_text._STATS))
    labels = rng.integers(0, 2, (5, 2)).astype(float)

    def loss():
        pages = [(np.arange(n) + 5 * i, stats[:n, i]) for i, n in enumerate(lengths)]
        scores = model.score(pages, np.concatenate([paths[:, 0], paths[:, 1]]) @ model.paths)
        return -np.mean([np.log(s if y else 1 - s) for i, n in enumerate(lengths) for s, y in zip(scores[i], labels[:n, i], strict=True)])

    used = np.flatnonzero(paths.any(axis=(0, 1)))
    for k, (weights, slopes) in enumerate(zip(model.weights(), model.gradients(paths, stats, labels, lengths), strict=True)):
        for _ in range(6):
            at = tuple(int(rng.choice(used)) if k == 0 and i == 0 else int(rng.integers(n)) for i, n in enumerate(weights.shape))
            kept, size = weights[at], 1e-3
            weights[at] = kept + size
            above = loss()
            weights[at] = kept - size
            below = loss()
            weights[at] = kept
            assert slopes[at] == pytest.approx((above - below) / (2 * size), abs=2e-5)


def prose(rng, n):
    return " ".join(" ".join("".join(rng.choices(["ka", "ti", "ro", "mu", "sel"], k=2)) for _ in range(rng.randint(4, 20))).capitalize() + "." for _ in range(n))


def page(rng, home):
    """(html, main text) of a page with an article in ``home`` and other text around and inside it."""
    name = home.split()[0]
    paragraphs = [prose(rng, rng.randint(1, 4)) for _ in range(rng.randint(2, 8))]
    around = [f"<aside><h3>More</h3><p>{prose(rng, 1)}</p></aside>", f'<div class="cookie-notice"><p>{prose(rng, 2)}</p><button>Yes</button></div>',
              f'<div class="ad">{prose(rng, 1)}</div>', f"<form><label>Name</label><input> {prose(rng, 1)}</form>"]
    rng.shuffle(around)
    text = "".join(f"<p>{p}" for p in paragraphs[1:])
    comments = f'<section class="comments"><h2>2 comments</h2><p>{prose(rng, 2)}</p><p>{prose(rng, 1)}</p></section>'
    html = (f"<html><body><header>Site name</header><nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav>{around[0]}{around[1]}"
            f"<{home}><h1>{paragraphs[0]}</h1>{text}</{name}>{comments}{around[2]}<footer>&copy; 2020 {prose(rng, 1)}</footer></body></html>")
    return html, "\n\n".join(paragraphs)


def test_articles_are_extracted_from_layouts_not_learned_from(spark):
    rng = random.Random(2)
    learned = [(i, None, page(rng, "article")[0], "x", "y") for i in range(60)]
    model = main_text.train_labeller(spark.createDataFrame(learned, PAGES))
    new = [page(rng, home) for home in ["article", "main", 'div class="post-content"'] * 20]
    odd = [(900, None, None, "x", "y"), (901, "u", "", None, None), (None, None, new[0][0], None, "y"), (None, None, new[0][0], None, "y"), (902, "u", "<nav>Home</nav>", "x", "y")]
    rows = [(i, "u", html, "x", "y") for i, (html, _) in enumerate(new)] + odd
    got = main_text.extract_main_text(spark.createDataFrame(rows, PAGES).repartition(3), model)
    assert got.columns == ["page_id", "url", "stats", "text"]
    texts = [(r["page_id"], r["text"]) for r in got.collect()]
    assert len(texts) == len(rows)
    right = sum((i, want) in texts for i, (_, want) in enumerate(new))
    assert right >= 0.95 * len(new)
    assert {t for i, t in texts if i in (900, 901, 902)} == {""}
    assert texts.count((None, new[0][1])) == 2


def test_pages_without_a_marked_article_keep_all_blocks(spark):
    pages = spark.createDataFrame([(1, "u", "<p>a<p>b", None, None)], PAGES)
    assert main_text.train_labeller(pages) is None
    assert main_text.extract_main_text(pages, None).first()["text"] == "a\n\nb"
    assert main_text.extract_main_text(pages.where("false"), None).count() == 0


def test_long_pages_are_read_whole():
    rng = np.random.default_rng(0)
    model = main_text.BlockLabeller.fresh()
    pages = [(np.zeros(n, np.int64), rng.random((n, main_text._STATS)).astype(np.float32)) for n in (70_000, 0, 3)]
    assert [len(s) for s in model.score(pages, np.zeros((1, 8 * main_text.CELLS), np.float32))] == [70_000, 0, 3]
