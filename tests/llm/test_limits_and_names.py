"""Large numbers, clashing column names and texts restored from ids. All rows are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orderlake.llm import bitslices, bpe


def test_search_keeps_large_components_and_fails_beyond_64_bits(spark):
    rng = random.Random(1)
    rows = [(i, [rng.choice([-1, 1]) * rng.random() * 10 ** rng.randint(0, 4), float(rng.randint(-9, 9))]) for i in range(40)] + [(50, [1e10, 0.5]), (51, [-1e10, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    scaled = {i: [int(256 * x // 1) for x in v] for i, v in rows}
    want = []
    for q in (0, 20):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v, strict=True)), i) for i, v in scaled.items() if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    got = bitslices.top_inner_products(vectors, F.col("vec_id") % 20 == 0).where("query_id in (0, 20)")
    assert sorted(map(tuple, got.collect())) == want
    twice = spark.createDataFrame([(50, [1e10, 0.5]), (52, [1e10, 0.0])], vectors.schema)
    with pytest.raises(Exception, match="OverflowError"):
        bitslices.top_inner_products(twice, F.col("vec_id") == 50).collect()


def test_ids_and_text_in_one_pass(spark):
    tokenizer = bpe.BytePairTokenizer({bytes([b]): b for b in range(256)} | {b"ab": 256, b"abab": 257})
    docs = spark.createDataFrame([(1, "abab é ab"), (2, None), (3, "")], "doc_id long, text string")
    got = {r["doc_id"]: (r["ids"], bytes(r["decoded"]).decode()) for r in bpe.encode_and_decode(docs, tokenizer).collect()}
    assert got == {1: ([257, 32, 195, 169, 32, 256], "abab é ab"), 2: ([], ""), 3: ([], "")}
