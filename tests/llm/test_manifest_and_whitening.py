"""The manifest and whitening against plain loops. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import merkle, whitening

DOCUMENTS = "doc_id long, source string, lang string, n_chars long, text string, part string, leaf string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree_of(leaves, fanout):
    """(root, siblings and place at every level of every leaf) by hashing level after level."""
    ways = [[] for _ in leaves]
    nodes, held = leaves, [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, above_held = [], []
        for a in range(0, len(nodes), fanout):
            run = nodes[a:a + fanout]
            for i in range(len(run)):
                for leaf in held[a + i]:
                    ways[leaf].append((i, "".join(run[:i] + run[i + 1:])))
            above.append(digest("".join(run)))
            above_held.append([leaf for h in held[a:a + fanout] for leaf in h])
        nodes, held = above, above_held
    return nodes[0], ways


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    rows = [(i, f"s{i % 3}", lang, i, f"Text {rng.random()} é", "x", "y") for lang, n in (("aa", 700), ("b", 65), ("ç", 1), (None, 9)) for i in rng.sample(range(10_000), n)]
    return [*rows, rows[0], (rows[0][0], *rows[1][1:]), (None, None, "b", None, None, None, None), (3, "", "b", 0, "", "", "")]


@pytest.mark.parametrize("fanout, part_levels", [(8, 4), (3, 2)])
def test_manifest_matches_hashing_level_by_level(spark, documents, monkeypatch, fanout, part_levels):
    monkeypatch.setattr(merkle, "PART_LEVELS", part_levels)
    trees = {}
    for row in documents:
        trees.setdefault(row[2], []).append(((row[0] is not None, row[0] or 0), leaf_of(row)))
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    lower = {lang: tree_of([leaf for _, leaf in sorted(trees[lang])], fanout) for lang in order}
    root, ways = tree_of([lower[lang][0] for lang in order], fanout)
    want = sorted((at[1] if at[0] else -1, leaf, lower[lang][0], root, [*way, *ways[i]])
                  for i, lang in enumerate(order) for (at, leaf), way in zip(sorted(trees[lang]), lower[lang][1], strict=True))
    manifest = merkle.merkle_manifest(spark.createDataFrame(documents, DOCUMENTS).repartition(3), fanout=fanout)
    got = manifest.withColumn("folded", merkle.fold_proof(F.col("leaf"), F.col("proof"))).collect()
    assert {r["folded"] for r in got} == {root}
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["proof"]]) for r in got) == want


def test_empty_table_has_no_manifest(spark):
    assert merkle.merkle_manifest(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_only_altered_documents_fail_verification(spark, documents, tmp_path):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    got = merkle.document_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(documents)
    changed = {leaf_of(r) for r in documents if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0 and r[4]}
    assert {r["leaf"] for r in got if not r["verified"]} == changed
    assert all((r["folded_root"] == r["root"]) == r["verified"] for r in got)


VECTORS = "vec_id long, embedding array<float>, x string, n string"


def whitened_by_hand(vectors):
    fits = np.array(sorted({tuple(int(np.floor(256 * float(np.float32(c)))) for c in v) for v in vectors}), float)
    centred = fits - fits.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fits))
    return fits, values[::-1], directions[:, ::-1]


def test_whitening_matches_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) @ np.diag([3, 2, 1, 0.5, 0.2, 0.1]) @ rng.normal(size=(6, 6))).tolist()
    rows = [(i, v, "x", "y") for i, v in enumerate(vectors)] + [(900, vectors[0], "x", "y"), (900, vectors[0], None, None), (None, vectors[1], "x", "y")]
    odd = [(901, None, "x", "y"), (902, [1.0, None, 2.0, 0.0, 0.0, 0.0], "x", "y"), (903, [float("nan")] * 6, "x", "y"), (904, [float("-inf")] * 6, "x", "y")]
    got = whitening.whiten_vectors(spark.createDataFrame(rows + odd, VECTORS).repartition(3)).collect()
    fits, values, directions = whitened_by_hand(vectors)
    n, total = len(fits), fits.sum(axis=0)
    assert len(got) == 4 * len(rows)
    signs = {}
    vector_of = {r[0]: r[1] for r in rows}
    for r in got:
        x = np.floor(256 * np.array(vector_of[r["vec_id"]], np.float32).astype(float))
        k = r["component"] - 1
        want = (x - total / n) @ directions[:, k] / np.sqrt(values[k])
        signs.setdefault(k, np.sign(want * r["whitened"]))
        assert r["whitened"] * signs[k] == pytest.approx(want, abs=1e-9)
        assert (r["n"], r["deviation"]) == (n, sum((n * int(a) - int(b)) ** 2 for a, b in zip(x, total, strict=True)))
        assert r["explained"] == pytest.approx(values[k] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9


def test_dependent_columns_give_fewer_components(spark):
    rows = [(i, [float(i % 7), float(i % 5), float(i % 7 + i % 5), 1.0], None, None) for i in range(60)]
    got = whitening.whiten_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert {r["component"] for r in got} == {1, 2}
    assert max(r["identity_error"] for r in got) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, [], None, None)], [(1, [1.0, 2.0], None, None), (2, [1.0, 2.0], None, None)]])
def test_vectors_without_spread_have_no_components(spark, rows):
    assert whitening.whiten_vectors(spark.createDataFrame(rows, VECTORS)).collect() == []
