"""A Merkle manifest: one root digest for a table, and for every row a proof that leads to it.

Rows are hashed, put in order and cut into parts of ``fanout ** PART_LEVELS`` consecutive
leaves. A task hashes the subtree of its part. The parts then run a butterfly exchange: in
each round the parts of an aligned group of subtrees swap the roots they hold, and every
one of them hashes the common parent itself. After as many rounds as the tree has upper
levels each part knows the siblings on its way to the root, so nothing is passed down.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.storage import keep, read_table

FANOUT = 8
PART_LEVELS = 4
DIGEST_CHARS = 64
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_STEPS = "array<struct<place: int, siblings: string>>"


def row_digest(*fields: Column) -> Column:
    """sha256 of the fields, each written as its length in bytes, a colon and its text, or as ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to when hashed with the siblings of ``proof``, step by step."""
    def parent(node: Column, step: Column) -> Column:
        before = step["place"] * DIGEST_CHARS
        return F.sha2(F.concat(F.substring(step["siblings"], F.lit(1), before), node, F.substring(step["siblings"], before + 1, F.length(step["siblings"]))), 256)

    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column) -> Column:
    """sha256 of all siblings of ``proof``, from the leaf's run to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: step["siblings"]), ""), 256)


def _subtree(leaves: list[str], fanout: int, levels: int | None) -> list[list[str]]:
    """The nodes of every level, leaves first: ``levels`` above them, or up to a single node."""
    found = [leaves]
    while len(found) <= levels if levels is not None else len(found[-1]) > 1:
        below = found[-1]
        found.append([hashlib.sha256("".join(below[i:i + fanout]).encode()).hexdigest() for i in range(0, len(below), fanout)])
    return found


def _ordered(part: pa.Table, fanout: int) -> tuple[pa.Table, list[list[str]]]:
    part = part.sort_by("position")
    levels = PART_LEVELS if part["parts"][0].as_py() > 1 else None
    return part, _subtree(part["leaf"].to_pylist(), fanout, levels)


def _place(leaves: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with their position in their tree, their part, and the number of the tree's parts.

    Rows are dealt by ranges of their order, so a tree that holds most rows is spread over
    tasks; positions follow from the counts of rows in each range.
    """
    order = ["tree", "at", "leaf"]
    ranged = keep(leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", F.monotonically_increasing_id()), "ordered-leaves")
    # The upper bits of the id are the number of the range, the lower 33 count its rows.
    ranged = ranged.withColumn("range", F.shiftright("row", 33))
    sizes = ranged.groupBy("tree", "range").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    sizes = sizes.select("tree", "range", "first", F.sum("n").over(tree.orderBy("range")).alias("to"), "n", F.sum("n").over(tree).alias("leaves"))
    whole = fanout ** PART_LEVELS
    position = F.col("row") - F.col("first") + F.col("to") - F.col("n")
    return ranged.join(sizes, ["tree", "range"]).withColumn("position", position).select(
        *leaves.columns, "position", F.expr(f"position div {whole}").alias("part"), F.expr(f"(leaves + {whole - 1}) div {whole}").alias("parts"))


def _exchange(parts: DataFrame, fanout: int) -> DataFrame:
    """``parts`` (tree, part, parts, node) with ``node`` the root of their tree and ``proof`` the steps to it."""
    parts = keep(parts.withColumn("proof", F.expr(f"CAST(array() AS {_STEPS})")), "part-roots")
    most = parts.agg(F.max("parts")).first()[0] or 0
    stride = 1
    while stride < most:
        subtree = F.expr(f"part div {stride}")
        first = F.expr(f"part div {stride * fanout} * {fanout}")
        last = F.least(first + fanout - 1, F.expr(f"(parts - 1) div {stride}"))
        asking = parts.where(F.col("parts") > stride).withColumn("peer", F.explode(F.sequence(first, last)))
        # Any part below a peer holds its root. The last subtree may have few parts, so its
        # askers take turns among them.
        held = F.least(F.lit(stride), F.col("parts") - F.col("peer") * stride)
        asking = asking.withColumn("holder", F.col("peer") * stride + F.col("part") % stride % held)
        answers = parts.select("tree", F.col("part").alias("holder"), F.col("node").alias("peer_node"))
        runs = asking.join(answers, ["tree", "holder"]).groupBy("tree", "part").agg(
            F.max("parts").alias("parts"), F.any_value("proof").alias("proof"), F.array_sort(F.collect_list(F.struct("peer", "peer_node"))).alias("run"))
        own = (subtree - first).cast("int")
        nodes = F.col("run")["peer_node"]
        siblings = F.array_join(F.concat(F.slice(nodes, F.lit(1), own), F.slice(nodes, own + 2, F.size("run"))), "")
        step = F.array(F.struct(own.alias("place"), siblings.alias("siblings")))
        above = runs.select("tree", "part", "parts", F.sha2(F.array_join(nodes, ""), 256).alias("node"), F.concat("proof", step).cast(_STEPS).alias("proof"))
        parts = keep(above.unionByName(parts.where(F.col("parts") <= stride)), "part-roots")
        stride *= fanout
    return parts


def _part_roots(placed: DataFrame, fanout: int) -> DataFrame:
    def root(part: pa.Table) -> pa.Table:
        levels = _ordered(part, fanout)[1]
        return part.slice(0, 1).select(["tree", "part", "parts"]).append_column("node", pa.array([levels[-1][0]]))

    return placed.select("tree", "part", "parts", "position", "leaf").groupBy("tree", "part").applyInArrow(root, "tree string, part long, parts long, node string")


def _prove(placed: DataFrame, parts: DataFrame, fanout: int) -> DataFrame:
    """Every leaf with its whole proof: the steps in its part, then the part's own."""
    names = [c for c in placed.columns if c not in ("tree", "at", "part", "parts", "position")]

    def steps(part: pa.Table, above: pa.Table) -> pa.Table:
        part, levels = _ordered(part, fanout)
        way = above["proof"][0].as_py()
        places, siblings = [], []
        for leaf in range(len(part)):
            at = leaf
            for nodes in levels[:-1]:
                run = at - at % fanout
                places.append(at - run)
                siblings.append("".join(nodes[run:at] + nodes[at + 1:run + fanout]))
                at //= fanout
            places += [s["place"] for s in way]
            siblings += [s["siblings"] for s in way]
        size = len(levels) - 1 + len(way)
        flat = pa.StructArray.from_arrays([pa.array(places, pa.int32()), pa.array(siblings, pa.string())], ["place", "siblings"])
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1, dtype=np.int32) * size), flat)
        same = [pa.repeat(above[c][0], len(part)) for c in ("subroot", "root")]
        return pa.table([*[part[c] for c in names], *same, proof], [*names, "subroot", "root", "proof"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.select(names).schema)
    return placed.groupBy("tree", "part").cogroup(parts.groupBy("tree", "part")).applyInArrow(steps, f"{kinds}, subroot string, root string, proof {_STEPS}")


def merkle_manifest(rows: DataFrame, fields: tuple[str, ...] = FIELDS, id_column: str = "doc_id", tree_column: str = "lang",
                    fanout: int = FANOUT, presented: Column | None = None) -> DataFrame:
    """(id, leaf, presented, subroot, root, proof) of every row.

    Rows with one value of ``tree_column`` form a tree, with their leaves ascending by id;
    every ``fanout`` consecutive nodes are hashed into one until a single node remains. The
    trees' roots, ordered by that value, are the leaves of a tree of the same kind, whose
    root stands for the whole table. ``proof`` is a list of steps, each with the digests of
    the other nodes of a run and the place among them; :func:`fold_proof` follows it.

    Nulls are values: a null id or tree value comes first. Rows that repeat an id are
    ordered by their digest, and each has a proof. ``presented`` is any digest to carry
    along, such as that of a received copy of the row (default: the leaf). Other columns are
    not looked at, whatever their names. A table without rows has no root and gives no rows.
    """
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), F.col(tree_column).cast("string")), F.lit("")).alias("tree"), F.col(id_column).alias("at"),
                         row_digest(*[F.col(f) for f in fields]).alias("leaf"), (F.lit(None).cast("string") if presented is None else presented).alias("presented"))
    placed = keep(_place(leaves.withColumn("id", F.col("at")), fanout), "placed-leaves")
    parts = _exchange(_part_roots(placed, fanout), fanout)
    subroots = parts.where("part = 0").select(F.lit("").alias("tree"), F.col("tree").alias("at"), F.col("node").alias("leaf"))
    tops = keep(_place(subroots, fanout), "placed-subroots")
    above = _prove(tops.withColumn("of", F.col("at")), _exchange(_part_roots(tops, fanout), fanout).select(
        "tree", "part", "proof", F.col("node").alias("subroot"), F.col("node").alias("root")), fanout)
    above = above.select(F.col("of").alias("tree"), "root", F.col("proof").alias("upper"))
    parts = parts.join(above, "tree").select("tree", "part", F.concat("proof", "upper").alias("proof"), F.col("node").alias("subroot"), "root")
    return _prove(placed, keep(parts, "part-proofs"), fanout).select(
        F.col("id").alias(id_column), "leaf", F.coalesce("presented", "leaf").alias("presented"), "subroot", "root", "proof")


def document_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest of all documents, checked against a copy in which some texts lost their capitals."""
    docs = read_table(spark, root, "documents")
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    copy = F.when(altered, row_digest(*[lowered if f == "text" else F.col(f) for f in FIELDS]))
    proven = merkle_manifest(docs, presented=copy).withColumn("folded_root", fold_proof(F.col("presented"), F.col("proof")))
    return proven.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
