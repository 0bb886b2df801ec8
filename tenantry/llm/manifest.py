"""Merkle manifest: digests that prove every row to belong to one version of a dataset.

The rows of a group are the leaves of a tree, in key order; ``fanout`` consecutive
nodes have the digest of their joined digests as parent. The roots of all groups
are joined to one root the same way.

Leaves are cut into aligned parts, whose lower levels one task hashes. The levels
above come from a butterfly exchange: in each round, neighbouring subtrees swap
their roots, and every part hashes the common parent for itself. After the last
round each part has the root and all siblings on its way there, so no pass
leads down the tree again.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantry.functions import joins, keys
from tenantry.llm import tables

FANOUT = 2
#: Levels of the tree that one task hashes: a part has FANOUT ** PART_LEVELS leaves.
PART_LEVELS = 10
#: Rows that are numbered in one task.
NUMBERED_ROWS = 10_000

_PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def leaf_digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values, each as its byte count, a colon and its text, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    marked = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*marked), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf's own siblings up."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), "")


def _depth(nodes: int, fanout: int) -> int:
    levels = 0
    while nodes > 1:
        nodes, levels = -(-nodes // fanout), levels + 1
    return levels


def _levels(leaves: list[str], rows: int, fanout: int, most: int) -> list[list[str]]:
    """The digests of a part level by level, up to its root, for a tree of ``rows`` leaves."""
    tree = [leaves]
    for _ in range(min(most, _depth(rows, fanout))):
        last = tree[-1]
        tree.append([hashlib.sha256("".join(last[i : i + fanout]).encode()).hexdigest() for i in range(0, len(last), fanout)])
    return tree


def _lower_steps(tree: list[list[str]], fanout: int) -> np.ndarray:
    """Siblings (before, after) of every leaf and level below the part's root, as texts."""
    steps = np.empty((len(tree[0]), len(tree) - 1, 2), object)
    for level, nodes in enumerate(tree[:-1]):
        runs = [i - i % fanout for i in range(len(nodes))]
        own = np.empty((len(nodes), 2), object)
        own[:, 0] = ["".join(nodes[run:i]) for i, run in enumerate(runs)]
        own[:, 1] = ["".join(nodes[i + 1 : run + fanout]) for i, run in enumerate(runs)]
        steps[:, level] = own[np.arange(len(steps)) // fanout**level]
    return steps


def _joined(met: Column) -> Column:
    return F.array_join(F.transform(met, lambda m: m["node"]), "")


def exchange(parts: DataFrame, most_parts: int, fanout: int = FANOUT) -> DataFrame:
    """Join the subtrees of each tree's parts to one root, with a proof for every part.

    ``parts`` has ``tree``, ``part`` (from 0), ``parts`` (of the tree), ``node`` and
    ``proof``; ``node`` becomes the root. A round costs one shuffle of a row per
    part. Where the last subtree has fewer parts than its neighbours, its parts
    serve several of them.
    """
    span = 1
    while span < most_parts:
        wide = span * fanout
        low, slot = F.expr(f"part % {span}"), F.expr(f"cast((part % {wide}) div {span} as int)")
        has = F.expr(f"least({span}, parts - part + part % {span})")
        served = F.when(F.lit(span) >= F.col("parts"), F.array("part")).otherwise(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.lit(fanout - 1)),
                    lambda other: F.when(other == slot, F.array("part")).otherwise(
                        F.transform(F.sequence(low, F.lit(span - 1).cast("long"), has), lambda at: F.expr(f"part - part % {wide}") + other * span + at)
                    ),
                )
            )
        )
        sent = parts.withColumn("to", F.explode(F.filter(served, lambda to: to < F.col("parts"))))
        own = F.col("to") == F.col("part")
        message = F.struct(slot.alias("slot"), "node", F.when(own, F.col("proof")).alias("proof"), own.alias("own"))
        met = sent.groupBy("tree", "to").agg(F.max("parts").alias("parts"), F.sort_array(F.collect_list(message)).alias("met"))
        mine = F.filter("met", lambda m: m["own"])[0]
        before = _joined(F.filter("met", lambda m: m["slot"] < F.col("mine.slot")))
        after = _joined(F.filter("met", lambda m: m["slot"] > F.col("mine.slot")))
        joined = F.lit(span) < F.col("parts")
        parts = met.withColumn("mine", mine).select(
            "tree",
            F.col("to").alias("part"),
            "parts",
            F.when(joined, F.sha2(_joined(F.col("met")), 256)).otherwise(F.col("mine.node")).alias("node"),
            F.when(joined, F.concat("mine.proof", F.array(F.struct(before.alias("before"), after.alias("after"))))).otherwise(F.col("mine.proof")).alias("proof"),
        )
        span = wide
    return parts


def prove(rows: DataFrame, key: str, group: str, leaf: str, fanout: int = FANOUT, part_levels: int = PART_LEVELS) -> DataFrame:
    """Build the tree over ``rows`` and return each with its place in it.

    ``leaf`` names the column with the row's digest (:func:`leaf_digest`), ``key``
    a numeric one. The result has the given row as ``row``, ``subroot`` (of its
    group), ``root`` (of all) and ``proof``: per level, the joined digests before
    and after the row's own ancestor. Null keys come first in a group and a null
    group comes before all others; rows with equal keys follow by digest, so
    repeated rows have places of their own. No rows give no result.
    """
    spark = rows.sparkSession
    named = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"))
    named = named.select("row", F.col("row")[key].alias("key"), F.col("row")[group].alias("name"), F.col("row")[leaf].alias("leaf"))
    cut = keys.ordered_buckets(named, "key", NUMBERED_ROWS, "cut")
    placed = keys.consecutive_ids(cut, ["key", "leaf"], 0, "place", F.col("cut"), ["name"]).drop("cut")
    # One row per group: a small table, numbered in the order of the groups' names.
    sizes = named.groupBy("name").count()
    trees = sizes.select(F.col("name").alias("_name"), F.col("count").alias("rows"), (F.row_number().over(Window.orderBy(F.asc_nulls_first("name"))) - 1).cast("long").alias("tree"))
    trees = tables.stored(trees, "manifest-groups")
    n_trees, most_rows = trees.agg(F.count("*"), F.coalesce(F.max("rows"), F.lit(0))).first()
    size = fanout**part_levels
    placed = placed.join(joins.small(trees, n_trees), F.col("name").eqNullSafe(F.col("_name")))
    leaves = tables.stored(placed.select("tree", F.expr(f"place div {size}").alias("part"), "place", "rows", "leaf", "row"), "manifest-leaves")

    def root(found: pa.Table) -> pa.Table:
        found = found.sort_by("place")
        tree = _levels(found["leaf"].to_pylist(), found["rows"][0].as_py(), fanout, part_levels)
        return found.slice(0, 1).select(["tree", "part", "rows"]).append_column("node", pa.array([tree[-1][0]]))

    tops = leaves.select("tree", "part", "place", "rows", "leaf").groupBy("tree", "part").applyInArrow(root, "tree long, part long, rows long, node string")
    none = F.array().cast(_PROOF).alias("proof")
    parts = exchange(tops.select("tree", "part", F.expr(f"(rows + {size - 1}) div {size}").alias("parts"), "node", none), -(-most_rows // size), fanout)
    parts = tables.stored(parts, "manifest-parts")
    groups = parts.where("part = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("part"), F.lit(n_trees).cast("long").alias("parts"), "node", none)
    groups = exchange(groups, n_trees, fanout).select(F.col("part").alias("_tree"), F.col("node").alias("root"), F.col("proof").alias("_above"))
    known = parts.join(joins.small(groups, n_trees), F.col("tree") == F.col("_tree"))
    known = known.select("tree", "part", F.col("node").alias("subroot"), "root", F.concat("proof", "_above").alias("proof"))

    schema = T.StructType([leaves.schema["row"], T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType()), T.StructField("proof", _PROOF)])

    def place(found: pa.Table, above: pa.Table) -> pa.Table:
        found = found.sort_by("place")
        n, up = found.num_rows, above.to_pylist()[0]
        lower = _lower_steps(_levels(found["leaf"].to_pylist(), found["rows"][0].as_py(), fanout, part_levels), fanout)
        upper = np.array([[s["before"], s["after"]] for s in up["proof"]], object).reshape(1, -1, 2)
        steps = np.concatenate([lower, np.repeat(upper, n, 0)], 1)
        flat = pa.StructArray.from_arrays([pa.array(steps[..., i].ravel(), pa.string()) for i in (0, 1)], ["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * steps.shape[1], pa.int32()), flat)
        return pa.table({"row": found["row"], "subroot": pa.array([up["subroot"]] * n), "root": pa.array([up["root"]] * n), "proof": proof})

    return leaves.groupBy("tree", "part").cogroup(known.groupBy("tree", "part")).applyInArrow(place, schema)


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document, per language, and show that a changed one no longer leads to the root.

    About every seventh document counts as changed: its ``n_chars`` is one higher
    when its proof is folded. Null values are part of a leaf as such, and empty
    texts differ from null ones.
    """
    docs = tables.read(spark, folder, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    leaves = docs.select(
        "doc_id",
        "lang",
        leaf_digest("doc_id", "source", "lang", "n_chars", "text").alias("leaf"),
        leaf_digest("doc_id", "source", "lang", changed, "text").alias("now"),
    )
    proven = prove(leaves, "doc_id", "lang", "leaf")
    folded = proven.select("row.doc_id", "row.leaf", "subroot", "root", F.sha2(siblings(F.col("proof")), 256).alias("proof_sha256"), fold(F.col("row.now"), F.col("proof")).alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
