"""The Merkle manifest against trees built in plain Python, on small made-up rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from tenantry.llm import manifest

SCHEMA = "id long, lang string, text string, root string, proof int"


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def steps(nodes: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes``, and the siblings before and after every node's ancestors."""
    at, paths = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            run = i - i % fanout
            path.append(("".join(nodes[run:i]), "".join(nodes[i + 1 : run + fanout])))
        nodes = [sha("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
        at = [i // fanout for i in at]
    return nodes[0], paths


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Groups of 1 to 41 rows, with null names, keys and texts, an empty text, a long one and repeated rows."""
    made = [(i, lang, f"text {i}", "x", i) for lang, n in [("a", 41), ("é", 13), ("b", 8), (None, 3), ("one", 1), ("", 2)] for i in range(n)]
    return [*made, (3, "a", None, None, None), (None, "b", "", "x", 1), (7, "a", "text 7", "x", 7), (90, "b", "long " * 50_000, "x", 1)]


@pytest.mark.parametrize(("fanout", "part_levels"), [(2, 0), (2, 2), (3, 1), (2, 10)])
def test_proofs_equal_a_plain_tree(spark, rows, fanout, part_levels):
    table = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("leaf", manifest.leaf_digest("id", "lang", "text"))
    found = manifest.prove(table, "id", "lang", "leaf", fanout, part_levels)
    got = found.select("row.leaf", "subroot", "root", "proof", manifest.fold(F.col("row.leaf"), F.col("proof")).alias("folded")).collect()

    def leaf(row):
        return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))

    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(leaf(row))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [steps(groups[name], fanout) for name in names]
    root, above = steps([subroot for subroot, _ in trees], fanout)
    want = []
    for name, (subroot, paths), up in zip(names, trees, above):
        want += [(digest, subroot, root, path + up) for digest, path in zip(groups[name], paths)]
    assert sorted((r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == sorted(want)
    assert {r.folded for r in got} == {root}


def test_no_rows_have_no_proofs(spark):
    table = spark.createDataFrame([], SCHEMA).withColumn("leaf", manifest.leaf_digest("id"))
    assert manifest.prove(table, "id", "lang", "leaf").collect() == []


def test_changed_documents_do_not_lead_to_the_root(spark, tmp_path):
    docs = [(i, "s" if i % 3 else None, "en" if i % 2 else "de", None if i % 11 == 0 else i, f"text {i}") for i in range(60)]
    spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = manifest.document_manifest(spark, str(tmp_path)).withColumn("drawn", F.crc32(F.col("doc_id").cast("string")) % 7 == 0).collect()
    assert len(got) == 60 and len({r.root for r in got}) == 1 and len({r.subroot for r in got}) == 2
    assert all(r.verified != (r.drawn and r.doc_id % 11 != 0) for r in got)
