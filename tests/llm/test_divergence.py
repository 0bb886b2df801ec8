"""The source audit against plain loops over all terms, on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tenantry.llm import divergence


def brute_force(rows, least_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in [[v or "" for v in row[:3]] for row in rows]:
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text))
        counts[lang, source].update(words)
        docs[lang].update(set(words))
    found = set()
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        groups = {s: c for (at, s), c in counts.items() if at == lang}

        def shares(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + 10**9 * (c[t] + 1) // (total + len(kept)) for t in kept}

        own, whole = shares(groups[source]), shares(sum(groups.values(), Counter()))
        pairs = {}
        for s, c in groups.items():
            other = shares(c)
            pairs[s] = sum((own[t] - other[t]) ** 2 // other[t] for t in kept)
        pairs.pop(source)
        terms = {t: (own[t] - whole[t]) ** 2 // whole[t] for t in kept if groups[source][t] and own[t] > whole[t]}
        for part, values, limit in [("pair", pairs, None), ("term", terms, top)]:
            ranked = sorted(values.items(), key=lambda v: (-v[1], v[0].encode()))[:limit]
            found |= {(lang, source, part, item, value, i) for i, (item, value) in enumerate(ranked, 1)}
    return found


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Twenty sources with words of their own, one with most rows, and odd rows."""
    draw = random.Random(7)
    words = [f"{a}{b}" for a in "abcdefghé" for b in "klmnopqrstuvwxyzöß"]
    made = []
    for i in range(260):
        source = draw.choice([0, 0, 0, *range(20)])
        text = " ".join(draw.choice(words[: 40 + 6 * source]) for _ in range(draw.choice([2, 20, 60])))
        made.append((draw.choice(["en", "en", "fr"]), f"s{source}", text.upper() if i % 9 == 0 else text, i))
    odd = [(None, None, None, 1), ("de", "alone", "only one here", 1), ("en", None, "", 1), ("en", "none", None, 1), ("xx", "a", "", 1), ("xx", "b", "12 3.4", 1)]
    return [*made, *odd, *made[:5], ("en", "s3", "ak, bk;ck\x00dk " * 20_000, 1)]


@pytest.mark.parametrize(("tile", "block"), [(2_048, 256), (16, 5)])
def test_audit_equals_plain_loops(spark, rows, tile, block):
    table = spark.createDataFrame(rows, "lang string, source string, text string, row long").repartition(4)
    got = [tuple(r) for r in divergence.audit(table, top=30, tile_terms=tile, block_sources=block).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows, 3, 30)


def test_tree_equals_dense_sums():
    draw = np.random.default_rng(3)
    for n_rows, n_cols, share in [(1, 1, 1.0), (3, 70, 0.1), (37, 300, 0.02), (8, 8, 0.0)]:
        dense = np.where(draw.random((n_rows, n_cols)) < share, draw.integers(1, 10**9, (n_rows, n_cols)), 0)
        absent = draw.integers(1, 10**6, n_rows)
        row, col = np.nonzero(dense)
        got = divergence.differences(divergence.Quadtree(row, col, dense[row, col], absent), n_cols, at_once=7)
        full = np.where(dense > 0, dense, absent[:, None])
        want = ((full[:, None] - full[None]) ** 2 // full[None]).sum(-1)
        assert (got[:n_rows, :n_rows] == want).all()


def test_no_rows_give_no_result(spark):
    assert divergence.audit(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
