"""Connected components on long chains and very large stars."""

from __future__ import annotations

from tenantry.operators import graph


def components(spark, links):
    ids = sorted({x for link in links for x in link})
    got = graph.connected_components(spark.createDataFrame([(i,) for i in ids], "id long"), spark.createDataFrame(links, "src long, dst long"))
    return {r.id: r.component for r in got.collect()}


def test_a_long_chain_with_falling_ids_is_one_component(spark):
    chain = [(i + 1, i) for i in range(300, 0, -1)]
    assert set(components(spark, chain).values()) == {1}


def test_components_match_a_union_find(spark):
    import random

    draw = random.Random(5)
    links = [(draw.randrange(400), draw.randrange(400)) for _ in range(260)] + [(1000 + i, 1000) for i in range(500)]
    root = {x: x for link in links for x in link}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    assert components(spark, links) == {x: find(x) for x in root}
