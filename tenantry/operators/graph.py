"""Iterative graph jobs over shop rows: identity clusters and delete closures.

Both iterate DataFrame joins to a fixed point. Each round's state is written to
the shared checkpoint folder, which cuts the growing lineage and lets a lost
executor be recovered from the last round rather than from the start. Links are built as stars around each group's smallest id, so a
group of any size gives as many links as members, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantry.functions.joins import skew_safe_join
from tenantry.operators.quality import normal_email
from tenantry.session import checkpoint_root, stored


def _normal(c: str) -> F.Column:
    return normal_email(c)


def star_links(members: DataFrame, key_cols: list[str], id_col: str = "id") -> DataFrame:
    """Links (src, dst) from every member of a key group to the group's smallest id.

    The group minimum is a partial aggregation; members then meet it through a
    skew-safe join, so one key shared by a large share of the shoppers is split
    over many tasks.
    """
    keyed = members.withColumn("_key", F.concat_ws("\u0001", *[F.col(c) for c in key_cols]))
    roots = keyed.groupBy(F.col("_key").alias("_rkey")).agg(F.min(id_col).alias("_root"))
    j = skew_safe_join(keyed, roots, "_key", "_rkey")
    return j.where(F.col(id_col) != F.col("_root")).select(F.col(id_col).alias("src"), F.col("_root").alias("dst"))


def connected_components(vertices: DataFrame, links: DataFrame) -> DataFrame:
    """(id, component): each vertex labelled with the smallest id reachable from it.

    Every round rewires links towards the smallest neighbour, alternately for
    the larger and the smaller neighbours of each vertex. That halves the length
    of a chain instead of moving a label one link, and ends with a star around
    the smallest id of each component. Rounds stop when the links stay as they
    are. A vertex with very many neighbours is split over tasks.
    """
    both = links.select(F.col("src").alias("a"), F.col("dst").alias("b")).where("a <> b")
    edges = stored(both.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while before != (before := _summary(edges)):
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _towards_smallest(around).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(larger.where("a <> b").distinct(), "components")
        smaller = _towards_smallest(larger)
        rewired = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(smaller.select("a", F.col("low").alias("b")))
        edges = stored(rewired.where("a <> b").distinct(), "components")
    ids = vertices.select("id").distinct()
    return ids.join(edges, ids["id"] == edges["a"], "left").select("id", F.coalesce("b", "id").alias("component"))


def _summary(edges: DataFrame) -> tuple:
    """Number of links and the sum of their hashes, which tell whether a round changed any."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Links (a, b) with ``low``, the smallest of ``a`` and all its neighbours ``b``."""
    lowest = edges.groupBy(F.col("a").alias("_a")).agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return skew_safe_join(edges, lowest, "a", "_a").select("a", "b", "low")


def identity_clusters(shoppers: DataFrame, addresses: DataFrame) -> DataFrame:
    """(id, cluster_id, size): shoppers linked through a shared email or a shared street address.

    Emails and (address1, zip) compare after trimming surrounding white space
    and lower-casing; NULL or empty emails never link. Unlinked shoppers form
    clusters of one.
    """
    s = shoppers.select("id", _normal("email").alias("_e")).dropDuplicates(["id"])
    by_email = star_links(s.where(F.col("_e").isNotNull() & (F.col("_e") != "")), ["_e"])
    owners = shoppers.select(F.col("id").alias("_sid")).distinct()
    addr = addresses.select(
        F.col("customerid").alias("id"), _normal("address1").alias("_a"), _normal("zip").alias("_z")
    ).where(F.col("_a").isNotNull() & F.col("_z").isNotNull())
    addr = addr.join(owners, addr["id"] == owners["_sid"], "left_semi").distinct()
    by_address = star_links(addr, ["_a", "_z"])
    links = by_email.unionByName(by_address)
    linked = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id"))).distinct()
    comp = connected_components(linked, links)
    out = s.select("id").join(comp, "id", "left").select("id", F.coalesce("component", "id").alias("cluster_id"))
    sizes = out.groupBy("cluster_id").agg(F.count("*").alias("size"))
    return out.join(sizes, "cluster_id").select("id", "cluster_id", "size")


def delete_closure(shoppers: DataFrame, addresses: DataFrame, orders: DataFrame, lines: DataFrame, roots: list[int]) -> DataFrame:
    """(table_name, id, depth): rows that go or would dangle when the root shoppers go.

    Shoppers and addresses reference each other, so they are expanded breadth
    first until no row is added; each row's depth is the round it was reached
    in. Orders (through customer or shipping address) and their lines cannot
    lead back, so they are found with two joins afterwards. A root without a
    shopper is no row of the result, but rows that name it are.
    """
    spark = shoppers.sparkSession
    checkpoint_root(spark)
    s_ref = shoppers.select("id", F.col("currentaddressid").alias("ref"))
    a_ref = addresses.select("id", F.col("customerid").alias("ref"))
    root_ids = spark.createDataFrame([(int(r),) for r in roots], "id long")
    seen_s = root_ids.distinct().select("id", F.lit(0).alias("depth")).checkpoint(eager=True)
    seen_a = spark.createDataFrame([], "id long, depth int")
    front_s, front_a = seen_s, seen_a
    depth = 0
    while True:
        depth += 1
        new_a = a_ref.join(front_s.select(F.col("id").alias("ref")), "ref", "left_semi").join(seen_a, "id", "left_anti")
        new_s = s_ref.join(front_a.select(F.col("id").alias("ref")), "ref", "left_semi").join(seen_s, "id", "left_anti")
        new_a = new_a.select("id", F.lit(depth).alias("depth")).distinct().checkpoint(eager=True)
        new_s = new_s.select("id", F.lit(depth).alias("depth")).distinct().checkpoint(eager=True)
        if new_a.limit(1).count() == 0 and new_s.limit(1).count() == 0:
            break
        # Every round's rows are stored already; only their union grows.
        seen_a, seen_s = seen_a.unionByName(new_a), seen_s.unionByName(new_s)
        front_s, front_a = new_s, new_a
    o = orders.select("id", "customerid", "shippingaddressid").dropDuplicates(["id"])
    by_customer = skew_safe_join(o, seen_s.select(F.col("id").alias("_sid"), F.col("depth").alias("_dc")), "customerid", "_sid", "left")
    by_both = skew_safe_join(
        by_customer, seen_a.select(F.col("id").alias("_aid"), F.col("depth").alias("_da")), "shippingaddressid", "_aid", "left"
    )
    o_hit = by_both.where(F.col("_dc").isNotNull() | F.col("_da").isNotNull()).select(
        "id", (F.least("_dc", "_da") + 1).alias("depth")
    )
    l_hit = (
        lines.select("id", "orderid")
        .join(o_hit.select(F.col("id").alias("orderid"), F.col("depth").alias("_do")), "orderid")
        .select("id", (F.col("_do") + 1).alias("depth"))
        .distinct()
    )
    parts = [("shoppers", seen_s.join(s_ref, "id", "left_semi")), ("addresses", seen_a), ("shop_orders", o_hit), ("order_positions", l_hit)]
    out = None
    for name, df in parts:
        d = df.select(F.lit(name).alias("table_name"), "id", F.col("depth").cast("int").alias("depth"))
        out = d if out is None else out.unionByName(d)
    return out
