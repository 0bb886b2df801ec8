"""Reproducible generation of catalogues, stock and orders at any scale.

Generation is one plan per table, driven by ``spark.range(n)`` or by an
existing table, never by a loop on the driver. Every random choice is a seeded
draw keyed by a stable row key (see :mod:`tenantry.functions.draws`), so the
same seed gives the same tables however the work is split or retried.

Pools (brands, colours, articles of a gender, name pools) are numbered
0..n-1 with the distributed row number; a pick is then an equi-join on
``floor(u * n)``. Picking k distinct rows draws k indexes without replacement
in one array expression (draw j from n - j values, then step over the earlier
picks in ascending order), so no driving row is ever paired with a whole pool.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantry import model
from tenantry.functions import draws, keys
from tenantry.functions.joins import small
from tenantry.session import stored

_TWO_POW_53 = float(2**53)
MICROS_PER_DAY = 86_400_000_000


def indexed_pool(pool: DataFrame, order_by: list[str], group: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(pool with ``_idx`` from 0 within each group, sizes per group as ``_n``).

    A numeric first order key is cut into quantile ranges, so even a group
    holding most of the pool is numbered by many tasks.
    """
    g = group or []
    first = order_by[0]
    numeric = isinstance(pool.schema[first].dataType, (T.LongType, T.IntegerType, T.ShortType))
    bucket = None if numeric else F.lit(0)
    idx = keys.consecutive_ids(pool, order_by, start=0, name="_idx", bucket=bucket, partition_by=g)
    sizes = idx.groupBy(*g).agg(F.count("*").alias("_n")) if g else idx.agg(F.count("*").alias("_n"))
    return idx, sizes


def pick_one(rows: DataFrame, key: str, pool: DataFrame, pool_order: list[str], seed: int, purpose: str, pool_cols: dict[str, str]) -> DataFrame:
    """Each driving row with one uniformly drawn pool row's columns (renamed by ``pool_cols``).

    Repeated pool rows count as weights. The pool is numbered once; when it is
    small (a checked row count) it is broadcast, otherwise both sides shuffle
    on the drawn index, which is uniform and so never skewed.
    """
    idx, sizes = indexed_pool(pool, pool_order)
    n = sizes.first()["_n"]
    if n == 0:
        return rows.select("*", *[F.lit(None).alias(v) for v in pool_cols.values()])
    picked = rows.withColumn("_pick", draws.index_below(draws.uniform(seed, purpose, key), n))
    p = small(idx.select(F.col("_idx"), *[F.col(k).alias(v) for k, v in pool_cols.items()]), n)
    return picked.join(p, picked["_pick"] == p["_idx"], "left").drop("_pick", "_idx")


def distinct_indexes(seed: int, purpose: str, key: Column, k: Column, n: Column) -> Column:
    """k distinct indexes in [0, n), drawn without replacement, as a sorted array.

    Draw j (from 0) is ``floor(u_j * (n - j))``; it is then moved past every
    earlier pick that is not above it, walking the earlier picks in ascending
    order. Each draw is a hash of (seed, purpose, key, j), so no state is shared.
    """
    def draw(j: Column) -> Column:
        h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), key, j)
        u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)
        return F.floor(u * (n - j)).cast("long")

    def step(acc: Column, j: Column) -> Column:
        shifted = F.aggregate(acc, draw(j), lambda r, p: F.when(r >= p, r + 1).otherwise(r))
        return F.array_sort(F.concat(acc, F.array(shifted)))

    js = F.when(k > 0, F.sequence(F.lit(0).cast("long"), (k - 1).cast("long"))).otherwise(F.array().cast("array<bigint>"))
    return F.aggregate(js, F.array().cast("array<bigint>"), step)


def pick_k(
    rows: DataFrame, key: str, group: str, k: Column, pool: DataFrame, pool_key: str, seed: int, purpose: str, keep: tuple[str, ...] = (), pool_keep: tuple[str, ...] = ()
) -> DataFrame:
    """(row key, pool key) pairs: ``k`` distinct pool rows per driving row, from the pool rows of its group.

    Columns of ``rows`` named in ``keep`` and of the pool in ``pool_keep`` go along. ``k`` is capped at the size of the row's pool. The pool is numbered within
    each group; the group sizes are a small table (one row per group).
    """
    idx, sizes = indexed_pool(pool.select(pool_key, group, *pool_keep), [pool_key], [group])
    sized = rows.join(small(sizes), group, "inner")
    kk = F.least(k, F.col("_n"))
    with_idx = sized.select(
        key, group, *keep, F.explode(distinct_indexes(seed, purpose, F.col(key), kk, F.col("_n"))).alias("_idx")
    )
    return with_idx.join(idx, [group, "_idx"]).select(key, *keep, pool_key, *pool_keep)


# Products, prices, articles, stock ---------------------------------------------------------


def name_pools(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(type pairs (category, type), names) from products with a listed category and a name of two words or more.

    Repeats are kept: they act as weights in the draws.
    """
    named = products.where(F.col("category").isin(model.CATEGORIES) & F.col("name").isNotNull()).select(
        "id", "category", F.split(F.col("name"), " ").alias("_w")
    ).where(F.size("_w") >= 2)
    types = named.select(
        "id", "category", F.array_join(F.slice("_w", 1, F.size("_w") - 1), " ").alias("type")
    )
    names = named.select("id", F.element_at("_w", -1).alias("word"))
    return types, names


def generate_products(products: DataFrame, brands: DataFrame, n: int, seed: int) -> DataFrame:
    """n new products with a random brand, gender, (category, type) and name."""
    spark = products.sparkSession
    last = products.agg(F.max("id")).first()[0] or 0
    types, names = name_pools(products)
    base = spark.range(n).select((F.col("id") + F.lit(last + 1)).alias("id"))
    genders = F.array(*[F.lit(g) for g in model.GENDERS])
    base = base.withColumn("gender", F.element_at(genders, (draws.index_below(draws.uniform(seed, "gender", "id"), len(model.GENDERS)) + 1).cast("int")))
    with_brand = pick_one(base, "id", brands, ["id"], seed, "brand", {"id": "labelid"})
    with_type = pick_one(with_brand, "id", types, ["id"], seed, "type", {"category": "category", "type": "_type"})
    with_name = pick_one(with_type, "id", names, ["id"], seed, "name", {"word": "_word"})
    return with_name.select(
        "id",
        F.concat(F.col("_type"), F.lit(" "), F.col("_word")).alias("name"),
        F.col("labelid").cast("long"),
        "category",
        "gender",
        F.lit(True).alias("currentlyactive"),
    )


def price_columns(product: str, seed: int) -> dict[str, Column]:
    """Price 51..151 of the product with this id, and for about half a discount of 1..40 percent with its reduced price."""
    original = F.ceil(F.lit(101) * draws.uniform(seed, "price", product) + F.lit(50)).cast(model.MONEY)
    pct = F.greatest(F.least(F.ceil(F.lit(50) * draws.uniform(seed, "discount", product)), F.lit(40)), F.lit(1)).cast("int")
    discount = F.when(draws.uniform(seed, "reduced", product) > 0.5, pct)
    reduced = (original * (F.lit(100) - discount) / F.lit(100)).cast(model.MONEY)
    return {"originalprice": original, "reducedprice": reduced, "discountinpercent": discount}


def prices(products: DataFrame, seed: int) -> DataFrame:
    """Each product's generated price, see :func:`price_columns`."""
    return products.select(F.col("id").alias("productid"), *[c.alias(name) for name, c in price_columns("id", seed).items()])


def generate_articles(products: DataFrame, colors: DataFrame, sizes: DataFrame, seed: int, first_id: int) -> DataFrame:
    """Each product with a gender × its 1–6 random colours × every size of that gender.

    A product's gender goes along with its colours and its price follows from
    its id, so neither is joined back.
    """
    c = F.floor(F.lit(5) * draws.uniform(seed, "colours", "id") + F.lit(1.5)).cast("long")
    with_k = products.where(F.col("gender").isNotNull()).select("id", "gender", c.alias("_k"), F.lit(0).alias("_g"))
    colour_pool = colors.select(F.col("id").alias("colorid"), F.lit(0).alias("_g"))
    picks = pick_k(with_k, "id", "_g", F.col("_k"), colour_pool, "colorid", seed, "colour-pick", keep=("gender",))
    s = small(sizes.select(F.col("id").alias("sizeid"), "gender"))
    variants = picks.join(s, "gender").select(F.col("id").alias("productid"), "colorid", "sizeid")
    numbered = keys.consecutive_ids(variants, ["productid", "colorid", "sizeid"], first_id, "id")
    ean = F.ceil(draws.uniform(seed, "ean", "id") * F.lit(1e8)).cast("long").cast("string")
    return numbered.select(
        "id", "productid", "colorid", "sizeid", ean.alias("ean"),
        *[c.alias(name) for name, c in price_columns("productid", seed).items()],
        F.lit(19).cast("decimal(9,4)").alias("taxrate"), F.lit(True).alias("currentlyactive"),
    )


def generate_stock(articles: DataFrame, seed: int, first_id: int = 1) -> DataFrame:
    """One stock row per article with a count of 0–9, ids in article id order."""
    a = articles.select(F.col("id").alias("articleid"))
    numbered = keys.consecutive_ids(a, ["articleid"], first_id, "id")
    return numbered.select("id", "articleid", F.floor(F.lit(10) * draws.uniform(seed, "stock", "articleid")).cast("int").alias("count"))


# Orders and their lines ------------------------------------------------------------------


def gender_pool(articles: DataFrame, products: DataFrame) -> DataFrame:
    """(article id, gender of its product, current price) for every article with a product."""
    p = products.select(F.col("id").alias("_pid"), F.col("gender"))
    return articles.join(p, articles["productid"] == p["_pid"]).where(F.col("gender").isNotNull()).select(
        F.col("id").alias("article_id"), "gender", F.coalesce("reducedprice", "originalprice").alias("price")
    )


def order_line_picks(orders: DataFrame, pool: DataFrame, seed: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """(order_id, article_id): 1–5 distinct articles of the order shopper's gender per order.

    ``orders`` has ``order_id`` and ``gender``. Columns of the pool named in ``keep`` go along.
    """
    k = F.floor(F.lit(5) * draws.uniform(seed, "basket", "order_id") + F.lit(1)).cast("long")
    return pick_k(orders.withColumn("_k", k), "order_id", "gender", F.col("_k"), pool, "article_id", seed, "basket-pick", pool_keep=keep)


def generate_order_positions(orders: DataFrame, pool: DataFrame, seed: int, first_id: int) -> DataFrame:
    """Lines for ``orders`` (order_id, gender): amount 1, price of the picked article.

    Numbering reads the lines several times, so they are drawn once and stored.
    """
    priced = stored(order_line_picks(orders, pool, seed, keep=("price",)), "order-lines")
    numbered = keys.consecutive_ids(priced, ["order_id", "article_id"], first_id, "id")
    return numbered.select(
        "id", F.col("order_id").alias("orderid"), F.col("article_id").alias("articleid"),
        F.lit(1).cast("smallint").alias("amount"), F.col("price").cast(model.MONEY),
    )


def generate_orders(shoppers: DataFrame, pool: DataFrame, n: int, now: dt.datetime, seed: int, first_order: int, first_line: int) -> tuple[DataFrame, DataFrame]:
    """n orders for random shoppers within the two years before ``now``, and their lines.

    Totals are the sums of the generated line prices (NULL without lines);
    shipping is 3.90 and not part of the total.
    """
    spark = shoppers.sparkSession
    base = spark.range(n).select((F.col("id") + F.lit(first_order)).alias("order_id"))
    s = shoppers.select(F.col("id").alias("_sid"), "gender", "currentaddressid")
    with_shopper = pick_one(base, "order_id", s, ["_sid"], seed, "shopper", {"_sid": "customerid", "gender": "gender", "currentaddressid": "shippingaddressid"})
    back = F.floor(draws.uniform(seed, "when", "order_id") * F.lit(730 * MICROS_PER_DAY)).cast("long")
    now_us = int(now.timestamp() * 1_000_000)
    with_time = with_shopper.withColumn("ordertimestamp", F.timestamp_micros(F.lit(now_us) - back))
    lines = generate_order_positions(with_time.where(F.col("gender").isNotNull()).select("order_id", "gender"), pool, seed, first_line)
    totals = lines.groupBy(F.col("orderid").alias("order_id")).agg(F.sum("price").cast(model.MONEY).alias("total"))
    orders = with_time.join(totals, "order_id", "left").select(
        F.col("order_id").alias("id"), F.col("customerid").cast("long"), "ordertimestamp",
        F.col("shippingaddressid").cast("long"), "total", F.lit(3.90).cast(model.MONEY).alias("shippingcost"),
    )
    return orders, lines
