"""Generators: the laws their output must keep, and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tenantry import model
from tenantry.operators import generate as gen
from tenantry.operators import quality
from tenantry.plans import generate as jobs
from tenantry.sources.tables import load_dataset, read_published, read_table


def test_random_pick_laws(spark, sf001):
    picks = {r.id: r.brand_id for r in jobs.random_pick(spark, sf001, seed=5).collect()}
    shoppers = [r.id for r in read_table(spark, sf001, "shoppers").select("id").collect()]
    brands = {r.id for r in read_table(spark, sf001, "brands").select("id").collect()}
    assert sorted(picks) == sorted(shoppers)
    assert set(picks.values()) <= brands
    # Same seed on a differently split input: same picks.
    again = gen.pick_one(
        read_table(spark, sf001, "shoppers").select("id").repartition(5),
        "id", read_table(spark, sf001, "brands").select(F.col("id").alias("_bid")).repartition(3),
        ["_bid"], 5, "brand", {"_bid": "brand_id"},
    )
    assert {r.id: r.brand_id for r in again.collect()} == picks


def test_uniform_pick_frequencies(spark):
    rows = spark.range(200_000).select("id")
    pool = spark.range(10).select(F.col("id").alias("v"))
    counts = Counter(r.pick for r in gen.pick_one(rows, "id", pool, ["v"], 1, "freq", {"v": "pick"}).collect())
    assert set(counts) == set(range(10))
    assert max(abs(c - 20_000) for c in counts.values()) < 800


def test_random_pick_k_laws(spark, sf001):
    pairs = jobs.random_pick_k(spark, sf001, seed=3).collect()
    ds = load_dataset(spark, sf001, ["shop_orders", "shoppers", "articles", "products"])
    gender_of_article = {
        r.id: r.gender for r in ds["articles"].join(ds["products"].select(F.col("id").alias("productid"), "gender"), "productid").collect()
    }
    order_gender = {
        r.id: r.gender for r in ds["shop_orders"].select("id", "customerid").distinct()
        .join(ds["shoppers"].select(F.col("id").alias("customerid"), "gender"), "customerid").collect()
    }
    per_order = Counter(r.order_id for r in pairs)
    assert len(set((r.order_id, r.article_id) for r in pairs)) == len(pairs)
    assert all(1 <= c <= 5 for c in per_order.values())
    assert all(gender_of_article[r.article_id] == order_gender[r.order_id] for r in pairs)
    assert set(per_order) == {o for o, g in order_gender.items() if g is not None and g in set(gender_of_article.values())}


def test_distinct_indexes_cover_small_pools(spark):
    df = spark.range(2000).select(F.col("id").alias("key"))
    out = df.select("key", gen.distinct_indexes(9, "t", F.col("key"), F.lit(4).cast("long"), F.lit(4).cast("long")).alias("ix"))
    assert all(sorted(r.ix) == [0, 1, 2, 3] for r in out.collect())
    out = df.select("key", gen.distinct_indexes(9, "t", F.col("key"), F.lit(3).cast("long"), F.lit(50).cast("long")).alias("ix"))
    for r in out.collect():
        assert len(set(r.ix)) == 3 and all(0 <= i < 50 for i in r.ix)


def test_prices_laws(spark):
    products = spark.range(20_000).select(F.col("id"))
    rows = gen.prices(products, 11).collect()
    assert all(Decimal(51) <= r.originalprice <= Decimal(151) and r.originalprice == r.originalprice.to_integral_value() for r in rows)
    reduced = [r for r in rows if r.discountinpercent is not None]
    assert 0.47 < len(reduced) / len(rows) < 0.53
    assert all(1 <= r.discountinpercent <= 40 for r in reduced)
    assert 0.17 < sum(r.discountinpercent == 40 for r in reduced) / len(reduced) < 0.23
    assert all(r.reducedprice == r.originalprice * (100 - r.discountinpercent) / 100 for r in reduced)


def test_generated_articles(spark, sf001):
    ds = load_dataset(spark, sf001, ["products", "colors", "sizes", "articles"])
    arts = jobs.generate_articles(spark, sf001, seed=4)
    assert quality.check_article_prices(arts.withColumn("currentlyactive", F.lit(True))).count() == 0
    sizes_per_gender = Counter(r.gender for r in ds["sizes"].collect())
    per_product = Counter(r.productid for r in arts.collect())
    colours = {}
    for r in arts.select("productid", "colorid").distinct().collect():
        colours[r.productid] = colours.get(r.productid, 0) + 1
    genders = {r.id: r.gender for r in ds["products"].collect()}
    for p, n in per_product.items():
        assert 1 <= colours[p] <= 6
        assert n == colours[p] * sizes_per_gender[genders[p]]
    ids = [r.id for r in arts.select("id").collect()]
    first = ds["articles"].agg(F.max("id")).first()[0] + 1
    assert sorted(ids) == list(range(first, first + len(ids)))


def test_generated_stock(spark, sf001):
    stock = jobs.generate_stock(spark, sf001, seed=2).collect()
    arts = read_table(spark, sf001, "articles").count()
    assert sorted(r.id for r in stock) == list(range(1, arts + 1))
    assert len({r.articleid for r in stock}) == arts
    counts = Counter(r["count"] for r in stock)
    assert set(counts) <= set(range(10)) and min(counts.values()) > arts / 20


def test_generated_orders_keep_totals(spark, sf001):
    now = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
    out = tempfile.mkdtemp(prefix="gen-orders-")
    orders = jobs.generate_orders(spark, sf001, n=3000, now=now, seed=8, out_dir=out)
    lines = read_published(spark, out)["order_positions"]
    assert orders.count() == 3000
    assert quality.check_order_totals(orders, lines).count() == 0
    lo = now - dt.timedelta(days=730)
    for r in orders.select("ordertimestamp").collect():
        t = r.ordertimestamp.replace(tzinfo=dt.timezone.utc)
        assert lo < t <= now
    assert lines.groupBy("orderid", "articleid").count().where("count > 1").count() == 0


def test_lines_without_their_orders_are_not_published(spark, sf0001, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/shop_orders.parquet")
    with pytest.raises(AnalysisException):
        jobs.generate_orders(spark, sf0001, n=5, out_dir=str(tmp_path))
    with pytest.raises(AnalysisException):
        read_published(spark, str(tmp_path))


def test_generated_products(spark, sf001):
    ds = load_dataset(spark, sf001, ["products", "brands"])
    new = jobs.generate_products(spark, sf001, n=700, seed=3).collect()
    first = ds["products"].agg(F.max("id")).first()[0] + 1
    assert sorted(r.id for r in new) == list(range(first, first + 700))
    assert {r.labelid for r in new} <= {r.id for r in ds["brands"].collect()}
    assert {r.gender for r in new} <= set(model.GENDERS) and {r.category for r in new} <= set(model.CATEGORIES)
    # A name is a product type of the category and a name word, both taken from stored products.
    types, words = (df.collect() for df in gen.name_pools(ds["products"]))
    known, names = {(r.category, r.type) for r in types}, {r.word for r in words}
    assert all((r.category, r.name.rsplit(" ", 1)[0]) in known and r.name.rsplit(" ", 1)[1] in names for r in new)
    again = jobs.generate_products(spark, sf001, n=700, seed=3)
    assert sorted((r.id, r.name) for r in again.collect()) == sorted((r.id, r.name) for r in new)
    assert sorted(r.name for r in jobs.generate_products(spark, sf001, n=700, seed=4).collect()) != sorted(r.name for r in new)


def test_lines_are_drawn_once_before_numbering(spark, monkeypatch):
    # Made-up orders and articles.
    orders = spark.range(200).select(F.col("id").alias("order_id"), F.lit("female").alias("gender"))
    pool = spark.range(50).select(F.col("id").alias("article_id"), F.lit("female").alias("gender"), F.col("id").cast("decimal(19,2)").alias("price"))
    lines = gen.generate_order_positions(orders, pool, 1, 10)
    assert not any("Generate" in line for line in lines._jdf.queryExecution().optimizedPlan().toString().splitlines())
    rows = lines.collect()
    assert sorted(r.id for r in rows) == list(range(10, 10 + len(rows))) and all(r.price == r.articleid for r in rows)
