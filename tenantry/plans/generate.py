"""Generation jobs: random picks, catalogues, stock, and order histories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry import session
from tenantry.operators import generate as gen
from tenantry.sources.tables import publish, read_published, read_table, table_path


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def _next_id(df: DataFrame) -> int:
    return (df.agg(F.max("id")).first()[0] or 0) + 1


def random_pick(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A uniformly drawn brand for every shopper."""
    shoppers = read_table(spark, folder, "shoppers").select("id")
    brands = read_table(spark, folder, "brands")
    return gen.pick_one(shoppers, "id", brands.select(F.col("id").alias("_bid")), ["_bid"], seed, "brand", {"_bid": "brand_id"})


def _orders_with_gender(spark: SparkSession, folder: str) -> DataFrame:
    orders = read_table(spark, folder, "shop_orders").select(F.col("id").alias("order_id"), "customerid").dropDuplicates(["order_id"])
    shoppers = read_table(spark, folder, "shoppers").where(F.col("gender").isNotNull()).select(F.col("id").alias("_sid"), "gender")
    return orders.join(shoppers, orders["customerid"] == shoppers["_sid"]).select("order_id", "gender")


def _gender_pool(spark: SparkSession, folder: str) -> DataFrame:
    return gen.gender_pool(read_table(spark, folder, "articles"), read_table(spark, folder, "products"))


def random_pick_k(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """1–5 distinct articles of the shopper's gender for every order."""
    return gen.order_line_picks(_orders_with_gender(spark, folder), _gender_pool(spark, folder), seed)


def generate_products(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return gen.generate_products(read_table(spark, folder, "products"), read_table(spark, folder, "brands"), n, seed)


def generate_prices(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return gen.prices(read_table(spark, folder, "products"), seed)


def generate_articles(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    products = read_table(spark, folder, "products")
    first = _next_id(read_table(spark, folder, "articles"))
    return gen.generate_articles(products, read_table(spark, folder, "colors"), read_table(spark, folder, "sizes"), seed, first)


def generate_stock(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    return gen.generate_stock(read_table(spark, folder, "articles"), seed, 1)


def generate_order_positions(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    first = _next_id(read_table(spark, folder, "order_positions"))
    return gen.generate_order_positions(_orders_with_gender(spark, folder), _gender_pool(spark, folder), seed, first)


def generate_orders(spark: SparkSession, folder: str, n: int = 2000, now: dt.datetime | None = None, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """n new orders with their lines, published together below ``out_dir``.

    Until both tables are complete, :func:`read_published` refuses the folder, so
    a broken run leaves no lines without orders that anyone could read.
    """
    shoppers = read_table(spark, folder, "shoppers")
    first_order = _next_id(read_table(spark, folder, "shop_orders"))
    first_line = _next_id(read_table(spark, folder, "order_positions"))
    orders, lines = gen.generate_orders(shoppers, _gender_pool(spark, folder), n, now or _now(), seed, first_order, first_line)
    target = out_dir or f"{session.work_dir(spark, 'orders')}/snapshot"
    lines.write.parquet(table_path(target, "order_positions"))
    written_lines = spark.read.parquet(table_path(target, "order_positions"))
    totals = written_lines.groupBy(F.col("orderid").alias("_oid")).agg(F.sum("price").cast("decimal(19,2)").alias("_t"))
    final = orders.drop("total").join(totals, orders["id"] == totals["_oid"], "left").select(
        "id", "customerid", "ordertimestamp", "shippingaddressid", F.col("_t").alias("total"), "shippingcost"
    )
    final.write.parquet(table_path(target, "shop_orders"))
    publish(spark, target, {"shop_orders": final, "order_positions": lines})
    return read_published(spark, target)["shop_orders"]


def generate_order_history(spark: SparkSession, folder: str, n: int = 2000, seed: int = 7) -> DataFrame:
    """An order history of n orders (with lines) over the last two years; returns the orders."""
    return generate_orders(spark, folder, n=n, seed=seed)


def generate_catalogue(spark: SparkSession, folder: str, n: int = 1000, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """New products, their articles and a stock row per article, written as one snapshot.

    Returns per generated table its row count and id range.
    """
    products = read_table(spark, folder, "products")
    target = out_dir or f"{session.work_dir(spark, 'catalogue')}/snapshot"
    new_products = gen.generate_products(products, read_table(spark, folder, "brands"), n, seed)
    new_products.write.mode("overwrite").parquet(table_path(target, "products"))
    new_products = spark.read.parquet(table_path(target, "products"))
    first_article = _next_id(read_table(spark, folder, "articles"))
    articles = gen.generate_articles(new_products, read_table(spark, folder, "colors"), read_table(spark, folder, "sizes"), seed, first_article)
    articles.write.mode("overwrite").parquet(table_path(target, "articles"))
    articles = spark.read.parquet(table_path(target, "articles"))
    stock = gen.generate_stock(articles, seed, _next_id(read_table(spark, folder, "stock")))
    stock.write.mode("overwrite").parquet(table_path(target, "stock"))
    parts = []
    for name in ("products", "articles", "stock"):
        df = spark.read.parquet(table_path(target, name))
        parts.append(df.agg(F.count("*").alias("rows"), F.min("id").alias("min_id"), F.max("id").alias("max_id")).select(F.lit(name).alias("table_name"), "*"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def seed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The name pools the product generator draws from, derived from the products.

    One row per pool entry: ('type', category, product type) or ('name', NULL,
    last name word), with its weight (how often it occurs).
    """
    types, names = gen.name_pools(read_table(spark, folder, "products"))
    t = types.groupBy("category", "type").agg(F.count("*").alias("weight")).select(
        F.lit("type").alias("pool"), "category", F.col("type").alias("value"), "weight"
    )
    n = names.groupBy("word").agg(F.count("*").alias("weight")).select(
        F.lit("name").alias("pool"), F.lit(None).cast("string").alias("category"), F.col("word").alias("value"), "weight"
    )
    return t.unionByName(n)
