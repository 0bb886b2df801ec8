"""Wide tables for analysts and shop fronts, built from the normalised shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantry.functions import joins
from tenantry.functions.columns import distinct_ids, orders_and_lines, utc_day
from tenantry.sources.tables import Dataset

SALES_COLUMNS = ["id", "orderid", "articleid", "amount", "price", "ordered", "customerid", "tenant_id", "productid", "product", "category", "gender", "brand", "color", "size"]


def named(rows: DataFrame, column: str, lookup: DataFrame, sample_from: DataFrame | None = None, **columns: str) -> DataFrame:
    """``rows`` with columns of the ``lookup`` row whose id ``column`` names; NULL where there is none."""
    found = lookup.select(F.col("id").alias("_id"), *[F.col(c).alias(name) for name, c in columns.items()])
    return joins.skew_safe_join(rows, found, column, "_id", "left", sample_from=sample_from).drop("_id")


def sales(ds: Dataset) -> DataFrame:
    """Every order line once, with its order, product, brand, colour and size.

    Articles are described first, so the many lines meet them, and their orders,
    in one join each. ``has_order``, ``has_article`` and ``has_product`` say which
    of them exist.
    """
    here = F.lit(True)
    products = named(ds["products"].withColumn("here", here), "labelid", ds["brands"], brand="name")
    articles = named(ds["articles"].select("id", "productid", "colorid", "sizeid"), "productid", products, product="name", category="category", gender="gender", brand="brand", has_product="here")
    articles = named(named(articles, "colorid", ds["colors"], color="name"), "sizeid", ds["sizes"], size="size").withColumn("here", here)
    stored, columns = ds["order_positions"], ["articleid", "amount", "price"]
    orders, lines = orders_and_lines(ds["shop_orders"], stored, ["customerid", "tenant_id", "ordertimestamp"], columns)
    orders = orders.select(F.col("id").alias("_id"), utc_day("ordertimestamp").alias("ordered"), "customerid", "tenant_id", here.alias("has_order"))
    lines = lines.join(orders, F.col("orderid") == F.col("_id"), "left").drop("_id")
    lines = lines.unionByName(distinct_ids(stored.where("orderid IS NULL"), "orderid", *columns), allowMissingColumns=True)
    lines = named(lines, "articleid", articles, stored, has_article="here", **{c: c for c in ("productid", "product", "category", "gender", "brand", "color", "size", "has_product")})
    return lines.na.fill(False, ["has_order", "has_article", "has_product"])


def storefront(ds: Dataset) -> DataFrame:
    """One row per product that can be bought now, with its price range, colours and sizes.

    An article is for sale when it is active, in stock and has a price. A brand
    shows only when it belongs to the product's tenant.
    """
    stocked = ds["stock"].groupBy("articleid").agg(F.sum("count").alias("units")).where("units > 0").select(F.col("articleid").alias("id"))
    articles = ds["articles"].withColumn("price", F.coalesce("reducedprice", "originalprice")).where("currentlyactive AND price IS NOT NULL")
    articles = articles.join(stocked, "id", "left_semi").select("id", "productid", "price", "colorid", "sizeid")
    articles = named(named(articles, "colorid", ds["colors"], color="name"), "sizeid", ds["sizes"], size="size")
    # Sizes sort by id first, so each text keeps the place of its lowest one.
    sizes = F.collect_set(F.when(F.col("size").isNotNull(), F.struct("sizeid", "size")))
    offered = articles.groupBy("productid").agg(
        F.count("*").alias("articles"),
        F.min("price").alias("price_from"),
        F.max("price").alias("price_to"),
        F.array_sort(F.collect_set("color")).alias("colors"),
        F.array_distinct(F.transform(F.array_sort(sizes), lambda s: s["size"])).alias("sizes"),
    )
    products = ds["products"].where("tenant_id IS NOT NULL AND currentlyactive")
    products = named(products, "labelid", ds["brands"], brand="name", _owner="tenant_id")
    products = products.withColumn("brand", F.when(F.col("_owner") == F.col("tenant_id"), F.col("brand")))
    return products.join(offered, F.col("id") == F.col("productid")).select("tenant_id", "id", "name", "category", "gender", "brand", *offered.columns[1:])
