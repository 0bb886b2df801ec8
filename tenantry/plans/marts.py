"""Jobs that build tables for readers outside the shop's own data: analysts, shop fronts, customer care."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry import session
from tenantry.operators import mart, merging
from tenantry.sources import layout
from tenantry.sources.tables import load_dataset, publish, read_published, table_path, write_tables


def sales_mart(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The wide sales table: every order line with its order, customer, product, brand, colour and size.

    It is stored by month of the order, so a month is read without the others.
    ``unmatched`` beside it counts the lines that name no existing order, article
    or product.
    """
    ds = load_dataset(spark, folder, ["order_positions", "shop_orders", "articles", "products", "brands", "colors", "sizes"])
    target = out_dir or session.work_dir(spark, "sales-mart")
    rows = mart.sales(ds).withColumn("month", F.trunc("ordered", "month"))
    rows.repartitionByRange("month", "id").write.partitionBy("month").parquet(table_path(target, "sales"))
    stored = spark.read.schema(rows.schema).parquet(table_path(target, "sales"))
    lost = [F.count_if(~F.col(f"has_{name}")).alias(f"no_{name}") for name in ("order", "article", "product")]
    stored.agg(*lost).write.parquet(table_path(target, "unmatched"))
    return stored.select(*mart.SALES_COLUMNS)


def storefront_catalogue(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Products that can be bought now, stored so that each tenant's part can be handed over alone."""
    ds = load_dataset(spark, folder, ["products", "articles", "stock", "brands", "colors", "sizes"])
    rows = mart.storefront(ds)
    path = table_path(out_dir or session.work_dir(spark, "storefront"), "catalogue")
    layout.write_by_tenant(rows, path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def merge_duplicate_shoppers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge a tenant's shopper records with the same email, and move their orders and addresses along.

    The three changed tables and ``merged_into`` (old id, kept id) are written
    below ``out_dir`` and published together.
    """
    ds = load_dataset(spark, folder, ["shoppers", "addresses", "shop_orders"])
    target = out_dir or session.work_dir(spark, "merge-shoppers")
    into = session.stored(merging.same_customer(ds["shoppers"]), "merge-shoppers")
    merged = session.stored(merging.merged_shoppers(ds["shoppers"], into), "merge-shoppers")
    out = {
        "shoppers": merged.select(*ds["shoppers"].columns),
        "addresses": merging.moved(ds["addresses"], into),
        "shop_orders": merging.moved(ds["shop_orders"], into),
        "merged_into": into.where("id <> kept"),
    }
    write_tables({table_path(target, name): rows for name, rows in out.items()})
    publish(spark, target, out)
    back = read_published(spark, target)
    for name, table in (("addresses", "addresses"), ("orders", "shop_orders")):
        owned = back[table].groupBy(F.col("customerid").alias("_owner")).agg(F.countDistinct("id").alias(name))
        merged = merged.join(owned, F.col("id") == F.col("_owner"), "left").drop("_owner").na.fill(0, [name])
    return merged.select("id", "merged", "firstname", "lastname", "gender", "email", "dateofbirth", "currentaddressid", "tenant_id", "addresses", "orders")
