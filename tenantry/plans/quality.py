"""Integrity and profiling jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry import model
from tenantry.operators import quality
from tenantry.sources.tables import load_dataset, read_table


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_unique(load_dataset(spark, folder))


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_foreign_keys(load_dataset(spark, folder))


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_not_null(load_dataset(spark, folder, ["tenants", "brands", "products", "articles", "shoppers", "shop_orders"]))


def check_enum_domain(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_enum_domain(load_dataset(spark, folder, ["products", "sizes", "shoppers"]))


def check_restrict_delete(spark: SparkSession, folder: str) -> DataFrame:
    """Inactive products (picked for deletion) that still have articles."""
    products = read_table(spark, folder, "products")
    articles = read_table(spark, folder, "articles")
    return quality.check_restrict_delete(
        products, {"articles": (articles, "productid")}, F.col("currentlyactive") == F.lit(False)
    )


def check_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_order_totals(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_positions"))


def check_article_prices(spark: SparkSession, folder: str) -> DataFrame:
    return quality.check_article_prices(read_table(spark, folder, "articles"))


def size_range_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return quality.size_range_lookup(read_table(spark, folder, "sizes"))


def profile_tables(spark: SparkSession, folder: str) -> DataFrame:
    return quality.profile_tables(load_dataset(spark, folder, model.SHOP_TABLES + ["dump_lines"]))


def implied_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return quality.implied_foreign_keys(load_dataset(spark, folder))


def duplicate_emails(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_emails(read_table(spark, folder, "shoppers"))


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    return quality.integrity_audit(load_dataset(spark, folder))


def schema_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    """Table profiles and implied relationships in one report.

    Rows of kind 'column' profile one column (rows, NULLs, type); rows of kind
    'relationship' give a candidate key with its distinct values and matches,
    flagged ``implied`` when every value has a parent and the key is undeclared.
    """
    ds = load_dataset(spark, folder)
    prof = quality.profile_tables(ds).select(
        F.lit("column").alias("kind"), "table_name", "column_name", F.col("data_type").alias("detail"),
        F.col("rows").alias("n1"), F.col("nulls").alias("n2"), F.lit(None).cast("boolean").alias("implied"),
    )
    declared = {(c, col, p) for c, col, p in model.FOREIGN_KEYS}
    declared_df = spark.createDataFrame(
        [(c, col, p) for c, col, p in sorted(declared)], "child_table string, column_name string, parent_table string"
    ).withColumn("_declared", F.lit(True))
    rel = quality.implied_foreign_keys(ds).join(declared_df, ["child_table", "column_name", "parent_table"], "left")
    rel = rel.select(
        F.lit("relationship").alias("kind"), F.col("child_table").alias("table_name"), "column_name",
        F.col("parent_table").alias("detail"), F.col("values").alias("n1"), F.col("matched").alias("n2"),
        ((F.col("values") > 0) & (F.col("values") == F.col("matched")) & F.col("_declared").isNull()).alias("implied"),
    )
    return prof.unionByName(rel)
