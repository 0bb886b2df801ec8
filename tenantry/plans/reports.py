"""Report and scoping jobs over a folder of shop tables.

Each job takes a ``SparkSession`` and the folder holding the tables, reads only
the tables it needs, and returns the result as a lazy ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry.operators import reports, tenancy
from tenantry.sources.tables import load_dataset, read_table


def _ds(spark: SparkSession, folder: str, *names: str):
    return load_dataset(spark, folder, list(names) if names else None)


def revenue_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder, "tenants", "shoppers", "shop_orders")
    return reports.revenue_by_tenant(ds["tenants"], ds["shoppers"], ds["shop_orders"])


def revenue_by_tenant_fanout(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder, "tenants", "shoppers", "shop_orders")
    return reports.revenue_by_tenant_fanout(ds["tenants"], ds["shoppers"], ds["shop_orders"])


def tenant_directory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tenant_directory(read_table(spark, folder, "tenants"))


def customer_listing(spark: SparkSession, folder: str, t: int = 1, k: int = 10) -> DataFrame:
    return reports.customer_listing(read_table(spark, folder, "shoppers"), t, k)


def recent_orders(spark: SparkSession, folder: str, t: int = 1, k: int = 10) -> DataFrame:
    ds = _ds(spark, folder, "shop_orders", "shoppers")
    return reports.recent_orders(ds["shop_orders"], ds["shoppers"], t, k)


def product_listing(spark: SparkSession, folder: str, t: int = 1, k: int = 10) -> DataFrame:
    ds = _ds(spark, folder, "products", "brands")
    return reports.product_listing(ds["products"], ds["brands"], t, k)


def visible_row_counts(spark: SparkSession, folder: str, t: int | None = 1) -> DataFrame:
    return reports.visible_row_counts(_ds(spark, folder), t)


def rows_per_tenant(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rows_per_tenant(_ds(spark, folder, "brands", "products", "articles", "shoppers", "shop_orders"))


def entity_sample(spark: SparkSession, folder: str, t: int = 1, k: int = 3) -> DataFrame:
    ds = _ds(spark, folder, "products", "shoppers")
    return reports.entity_sample(ds["products"], ds["shoppers"], t, k)


def consistency_audit(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder, "order_positions", "shop_orders", "articles")
    return reports.consistency_audit(ds["order_positions"], ds["shop_orders"], ds["articles"])


def sampled_consistency_check(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    ds = _ds(spark, folder, "order_positions", "shop_orders", "articles")
    return reports.sampled_consistency_check(ds["order_positions"], ds["shop_orders"], ds["articles"], fraction, seed)


def consistency_scoped(spark: SparkSession, folder: str, t: int = 1) -> DataFrame:
    return reports.consistency_scoped(_ds(spark, folder, "order_positions", "shop_orders", "articles", "products"), t)


def cross_tenant_line_details(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder, "order_positions", "shop_orders", "articles")
    return reports.cross_tenant_line_details(ds["order_positions"], ds["shop_orders"], ds["articles"])


def isolation_audit(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder, "tenants", "products")
    return reports.isolation_audit(ds["tenants"], ds["products"])


def isolation_test_suite(spark: SparkSession, folder: str) -> DataFrame:
    return reports.isolation_test_suite(_ds(spark, folder))


def daily_sales_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_sales_by_tenant(read_table(spark, folder, "shop_orders"))


def customer_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_lifetime_value(read_table(spark, folder, "shop_orders"))


def top_articles_by_tenant(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    ds = _ds(spark, folder, "order_positions", "shop_orders")
    return reports.top_articles_by_tenant(ds["order_positions"], ds["shop_orders"], k)


def brand_sales_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder, "order_positions", "shop_orders", "articles", "products", "brands")
    return reports.brand_sales_by_tenant(ds["order_positions"], ds["shop_orders"], ds["articles"], ds["products"], ds["brands"])


def category_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder, "order_positions", "shop_orders", "articles", "products")
    return reports.category_sales_monthly(ds["order_positions"], ds["shop_orders"], ds["articles"], ds["products"])


def out_of_stock_articles(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder, "articles", "products", "stock")
    return reports.out_of_stock_articles(ds["articles"], ds["products"], ds["stock"])


# Scoping -------------------------------------------------------------------------


def scope_direct(spark: SparkSession, folder: str, t: int = 1) -> DataFrame:
    return tenancy.scope_direct(read_table(spark, folder, "shop_orders"), t)


def scope_articles(spark: SparkSession, folder: str, t: int = 1) -> DataFrame:
    ds = _ds(spark, folder, "articles", "products")
    return tenancy.scope_articles(ds, t).select("id", "productid", "tenant_id")


def scope_stock(spark: SparkSession, folder: str, t: int = 1) -> DataFrame:
    ds = _ds(spark, folder, "stock", "articles", "products")
    return tenancy.scope_stock(ds, t).select("id", "articleid", "count")


def scope_address(spark: SparkSession, folder: str, t: int = 1) -> DataFrame:
    ds = _ds(spark, folder, "addresses", "shoppers")
    return tenancy.scope_address(ds, t).select("id", "customerid", "city", "zip")


def scope_order_positions(spark: SparkSession, folder: str, t: int = 1) -> DataFrame:
    ds = _ds(spark, folder, "order_positions", "shop_orders")
    return tenancy.scope_order_positions(ds, t).select("id", "orderid", "articleid", "price")


def scope_dataset(spark: SparkSession, folder: str, t: int = 1) -> DataFrame:
    """Scope every table to tenant t, expose the scoped tables as views, and summarise them."""
    ds = _ds(spark, folder)
    tenancy.register_views(tenancy.scope_dataset(ds, t))
    return reports.scope_summary(ds, t)


def scope_no_context(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scope_no_context(_ds(spark, folder))


def tenant_demo_session(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The demonstration session as one result: for every tenant its customer, order and
    product listings; then revenue by tenant and the first tenant's visible counts.

    The listings of all tenants come from windows limited to k rows per tenant,
    so the session is one plan however many tenants there are. The parts have
    different columns, so they are stacked as
    (section, tenant_id, position, id, label, amount) rows.
    """
    ds = _ds(spark, folder)
    none = F.lit(None).cast("decimal(38,2)")
    customers = reports.customer_listings(ds["shoppers"], k).select(
        F.lit("customers").alias("section"), "tenant_id", "position", "id",
        F.concat_ws(" ", "firstname", "lastname").alias("label"), none.alias("amount"),
    )
    orders = reports.recent_orders_all(ds["shop_orders"], ds["shoppers"], k).select(
        F.lit("orders").alias("section"), "tenant_id", "position", "id",
        F.concat_ws(" ", "firstname", "lastname").alias("label"), F.col("total").cast("decimal(38,2)").alias("amount"),
    )
    products = reports.product_listings(ds["products"], ds["brands"], k).select(
        F.lit("products").alias("section"), "tenant_id", "position", "id",
        F.concat_ws(" / ", "name", "label_name").alias("label"), none.alias("amount"),
    )
    known = ds["tenants"].select(F.col("id").alias("tenant_id"))
    listings = customers.unionByName(orders).unionByName(products).join(known, "tenant_id", "left_semi")
    r = reports.revenue_by_tenant(ds["tenants"], ds["shoppers"], ds["shop_orders"]).select(
        F.lit("revenue").alias("section"), "tenant_id", F.lit(None).cast("int").alias("position"),
        F.col("total_orders").alias("id"), F.col("tenant_name").alias("label"), F.col("total_revenue").cast("decimal(38,2)").alias("amount"),
    )
    first = ds["tenants"].agg(F.min("id")).first()[0]
    v = reports.visible_row_counts(ds, first).select(
        F.lit("visible_counts").alias("section"), F.lit(first).cast("int").alias("tenant_id"), F.lit(None).cast("int").alias("position"),
        F.col("count").alias("id"), F.col("table_name").alias("label"), none.alias("amount"),
    )
    return listings.unionByName(r).unionByName(v)


def stock_value_by_tenant(spark: SparkSession, folder: str) -> DataFrame:
    ds = _ds(spark, folder, "stock", "articles", "products")
    return reports.stock_value_by_tenant(ds["stock"], ds["articles"], ds["products"])


def tenant_churn_monthly(spark: SparkSession, folder: str, quiet_days: int = 90) -> DataFrame:
    return reports.tenant_churn_monthly(read_table(spark, folder, "shop_orders"), quiet_days)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return reports.revenue_rollup(read_table(spark, folder, "shop_orders"))
