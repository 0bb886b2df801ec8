"""Migration jobs over a folder of shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry import model, session
from tenantry.operators import migration
from tenantry.sources import layout
from tenantry.sources.tables import load_dataset, read_table


def assign_random_tenant(spark: SparkSession, folder: str, seed: int = 42, per_row: bool = True) -> DataFrame:
    out = migration.assign_random_tenant(read_table(spark, folder, "brands"), read_table(spark, folder, "tenants"), seed, per_row)
    return out.select("id", "tenant_id")


def assign_modulo(spark: SparkSession, folder: str) -> DataFrame:
    return migration.assign_modulo(read_table(spark, folder, "products"), 3).select("id", "tenant_id")


def inherit_article_tenant(spark: SparkSession, folder: str) -> DataFrame:
    out = migration.inherit_article_tenant(read_table(spark, folder, "articles"), read_table(spark, folder, "products"))
    return out.select("id", "tenant_id")


def assign_round_robin(spark: SparkSession, folder: str) -> DataFrame:
    out = migration.assign_round_robin(read_table(spark, folder, "shoppers"), read_table(spark, folder, "tenants"))
    return out.select("id", "tenant_id")


def order_tenant_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return migration.order_tenant_conflicts(
        read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_positions"), read_table(spark, folder, "articles")
    )


def reassign_customers(spark: SparkSession, folder: str) -> DataFrame:
    conflicts = order_tenant_conflicts(spark, folder)
    return migration.reassign_customers(read_table(spark, folder, "shoppers"), conflicts).select("id", "tenant_id", "changed")


def inherit_order_tenant(spark: SparkSession, folder: str) -> DataFrame:
    out = migration.inherit_order_tenant(read_table(spark, folder, "shop_orders"), read_table(spark, folder, "shoppers"))
    return out.select("id", "tenant_id")


def migrate_to_multi_tenant(spark: SparkSession, folder: str, seed: int = 42, out_dir: str | None = None) -> DataFrame:
    """Migrate, publish when no tenant is left NULL, and report rows per tenant.

    The consistency audit of the migrated data is written beside the tables, as
    ``consistency_audit``; :func:`run_migration` returns it with the gate's counts.
    """
    return run_migration(spark, folder, seed, out_dir).counts


def run_migration(spark: SparkSession, folder: str, seed: int = 42, out_dir: str | None = None) -> migration.Migration:
    ds = load_dataset(spark, folder, ["tenants", "brands", "products", "articles", "shoppers", "shop_orders", "order_positions"])
    return migration.migrate_dataset(ds, out_dir or f"{session.work_dir(spark, 'migrate')}/migrated", seed)


def tenant_layout(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the five tenant-keyed tables laid out by tenant and count what was stored."""
    ds = load_dataset(spark, folder, model.TENANT_KEYED)
    target = out_dir or f"{session.work_dir(spark, 'layout')}/tables"
    layout.write_layout(ds, target)
    frames = []
    for name in model.TENANT_KEYED:
        back = layout.read_layout(spark, target, name, model.SCHEMAS[name])
        frames.append(back.groupBy("tenant_id").agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "tenant_id", "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
