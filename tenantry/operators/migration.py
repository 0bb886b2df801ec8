"""Migration of single-tenant data to the tenant-keyed layout.

Each step only fills ``tenant_id`` where it is NULL, except the customer
reassignment, which overwrites. The order matters: articles inherit from the
products as assigned in the step before, and orders from the customers as they
stand after reassignment. :func:`migrate_dataset` runs all steps and gates the
write on no tenant being left NULL; a second run on migrated data changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantry.functions import draws, joins, keys
from tenantry.operators import reports
from tenantry.sources.tables import Dataset, publish, table_path, write_tables


def _tenant_positions(tenants: DataFrame) -> tuple[DataFrame, int]:
    pos, n = joins.positions(tenants.select(F.col("id").alias("_tid")), "_tid")
    return joins.small(pos, n), n


def assign_random_tenant(brands: DataFrame, tenants: DataFrame, seed: int, per_row: bool = True) -> DataFrame:
    """Give every brand without a tenant a tenant drawn uniformly from ``tenants``.

    With ``per_row`` each brand draws independently (the draw is keyed by brand
    id, so the result does not depend on partitioning); otherwise one draw
    serves every unassigned brand.
    """
    pos, n = _tenant_positions(tenants)
    if n == 0:
        return brands
    u = draws.uniform(seed, "brand-tenant", "id") if per_row else draws.uniform(seed, "brand-tenant")
    picked = brands.withColumn("_pick", F.when(F.col("tenant_id").isNull(), draws.index_below(u, n)))
    out = picked.join(pos, picked["_pick"] == pos["_pos"], "left")
    return out.withColumn("tenant_id", F.coalesce(F.col("tenant_id"), F.col("_tid").cast("int"))).drop(
        "_pick", "_pos", "_tid"
    ).select(*brands.columns)


def _rank_unassigned(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into (unassigned rows ranked by id from 1 as ``_rank``, assigned rows)."""
    unassigned = df.where(F.col("tenant_id").isNull())
    assigned = df.where(F.col("tenant_id").isNotNull())
    ranked = keys.consecutive_ids(unassigned, ["id"], start=1, name="_rank")
    return ranked, assigned


def assign_modulo(products: DataFrame, n: int = 3) -> DataFrame:
    """Products without a tenant, ranked by id, get tenant ``(rank - 1) % n + 1``."""
    ranked, assigned = _rank_unassigned(products)
    filled = ranked.withColumn("tenant_id", (F.pmod(F.col("_rank") - 1, F.lit(n)) + 1).cast("int")).drop("_rank")
    return assigned.unionByName(filled.select(*products.columns))


def assign_round_robin(shoppers: DataFrame, tenants: DataFrame) -> DataFrame:
    """Deal shoppers without a tenant over the tenants sorted by id, one each in turn."""
    pos, n = _tenant_positions(tenants)
    if n == 0:
        return shoppers
    ranked, assigned = _rank_unassigned(shoppers)
    dealt = ranked.withColumn("_slot", F.pmod(F.col("_rank") - 1, F.lit(n)))
    filled = dealt.join(pos, dealt["_slot"] == pos["_pos"], "left").withColumn("tenant_id", F.col("_tid").cast("int"))
    return assigned.unionByName(filled.select(*shoppers.columns))


def inherit_tenant(child: DataFrame, fk: str, parent: DataFrame) -> DataFrame:
    """Children without a tenant take the tenant of the parent their ``fk`` names.

    The parent is reduced to one row per id first, so repeated parent rows never
    repeat a child. Orphans and children of unassigned parents stay NULL.
    """
    p = parent.select(F.col("id").alias("_pid"), F.col("tenant_id").alias("_ptenant")).dropDuplicates(["_pid"])
    out = joins.skew_safe_join(child, p, fk, "_pid", "left")
    return out.withColumn("tenant_id", F.coalesce(F.col("tenant_id"), F.col("_ptenant"))).select(*child.columns)


def inherit_article_tenant(articles: DataFrame, products: DataFrame) -> DataFrame:
    return inherit_tenant(articles, "productid", products)


def inherit_order_tenant(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    return inherit_tenant(orders, "customerid", shoppers)


def order_tenant_conflicts(orders: DataFrame, lines: DataFrame, articles: DataFrame) -> DataFrame:
    """For each unassigned order with joined lines: distinct article tenants and the lowest.

    Lines are first reduced to the unassigned orders (a semi join), so the join
    to articles only carries lines that matter. ``articleid`` is skewed (one
    article is on a tenth of all lines); adaptive execution splits that partition.
    """
    o = (
        orders.where(F.col("tenant_id").isNull())
        .select(F.col("id").alias("order_id"), "customerid")
        .dropDuplicates(["order_id"])
    )
    a = articles.select(F.col("id").alias("_aid"), F.col("tenant_id").alias("_atenant"))
    l = lines.select("orderid", "articleid")
    joined = joins.skew_safe_join(o.join(l, o["order_id"] == l["orderid"]), a, "articleid", "_aid")
    return joined.groupBy("order_id", "customerid").agg(
        F.countDistinct("_atenant").alias("tenant_count"),
        F.min("_atenant").cast("int").alias("primary_tenant_id"),
    )


def reassign_customers(shoppers: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Shoppers with a conflicting order (tenant_count > 1) move to the lowest primary tenant.

    Adds ``changed``: whether tenant_id differs null-safely from before.
    """
    moves = (
        conflicts.where(F.col("tenant_count") > 1)
        .groupBy(F.col("customerid").alias("_cid"))
        .agg(F.min("primary_tenant_id").alias("_new"))
    )
    out = shoppers.join(moves, shoppers["id"] == moves["_cid"], "left")
    new = F.when(F.col("_cid").isNotNull(), F.col("_new")).otherwise(F.col("tenant_id")).cast("int")
    return out.withColumn("_old", F.col("tenant_id")).withColumn("tenant_id", new).withColumn(
        "changed", ~F.col("tenant_id").eqNullSafe(F.col("_old"))
    ).select(*shoppers.columns, "changed")


@dataclass
class Migration:
    """The migrated tables with their reports, their remaining NULL tenants, and whether they were published."""

    tables: Dataset
    null_tenants: dict[str, int]
    counts: DataFrame
    audit: DataFrame
    published: bool
    location: str | None


class MigrationGateError(RuntimeError):
    pass


def migrate_tables(ds: Dataset, seed: int = 0) -> Dataset:
    """All assignment steps in order, as lazy plans over ``ds`` (unscoped)."""
    tenants = ds["tenants"]
    brands = assign_random_tenant(ds["brands"], tenants, seed, per_row=True)
    products = assign_modulo(ds["products"], 3)
    articles = inherit_article_tenant(ds["articles"], products)
    shoppers = assign_round_robin(ds["shoppers"], tenants)
    conflicts = order_tenant_conflicts(ds["shop_orders"], ds["order_positions"], articles)
    shoppers = reassign_customers(shoppers, conflicts).drop("changed")
    orders = inherit_order_tenant(ds["shop_orders"], shoppers)
    return {"brands": brands, "products": products, "articles": articles, "shoppers": shoppers, "shop_orders": orders}


def count_null_tenants(tables: Dataset) -> dict[str, int]:
    """NULL tenant_id count per table, computed in one job."""
    parts = [
        df.agg(F.count_if(F.col("tenant_id").isNull()).alias("n")).select(F.lit(name).alias("t"), "n")
        for name, df in tables.items()
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r.t: r.n for r in union.collect()}


def migrate_dataset(ds: Dataset, out_dir: str, seed: int = 0, fail: bool = False) -> Migration:
    """Run the migration into ``out_dir`` and publish the result only if no tenant is NULL.

    Each migrated table is written once, as soon as it is computed, and later
    steps read that copy: articles read the written products, the conflict step
    the written articles, orders the written shoppers. With all tenants filled,
    the tables are published together with ``rows_per_tenant`` and
    ``consistency_audit``; otherwise :func:`read_published` refuses the folder.
    The input is never modified.
    """
    spark = ds["tenants"].sparkSession

    def stage(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(table_path(out_dir, name))
        return spark.read.schema(df.schema).parquet(table_path(out_dir, name))

    tenants = ds["tenants"]
    staged: Dataset = {}
    # Brands and products depend on nothing else migrated: staged side by side.
    first = {"brands": assign_random_tenant(ds["brands"], tenants, seed, per_row=True), "products": assign_modulo(ds["products"], 3)}
    write_tables({table_path(out_dir, name): df for name, df in first.items()})
    for name, df in first.items():
        staged[name] = spark.read.schema(df.schema).parquet(table_path(out_dir, name))
    staged["articles"] = stage("articles", inherit_article_tenant(ds["articles"], staged["products"]))
    dealt = assign_round_robin(ds["shoppers"], tenants)
    conflicts = order_tenant_conflicts(ds["shop_orders"], ds["order_positions"], staged["articles"])
    staged["shoppers"] = stage("shoppers", reassign_customers(dealt, conflicts).drop("changed"))
    staged["shop_orders"] = stage("shop_orders", inherit_order_tenant(ds["shop_orders"], staged["shoppers"]))
    nulls = count_null_tenants(staged)
    ok = all(v == 0 for v in nulls.values())
    if not ok and fail:
        raise MigrationGateError(f"tenant_id left NULL: {nulls}")
    counts = reports.rows_per_tenant(staged, ["products", "articles", "shoppers", "shop_orders"]).withColumnRenamed("count", "rows")
    audit = reports.consistency_audit(ds["order_positions"], staged["shop_orders"], staged["articles"])
    found = {"rows_per_tenant": counts, "consistency_audit": audit}
    write_tables({table_path(out_dir, name): df for name, df in found.items()})
    if ok:
        publish(spark, out_dir, staged | found)
    counts, audit = (spark.read.schema(df.schema).parquet(table_path(out_dir, name)) for name, df in found.items())
    return Migration(staged, nulls, counts, audit, ok, out_dir if ok else None)
