"""Jobs that take an exported single-tenant shop over into the multi-tenant tables."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry import model, session
from tenantry.functions import joins, keys
from tenantry.operators import migration, quality, reports
from tenantry.sources import dump, layout
from tenantry.sources.tables import Dataset, publish, read_published, read_table, table_path, write_tables

#: Tables that make up an exported shop.
SHOP_DATA = ["shoppers", "addresses", "shop_orders", "order_positions"]
_PLACE = "file_name string, line_no long, "


def restored_shop(spark: SparkSession, folder: str) -> tuple[Dataset, DataFrame]:
    """The exported shop's typed tables and its rejects, a missing id being a reject too.

    A table without a block in the exports is empty. Repeated ids are an error.
    """
    tables, rejects, _ = dump.restore(read_table(spark, folder, "dump_lines"))
    found = {}
    for name in SHOP_DATA:
        rows = tables.get(name)
        if rows is None:
            fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in model.SCHEMAS[name])
            rows = spark.createDataFrame([], _PLACE + fields)
        found[name] = rows.where("id IS NOT NULL")
        rejects = rejects.unionByName(left_out(rows.where("id IS NULL"), name, "no id"))
    repeated = quality.check_unique(found, [(t, "id") for t in found]).limit(10).collect()
    if repeated:
        raise ValueError("nothing taken over, ids repeat: " + ", ".join(f"{r.table_name} {r.value}" for r in repeated))
    return found, rejects


def left_out(rows: DataFrame, name: str, reason: str) -> DataFrame:
    return rows.select("file_name", "line_no", F.lit(name).alias("table_name"), F.lit(reason).alias("reason"))


def split(rows: DataFrame, column: str, parents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``column`` names one of ``parents`` by id, and the others."""
    ids = parents.select(F.col("id").alias("_known"))
    marked = joins.skew_safe_join(rows, ids, column, "_known", "left")
    return marked.where("_known IS NOT NULL").drop("_known"), marked.where("_known IS NULL").drop("_known")


def restore_to_multi_tenant(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Restore an exported shop, give its customers and orders tenants, and store it by tenant.

    Steps: restore and check the export, set orders without a restored customer
    aside with their lines, deal customers over the tenants and move those whose
    orders conflict, let orders follow, and verify. Everything is written below
    ``out_dir`` and published at the end, so a failed step leaves nothing that
    :func:`read_published` accepts: the four tables laid out by tenant (addresses
    by their customer's, lines by their order's), ``rejected``, ``dangling``,
    ``orders_aside``, ``lines_aside``, ``rows_per_tenant`` and ``consistency_audit``.
    """
    shop, rejects = restored_shop(spark, folder)
    foreign = [key for key in model.FOREIGN_KEYS if key[0] in shop and key[2] in shop]
    work = session.work_dir(spark, "restore-tenants")

    def staged(name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(table_path(work, name))
        return spark.read.schema(rows.schema).parquet(table_path(work, name))

    orders, aside = split(shop["shop_orders"], "customerid", shop["shoppers"])
    aside = staged("orders_aside", aside)
    known = shop["order_positions"].join(aside.select(F.col("id").alias("orderid")), "orderid", "left_anti")
    lines_aside = shop["order_positions"].join(aside.select(F.col("id").alias("orderid")), "orderid", "left_semi")

    tenants = read_table(spark, folder, "tenants")
    products = migration.assign_modulo(read_table(spark, folder, "products"), 3)
    articles = staged("articles", migration.inherit_article_tenant(read_table(spark, folder, "articles"), products))
    dealt = migration.assign_round_robin(shop["shoppers"], tenants)
    conflicts = migration.order_tenant_conflicts(orders, known, articles)
    shoppers = staged("shoppers", migration.reassign_customers(dealt, conflicts).drop("changed"))
    orders = staged("shop_orders", migration.inherit_order_tenant(orders, shoppers))
    missing = migration.count_null_tenants({"shoppers": shoppers, "shop_orders": orders})
    if any(missing.values()):
        raise migration.MigrationGateError(f"nothing written, tenant_id left NULL: {missing}")

    owner = F.lit(None).cast("int")
    addresses = migration.inherit_tenant(shop["addresses"].withColumn("tenant_id", owner), "customerid", shoppers)
    lines = migration.inherit_tenant(known.withColumn("tenant_id", owner), "orderid", orders)
    tables = {"shoppers": shoppers, "addresses": addresses, "shop_orders": orders, "order_positions": lines}
    tables = {name: rows.drop("file_name", "line_no") for name, rows in tables.items()}
    target = out_dir or f"{work}/published"
    layout.write_layout(tables, target)
    beside = {
        "rejected": rejects,
        "dangling": quality.check_foreign_keys(shop, foreign),
        "orders_aside": aside,
        "lines_aside": lines_aside,
        "rows_per_tenant": reports.rows_per_tenant({"shoppers": shoppers, "shop_orders": orders}, ["shoppers", "shop_orders"]),
        "consistency_audit": reports.consistency_audit(known, orders, articles),
    }
    write_tables({table_path(target, name): rows for name, rows in beside.items()})
    publish(spark, target, tables | beside)
    back = read_published(spark, target)
    customers = back["shoppers"].select(F.lit("customer").alias("table_name"), "id", "tenant_id")
    return customers.unionByName(back["shop_orders"].select(F.lit("orders").alias("table_name"), "id", "tenant_id"))


def onboard_shop_as_tenant(spark: SparkSession, folder: str, name: str | None = None, now: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Take an exported shop over as one new tenant, with new ids that all its keys follow.

    The rows to append are written below ``out_dir``, typed like the tables they
    belong to, together with the new row of ``tenants`` and ``left_out`` (rejected
    rows and rows without a customer or order, with a reason). They are published
    at once; until then :func:`read_published` refuses the folder. Returns old id,
    new id and new parent id of every row taken over.
    """
    shop, rejects = restored_shop(spark, folder)
    now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    tenant = (read_table(spark, folder, "tenants").agg(F.max("id")).first()[0] or 0) + 1
    addresses, homeless = split(shop["addresses"], "customerid", shop["shoppers"])
    orders, strangers = split(shop["shop_orders"], "customerid", shop["shoppers"])
    lines, loose = split(shop["order_positions"], "orderid", orders)
    work = session.work_dir(spark, "onboard")

    def numbered(table: str, rows: DataFrame) -> DataFrame:
        """``rows`` with the id that each gets, written once for all keys that follow it."""
        last = read_table(spark, folder, table).agg(F.max("id")).first()[0] or 0
        rows = keys.consecutive_ids(rows, ["id"], last + 1, "new_id")
        rows.write.parquet(table_path(work, table))
        return spark.read.schema(rows.schema).parquet(table_path(work, table))

    taken = {"shoppers": shop["shoppers"], "addresses": addresses, "shop_orders": orders, "order_positions": lines}
    taken = {table: numbered(table, rows) for table, rows in taken.items()}

    def followed(rows: DataFrame, column: str, parent: str) -> DataFrame:
        """``column`` as the new id of the row it names; NULL when that was not taken over."""
        ids = taken[parent].select(F.col("id").alias("_old"), F.col("new_id").alias("_new"))
        return joins.skew_safe_join(rows, ids, column, "_old", "left").withColumn(column, F.col("_new")).drop("_old", "_new")

    moved = {
        "shoppers": followed(taken["shoppers"], "currentaddressid", "addresses").withColumn("tenant_id", F.lit(tenant)),
        "addresses": followed(taken["addresses"], "customerid", "shoppers"),
        "shop_orders": followed(followed(taken["shop_orders"], "customerid", "shoppers"), "shippingaddressid", "addresses").withColumn("tenant_id", F.lit(tenant)),
        "order_positions": followed(taken["order_positions"], "orderid", "shop_orders"),
    }
    parents = {"shoppers": "currentaddressid", "addresses": "customerid", "shop_orders": "customerid", "order_positions": "orderid"}
    slug = f"tenant-{tenant}"
    row = [(tenant, slug, name or f"Tenant {tenant}", slug, None, now, None, True)]
    apart = [left_out(homeless, "addresses", "no customer"), left_out(strangers, "shop_orders", "no customer"), left_out(loose, "order_positions", "no order")]
    out = {"tenants": spark.createDataFrame(row, model.SCHEMAS["tenants"]), "left_out": reduce(DataFrame.unionByName, apart, rejects)}
    out |= {table: rows.withColumn("old_id", F.col("id")).withColumn("id", F.col("new_id")).select("old_id", *model.SCHEMAS[table].names) for table, rows in moved.items()}
    target = out_dir or f"{work}/published"
    write_tables({table_path(target, table): rows for table, rows in out.items()})
    publish(spark, target, out)
    back = read_published(spark, target)
    pairs = [back[t].select(F.lit(t).alias("table_name"), "old_id", F.col("id").alias("new_id"), F.col(p).alias("parent_id")) for t, p in parents.items()]
    return reduce(DataFrame.unionByName, pairs)
