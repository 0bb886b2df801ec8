"""Jobs that change tables by writing new snapshots, and the graph jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry import session
from tenantry.operators import changes, graph, masking, tenancy
from tenantry.sources.tables import load_dataset, publish, read_published, read_table, table_path, write_tables


def _snapshot_dir(spark: SparkSession, job: str, out_dir: str | None) -> str:
    return out_dir or f"{session.work_dir(spark, job)}/snapshot"


def append_with_defaults(spark: SparkSession, folder: str, now: dt.datetime | None = None, out_dir: str | None = None) -> DataFrame:
    """Append a zero-count stock row for every article without stock; returns the appended rows.

    The new stock snapshot (old rows plus appended ones) is written to
    ``out_dir``; running the job on that snapshot appends nothing.
    """
    now = now or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    articles, stock = read_table(spark, folder, "articles"), read_table(spark, folder, "stock")
    target = _snapshot_dir(spark, "append-stock", out_dir)
    new = changes.missing_stock_rows(articles, stock, now)
    new.write.mode("overwrite").parquet(table_path(target, "appended"))
    appended = spark.read.parquet(table_path(target, "appended"))
    stock.unionByName(appended).write.mode("overwrite").parquet(table_path(target, "stock"))
    return appended


def update_from(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fill missing shipping addresses from the shopper's current address into a new snapshot."""
    orders, shoppers = read_table(spark, folder, "shop_orders"), read_table(spark, folder, "shoppers")
    target = _snapshot_dir(spark, "update-from", out_dir)
    changes.fill_shipping_address(orders, shoppers).write.mode("overwrite").parquet(table_path(target, "shop_orders"))
    return spark.read.parquet(table_path(target, "shop_orders")).select("id", "customerid", "shippingaddressid")


def order_total_repair(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Recompute totals from lines, write the repaired orders, and report the changed ones."""
    orders, lines = read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_positions")
    target = _snapshot_dir(spark, "total-repair", out_dir)
    repairs = changes.repaired_totals(orders, lines)
    repairs.write.mode("overwrite").parquet(table_path(target, "repairs"))
    repairs = spark.read.parquet(table_path(target, "repairs"))
    changes.apply_total_repair(orders, repairs).write.mode("overwrite").parquet(table_path(target, "shop_orders"))
    return repairs


def scope_write_check(spark: SparkSession, folder: str, t: int = 1, out_dir: str | None = None, partial: bool = False) -> DataFrame:
    """Every address taken as a new row written by tenant t, flagged accepted or not.

    With ``out_dir`` the batch is also written there: a single rejected row fails
    all of it, unless ``partial`` is set; then accepted rows go to ``addresses``
    and the others to ``rejected``.
    """
    ds = load_dataset(spark, folder, ["addresses", "shoppers"])
    visible = tenancy.scope_direct(ds["shoppers"], t)
    if out_dir:
        accepted, rejected = changes.check_writes(visible, ds["addresses"], "customerid", fail=not partial)
        write_tables({table_path(out_dir, "addresses"): accepted, table_path(out_dir, "rejected"): rejected})
    return changes.write_check_flags(ds["addresses"].select("id", "customerid"), visible, "customerid").select("id", "accepted")


def scope_update_delete(spark: SparkSession, folder: str, t: int = 1, category: str = "Luggage", out_dir: str | None = None) -> DataFrame:
    """Tenant t deactivates its articles of one category; a new articles snapshot is written."""
    ds = load_dataset(spark, folder, ["articles", "products"])
    target = _snapshot_dir(spark, "deactivate", out_dir)
    updated = changes.deactivate_scoped(ds, t, category)
    updated.write.mode("overwrite").parquet(table_path(target, "articles_flagged"))
    back = spark.read.parquet(table_path(target, "articles_flagged"))
    back.drop("touched").write.mode("overwrite").parquet(table_path(target, "articles"))
    return back.select("id", "currentlyactive", "touched")


def tenant_purge(spark: SparkSession, folder: str, t: int = 3, out_dir: str | None = None) -> DataFrame:
    """Delete what tenant t sees from the protected tables into new snapshots, and report.

    Each table is marked once. Its new snapshot holds the kept rows only; the
    deleted ones are written apart, below ``purged``, for audit. The report reads
    the written folders.
    """
    ds = load_dataset(spark, folder)
    target = _snapshot_dir(spark, "purge", out_dir)
    flagged = changes.flag_purge(ds, t)
    marked = session.work_dir(spark, "purge-marked")
    write_tables({table_path(marked, name): df for name, df in flagged.items()})
    rows = {n: spark.read.schema(df.schema).parquet(table_path(marked, n)) for n, df in flagged.items()}
    kept = {table_path(target, n): df.where(~F.col("deleted")).drop("deleted") for n, df in rows.items()}
    gone = {table_path(f"{target}/purged", n): df.where(F.col("deleted")).drop("deleted") for n, df in rows.items()}
    write_tables(kept | gone, "overwrite")
    written = load_dataset(spark, target, list(flagged))
    deleted = {n: df.select("id") for n, df in load_dataset(spark, f"{target}/purged", list(flagged)).items()}
    return changes.purge_report(deleted, written)


def tenant_order_retention(
    spark: SparkSession, folder: str, t: int | None = 1, cutoff: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), out_dir: str | None = None
) -> DataFrame:
    """As tenant t, delete its orders placed before ``cutoff`` with their lines, and list what went.

    New snapshots of both tables and ``deleted``, the list returned, are written
    below ``out_dir`` and published together: readers who use
    :func:`read_published` see both new tables or neither.
    """
    target = _snapshot_dir(spark, "order-retention", out_dir)
    orders, lines = read_table(spark, folder, "shop_orders"), read_table(spark, folder, "order_positions")
    kept_orders, kept_lines, gone_orders, gone_lines = changes.delete_old_orders(orders, lines, t, cutoff)
    deleted = gone_orders.select(F.lit("shop_orders").alias("table_name"), "id").unionByName(gone_lines.select(F.lit("order_positions").alias("table_name"), "id"))
    out = {"shop_orders": kept_orders, "order_positions": kept_lines, "deleted": deleted}
    write_tables({table_path(target, name): rows for name, rows in out.items()})
    publish(spark, target, out)
    return read_published(spark, target)["deleted"]


def masked_test_copy(spark: SparkSession, folder: str, secret: str = "test copy", out_dir: str | None = None) -> DataFrame:
    """Shoppers and addresses for developers: invented names, emails and streets, and all keys as they were.

    Pass a ``secret`` of your own for real customers: who knows it can test which
    stored value became which invented one. Both tables are published together.
    """
    target = _snapshot_dir(spark, "masked-copy", out_dir)
    shoppers, addresses = read_table(spark, folder, "shoppers"), read_table(spark, folder, "addresses")
    out = {"shoppers": masking.masked_shoppers(shoppers, secret), "addresses": masking.masked_addresses(addresses, secret)}
    write_tables({table_path(target, name): rows for name, rows in out.items()})
    publish(spark, target, out)
    return read_published(spark, target)["shoppers"].select("id", "firstname", "lastname", "gender", "email", "dateofbirth", "currentaddressid", "tenant_id")


def delete_closure(spark: SparkSession, folder: str, roots: tuple[int, ...] = (102,)) -> DataFrame:
    ds = load_dataset(spark, folder, ["shoppers", "addresses", "shop_orders", "order_positions"])
    return graph.delete_closure(ds["shoppers"], ds["addresses"], ds["shop_orders"], ds["order_positions"], list(roots))


def shopper_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    ds = load_dataset(spark, folder, ["shoppers", "addresses"])
    return graph.identity_clusters(ds["shoppers"], ds["addresses"])
