"""Jobs that restore, export and import database text exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry import model, session
from tenantry.functions import keys
from tenantry.operators import quality, tenancy
from tenantry.sources import dump
from tenantry.sources.tables import load_dataset, load_present, publish, read_published, read_table, table_path, write_tables

ORDER_COLUMNS = ["id", "customerid", "ordertimestamp", "shippingaddressid", "total", "shippingcost", "created", "updated"]


def dump_scan(spark: SparkSession, folder: str) -> DataFrame:
    return dump.dump_scan(read_table(spark, folder, "dump_lines"))


def dump_typed_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Order rows of the exports, typed.

    Lines that do not convert are written to ``rejected.parquet`` under
    ``out_dir`` (by default a fresh folder in the shared checkpoint area) with
    file, line number and reason.
    """
    scanned = dump.scan(read_table(spark, folder, "dump_lines"))
    good, bad = dump.typed_rows(scanned, "order")
    bad.write.parquet(table_path(out_dir or session.work_dir(spark, "typed-load"), "rejected"))
    return good.select("file_name", "line_no", *ORDER_COLUMNS)


def restore_dump_to_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Restore every export in ``dump_lines`` to typed tables and quarantine what does not parse.

    Nothing is written when a restored table repeats an id. Otherwise the typed
    tables, the rejects (``_rejected``) and the keys that name no restored row
    (``_dangling``) are written under ``out_dir`` (by default a fresh folder in
    the shared checkpoint area); the load report is returned.
    """
    tables, rejects, report = dump.restore(read_table(spark, folder, "dump_lines"))
    repeated = quality.check_unique(tables, [(t, "id") for t in tables]).limit(10).collect() if tables else []
    if repeated:
        raise ValueError("nothing restored, ids repeat: " + ", ".join(f"{r.table_name} {r.value}" for r in repeated))
    target = out_dir or f"{session.work_dir(spark, 'restore')}/tables"
    out = {table_path(target, name): df for name, df in tables.items()}
    out[table_path(target, "_rejected")] = rejects
    foreign = [key for key in model.FOREIGN_KEYS if key[0] in tables and key[2] in tables]
    if foreign:
        out[table_path(target, "_dangling")] = quality.check_foreign_keys(tables, foreign)
    write_tables(out, "overwrite")
    return report


def export_dataset(ds: dict[str, DataFrame], out_dir: str) -> None:
    """Write each table as text-copy files in its own folder; tenants only when present."""
    dump.write_exports(ds, out_dir)


def export_tables_to_dump(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Export all shop tables as text-copy folders and return the data lines written.

    The lines are read back from the files, so the result is what was handed over.
    """
    ds = load_present(spark, folder)
    target = out_dir or f"{session.work_dir(spark, 'export')}/dump"
    export_dataset(ds, target)
    return dump.read_written_lines(spark, target)


def tenant_offboarding_export(spark: SparkSession, folder: str, t: int = 2, out_dir: str | None = None) -> DataFrame:
    """Export everything tenant t sees as text-copy folders and count the lines per table.

    The counts are read back from the written files (lines between each file's
    header and terminator), so they describe what was actually handed over.
    """
    ds = tenancy.scope_dataset(load_dataset(spark, folder), t)
    target = out_dir or f"{session.work_dir(spark, 'offboard')}/dump"
    export_dataset(ds, target)
    counts = dump.read_written_lines(spark, target).groupBy("table_name").agg(F.count("*").alias("rows_exported"))
    names = spark.createDataFrame([(n,) for n in model.SHOP_TABLES], "table_name string")
    return names.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("rows_exported", F.lit(0)).cast("bigint").alias("rows_exported")
    )


def _file_line_bucket():
    return F.struct(F.col("file_name"), F.floor(F.col("line_no") / dump.LINE_BUCKET))


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New consecutive shopper ids for exported customer rows, after the largest id in use."""
    scanned = dump.scan(read_table(spark, folder, "dump_lines"))
    rows = scanned.where((F.col("table_name") == "customer") & (F.size("fields") == 9)).select(
        "file_name", "line_no", F.col("fields")[0].alias("old_id")
    )
    last = read_table(spark, folder, "shoppers").agg(F.max("id")).first()[0] or 0
    out = keys.consecutive_ids(rows, ["file_name", "line_no"], start=last + 1, name="new_id", bucket=_file_line_bucket())
    return out.select("file_name", "line_no", "old_id", "new_id")


def insert_parent_child(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Import exported orders and their lines with new ids, lines pointing at their order's new id.

    Parents are numbered after the largest order id, children after the largest
    line id, each in (file, line) order; a child links to the earliest parent of
    its file whose old id equals the child's order field, and children without a
    parent are dropped before numbering. A field that does not convert is NULL.

    The typed rows to append are written to ``out_dir`` as ``shop_orders`` and
    ``order_positions`` and published together: until both are complete,
    ``read_published`` refuses the folder.
    """
    target = out_dir or f"{session.work_dir(spark, 'import')}/appended"
    scanned = dump.scan(read_table(spark, folder, "dump_lines"))

    def numbered(rows: DataFrame, table: str) -> DataFrame:
        last = read_table(spark, folder, table).agg(F.max("id")).first()[0] or 0
        return keys.consecutive_ids(rows.drop("id", "fields", "_count_ok", "_bad"), ["file_name", "line_no"], last + 1, "id", _file_line_bucket())

    parents = dump.converted(scanned, "order").where(F.size("fields") == 8).withColumn("old_id", F.col("fields")[0])
    new_orders = numbered(parents, "shop_orders")
    new_orders.write.parquet(table_path(target, "shop_orders"))
    first = spark.read.parquet(table_path(target, "shop_orders")).groupBy("file_name", "old_id").agg(F.min_by("id", "line_no").alias("orderid"))
    children = dump.converted(scanned, "order_positions").where(F.size("fields") == 7).withColumn("old_id", F.col("fields")[1])
    linked = children.drop("orderid").join(first, ["file_name", "old_id"]).drop("old_id")
    new_lines = numbered(linked, "order_positions")
    new_lines.write.parquet(table_path(target, "order_positions"))
    publish(spark, target, {"shop_orders": new_orders, "order_positions": new_lines})
    lines = read_published(spark, target)["order_positions"]
    return lines.select("file_name", "line_no", F.col("id").alias("new_line_id"), F.col("orderid").alias("new_order_id"))
