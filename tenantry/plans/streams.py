"""Streaming jobs over the order feeds of a table folder.

Each job streams the stored table file (in stored order) through Structured
Streaming to the end of the input, into a sink and checkpoint under a fresh
folder of the shared checkpoint area, and returns the sink's final content.
Passing the same ``work`` folder again resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tenantry import model, session
from tenantry.sources.tables import read_table, table_path
from tenantry.streaming import feeds


PARTIALS = T.StructType(
    [
        T.StructField("tenant_id", T.IntegerType()),
        T.StructField("day", T.DateType()),
        T.StructField("orders", T.LongType()),
        T.StructField("revenue", T.DecimalType(29, 2)),
        T.StructField("priced", T.LongType()),
    ]
)
MISMATCHES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("orderid", T.LongType()),
        T.StructField("articleid", T.LongType()),
        T.StructField("order_tenant", T.IntegerType()),
        T.StructField("article_tenant", T.IntegerType()),
    ]
)


def stream_path(folder: str, name: str) -> str:
    """The table file as a one-file glob, which the file stream source accepts."""
    p = table_path(folder, name)
    return f"{p[:-1]}[{p[-1]}]"


def _work(spark: SparkSession, job: str, work: str | None) -> str:
    return work or session.work_dir(spark, job)


def order_lines_stream_dedup(
    spark: SparkSession, folder: str, source: str | None = None, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    schema = model.SCHEMAS["order_positions"]
    w = _work(spark, "lines-dedup", work)
    lines = feeds.table_stream(spark, source or stream_path(folder, "order_positions"), schema, files_per_batch)
    feeds.run(feeds.dedup_lines(lines), f"{w}/sink", f"{w}/checkpoint")
    return feeds.read_sink(spark, f"{w}/sink", schema)


def orders_upsert_merge(
    spark: SparkSession, folder: str, source: str | None = None, work: str | None = None, files_per_batch: int | None = None
) -> DataFrame:
    """Merge the order feed batch by batch into a log, then compact it to one row per id."""
    schema = model.SCHEMAS["shop_orders"]
    w = _work(spark, "orders-upsert", work)
    orders = feeds.table_stream(spark, source or stream_path(folder, "shop_orders"), schema, files_per_batch)
    feeds.run(orders, f"{w}/log", f"{w}/checkpoint", shape=feeds.upsert_batch)
    merged = feeds.compact(feeds.read_sink(spark, f"{w}/log", schema))
    merged.write.mode("overwrite").parquet(f"{w}/orders")
    return spark.read.parquet(f"{w}/orders")


def tenant_revenue_stream(
    spark: SparkSession, folder: str, source: str | None = None, work: str | None = None, lateness: str = "60 days", files_per_batch: int | None = None
) -> DataFrame:
    schema = model.SCHEMAS["shop_orders"]
    w = _work(spark, "tenant-revenue", work)
    orders = feeds.table_stream(spark, source or stream_path(folder, "shop_orders"), schema, files_per_batch)
    feeds.run(feeds.revenue_stream(orders, lateness), f"{w}/partials", f"{w}/checkpoint", shape=feeds.revenue_partials)
    return feeds.revenue_by_day(feeds.read_sink(spark, f"{w}/partials", PARTIALS))


def tenant_mismatch_stream(
    spark: SparkSession,
    folder: str,
    lines_source: str | None = None,
    orders_source: str | None = None,
    work: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    w = _work(spark, "tenant-mismatch", work)
    lines = feeds.table_stream(spark, lines_source or stream_path(folder, "order_positions"), model.SCHEMAS["order_positions"], files_per_batch)
    orders = feeds.table_stream(spark, orders_source or stream_path(folder, "shop_orders"), model.SCHEMAS["shop_orders"], files_per_batch)
    articles = read_table(spark, folder, "articles")
    feeds.find_mismatches(lines, orders, articles, w, f"{w}/checkpoint")
    return feeds.read_sink(spark, f"{w}/sink", MISMATCHES)


def stock_level_stream(
    spark: SparkSession, folder: str, source: str | None = None, work: str | None = None, files_per_batch: int | None = None, fold_batches: int = feeds.FOLD_BATCHES
) -> DataFrame:
    """Units on hand and last movement of every article, kept up to date as movements arrive."""
    w = _work(spark, "stock-levels", work)
    movements = feeds.table_stream(spark, source or stream_path(folder, "stock_movements"), model.SCHEMAS["stock_movements"], files_per_batch)
    feeds.update_levels(movements, f"{w}/levels", f"{w}/checkpoint", fold_batches)
    return feeds.stored_levels(spark, f"{w}/levels")
