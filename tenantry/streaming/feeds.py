"""Streaming jobs over the order feeds, built on Structured Streaming.

Every query writes through ``foreachBatch`` into one folder per micro-batch
(``<sink>/batch=<id>``), overwritten on replay. Together with the query's
checkpoint this gives exactly-once output: after a crash the last batch is
recomputed from the same offsets and the same state, and rewritten in place.

* :func:`dedup_lines` passes each order line on once. The state keeps every id
  seen, so it is exact for any arrival order; use the RocksDB state store.
* :func:`upsert_batch` keeps the latest version of each order. Each batch is
  reduced to one row per id and logged; readers and :func:`compact` reduce the
  log again, so merging a batch twice or in other batch boundaries changes nothing.
* :func:`revenue_by_day` counts orders and revenue per tenant and day with a
  60-day watermark on order time; batches write partial sums that readers add up.
* :func:`find_mismatches` joins the line and order streams without a time
  window and reports lines whose article belongs to another tenant than their order.
* :func:`update_levels` keeps units on hand per article, batch by batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tenantry.functions.columns import orders_and_lines, utc_day
from tenantry.functions.joins import skew_safe_join
from tenantry.operators.changes import latest_version


def table_stream(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A Parquet file, folder or glob read as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _batch_writer(sink: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")

    return write


def run(stream: DataFrame, sink: str, checkpoint: str, shape=None, output_mode: str = "append", once: bool = True) -> StreamingQuery:
    """Start ``stream`` into per-batch folders under ``sink``; by default run to the end of the input."""
    w = stream.writeStream.foreachBatch(_batch_writer(sink, shape)).option("checkpointLocation", checkpoint).outputMode(output_mode)
    w = w.trigger(availableNow=True) if once else w
    q = w.start()
    if once:
        q.awaitTermination()
    return q


def read_sink(spark: SparkSession, sink: str, schema) -> DataFrame:
    """Everything the batches of a sink wrote, without the batch column."""
    try:
        df = spark.read.parquet(sink)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())


# Order lines, once each ---------------------------------------------------------------


def dedup_lines(lines: DataFrame) -> DataFrame:
    """Each line id once, however late a copy comes."""
    return lines.dropDuplicates(["id"])


# Order upserts ----------------------------------------------------------------------


def upsert_batch(batch: DataFrame) -> DataFrame:
    """The per-batch reduction for the order log: latest version per id within the batch."""
    return latest_version(batch)


def compact(log: DataFrame) -> DataFrame:
    """The merged order table: latest version per id over the whole log."""
    return latest_version(log)


# Revenue per tenant and day ------------------------------------------------------------


def revenue_stream(orders: DataFrame, lateness: str = "60 days") -> DataFrame:
    """Orders with a tenant and a time, each id once within the lateness bound."""
    o = orders.where(F.col("tenant_id").isNotNull() & F.col("ordertimestamp").isNotNull())
    return o.withWatermark("ordertimestamp", lateness).dropDuplicates(["id", "ordertimestamp"])


def revenue_partials(batch: DataFrame) -> DataFrame:
    """Partial counts and sums per (tenant, day) of one micro-batch."""
    return batch.groupBy("tenant_id", utc_day("ordertimestamp").alias("day")).agg(
        F.count("*").alias("orders"), F.sum("total").alias("revenue"), F.count("total").alias("priced")
    )


def revenue_by_day(partials: DataFrame) -> DataFrame:
    """Final orders and revenue per tenant and day from all partials (NULL revenue when no total)."""
    agg = partials.groupBy("tenant_id", "day").agg(
        F.sum("orders").cast("bigint").alias("orders"), F.sum("revenue").alias("_r"), F.sum("priced").alias("_p")
    )
    return agg.select("tenant_id", "day", "orders", F.when(F.col("_p") > 0, F.col("_r")).cast("decimal(29,2)").alias("revenue"))


# Tenant mismatches -------------------------------------------------------------------


SEEN_LINES = "id long, orderid long, articleid long, batch int"
SEEN_ORDERS = "id long, order_tenant int, batch int"


def lines_and_orders(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Both feeds in one stream: order lines, and orders as rows without an ``articleid``."""
    l = lines.where("orderid IS NOT NULL AND articleid IS NOT NULL").select("id", "orderid", "articleid", F.lit(None).cast("int").alias("order_tenant"))
    o = orders.where("tenant_id IS NOT NULL").select("id", F.lit(None).cast("long").alias("orderid"), F.lit(None).cast("long").alias("articleid"), F.col("tenant_id").alias("order_tenant"))
    return l.unionByName(o)


def tenant_mismatches(matched: DataFrame, articles: DataFrame, lines: DataFrame) -> DataFrame:
    """Those of the ``matched`` lines whose article belongs to another tenant than their order.

    An article with very many of the stored ``lines`` is split over tasks.
    """
    a = articles.where("tenant_id IS NOT NULL").select(F.col("id").alias("_aid"), F.col("tenant_id").alias("article_tenant"))
    flagged = skew_safe_join(matched, a, "articleid", "_aid", sample_from=lines).where(F.col("order_tenant") != F.col("article_tenant"))
    return flagged.select("id", "orderid", "articleid", "order_tenant", "article_tenant")


def find_mismatches(lines: DataFrame, orders: DataFrame, articles: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Append the mismatched lines of each micro-batch to ``sink`` below ``folder``, to the end of the input.

    Lines and orders seen for the first time are kept beside it. A batch joins its
    new lines to all orders so far, and its new orders to the earlier lines, so each
    line meets its order once, whichever comes first and however late. A batch that
    is repeated after a stop reads only earlier ones and replaces its own folders.
    """

    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession

        def seen(table: str, schema: str) -> tuple[DataFrame, DataFrame]:
            rows = read_sink(spark, f"{folder}/{table}", T.StructType.fromDDL(schema))
            return rows.where(F.col("batch") < number).drop("batch"), rows.where(F.col("batch") == number).drop("batch")

        came_orders, came_lines = orders_and_lines(batch.where("articleid IS NULL"), batch.where("articleid IS NOT NULL"), ["order_tenant"], ["articleid"])
        for table, schema, came, key in (("lines", SEEN_LINES, came_lines, ["orderid", "id"]), ("orders", SEEN_ORDERS, came_orders, ["id"])):
            new = came.join(seen(table, schema)[0], key, "left_anti") if number else came
            new.write.mode("overwrite").parquet(f"{folder}/{table}/batch={number}")
        (old_lines, new_lines), (old_orders, new_orders) = seen("lines", SEEN_LINES), seen("orders", SEEN_ORDERS)

        def met(some_lines: DataFrame, some_orders: DataFrame) -> DataFrame:
            return some_lines.join(some_orders.withColumnRenamed("id", "orderid"), "orderid")

        matched = met(new_lines, new_orders)
        if number:
            matched = matched.unionByName(met(new_lines, old_orders)).unionByName(met(old_lines, new_orders))
        tenant_mismatches(matched, articles, new_lines.unionByName(old_lines)).write.mode("overwrite").parquet(f"{folder}/sink/batch={number}")

    started = lines_and_orders(lines, orders).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    started.awaitTermination()
    return started


# Stock levels ------------------------------------------------------------------------

#: Every so many batches, all changes so far are added up to whole levels again.
FOLD_BATCHES = 16
LEVELS = "articleid long, on_hand long, last_moved timestamp, whole boolean, batch int"


def movements_once(movements: DataFrame) -> DataFrame:
    """Each stock movement of an article once, however late a copy comes."""
    return movements.where("articleid IS NOT NULL").dropDuplicates(["id"])


def add_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("articleid").agg(F.coalesce(F.sum("on_hand"), F.lit(0)).alias("on_hand"), F.max("last_moved").alias("last_moved"))


def stored_levels(spark: SparkSession, folder: str, before: int | None = None) -> DataFrame:
    """(articleid, on_hand, last_moved) after all batches, or after those before ``before``.

    The last whole levels and the changes of later batches are added up, so older
    batches are not read.
    """
    rows = read_sink(spark, folder, T.StructType.fromDDL(LEVELS))
    rows = rows if before is None else rows.where(F.col("batch") < before)
    last = rows.where("whole").agg(F.max("batch")).first()[0]
    return add_up(rows if last is None else rows.where(F.col("batch") >= last))


def update_levels(movements: DataFrame, folder: str, checkpoint: str, fold_batches: int = FOLD_BATCHES) -> StreamingQuery:
    """Add the movements of each micro-batch to the levels stored in ``folder``, to the end of the input.

    A batch writes the change of each article it touches; every ``fold_batches``-th
    one writes the whole levels instead. It reads only what earlier batches wrote
    and replaces its own folder, so a batch that is repeated after a stop counts once.
    """

    def write(batch: DataFrame, number: int) -> None:
        changed = add_up(batch.select("articleid", F.col("quantity").cast("long").alias("on_hand"), F.col("moved").alias("last_moved")))
        whole = number % fold_batches == fold_batches - 1
        if whole:
            changed = add_up(changed.unionByName(stored_levels(batch.sparkSession, folder, number)))
        changed.withColumn("whole", F.lit(whole)).write.mode("overwrite").parquet(f"{folder}/batch={number}")

    started = movements_once(movements).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    started.awaitTermination()
    return started
