"""Session helpers: recommended settings and the shared work folder for written snapshots."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution re-plans joins at runtime,
# coalesces small shuffle partitions and splits skewed join partitions, which the
# shop data needs (one article sits on about a tenth of all order lines).
# Streaming state (every line id seen, open join state) lives in RocksDB on
# local disk rather than on the executor heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.showConsoleProgress": "false",
}


def builder(master: str = "local[*]", shuffle_partitions: int = 8, checkpoint_dir: str | None = None):
    """A session builder with the recommended settings, for local runs and tests."""
    b = SparkSession.builder.master(master).config("spark.ui.enabled", "false")
    b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    return b


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session has none, the warehouse folder is used instead and set as
    the checkpoint folder, so ``DataFrame.checkpoint()`` works as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc = spark.sparkContext
        current = sc.getCheckpointDir()
        if current:
            return current
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tenantry_checkpoints"
        sc.setCheckpointDir(root)
        return root
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tenantry/{job}/{uuid.uuid4().hex}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Later steps start from the files: a lost executor costs no recomputation of
    what went before, and loops keep short plans and true size estimates.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
