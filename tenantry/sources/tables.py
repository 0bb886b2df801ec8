"""Reading and writing the shop tables as Parquet.

A dataset is a plain ``dict`` from table name to ``DataFrame``. Tables are read
with their declared schemas, so nothing is inferred and Catalyst can prune
columns and push filters into the Parquet scan.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark import InheritableThread
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tenantry import model

Dataset = dict[str, DataFrame]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of ``folder``; shop tables are read with their declared schema."""
    reader = spark.read
    if name in model.SCHEMAS:
        reader = reader.schema(model.SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def load_dataset(spark: SparkSession, folder: str, tables: Iterable[str] | None = None) -> Dataset:
    """The shop tables of ``folder`` (all of them unless ``tables`` is given)."""
    return {t: read_table(spark, folder, t) for t in (tables or model.SHOP_TABLES)}


def load_present(spark: SparkSession, folder: str, optional: Iterable[str] = ("tenants",)) -> Dataset:
    """The shop tables of ``folder``, without those of ``optional`` that it does not hold."""
    found = {}
    for name in model.SHOP_TABLES:
        try:
            found[name] = read_table(spark, folder, name)
        except AnalysisException as missing:
            if name not in optional or missing.getCondition() != "PATH_NOT_FOUND":
                raise
    return found


# Independent writes submitted at the same time. Spark's scheduler runs the
# tasks of concurrent jobs side by side, so a small table does not leave the
# other executors idle while it is written.
CONCURRENT_WRITES = 8


def run_concurrently(actions: Iterable[Callable[[], None]], limit: int = CONCURRENT_WRITES) -> None:
    """Run independent Spark actions (such as table writes) as concurrent jobs.

    Actions start in waves of at most ``limit``. After a wave with a failure
    no further action starts, and the first failure is raised once every
    action of that wave has ended.
    """
    pending = list(actions)
    errors: list[BaseException] = []

    def guarded(action: Callable[[], None]) -> None:
        try:
            action()
        except BaseException as e:
            errors.append(e)

    while pending:
        wave, pending = pending[:limit], pending[limit:]
        if len(wave) == 1:
            guarded(wave[0])
        else:
            threads = [InheritableThread(target=guarded, args=(a,)) for a in wave]
            for t in threads:
                t.start()
            for t in threads:
                t.join()
        if errors:
            raise errors[0]


def write_tables(tables: dict[str, DataFrame], mode: str = "errorifexists", partition_by: Iterable[str] = ()) -> None:
    """Write each DataFrame to its path (the dict's keys) as Parquet, concurrently."""
    cols = list(partition_by)

    def writer(path: str, df: DataFrame) -> Callable[[], None]:
        def write() -> None:
            w = df.write.mode(mode)
            (w.partitionBy(*cols) if cols else w).parquet(path)

        return write

    run_concurrently([writer(path, df) for path, df in tables.items()])


PUBLISHED = "published"


def publish(spark: SparkSession, folder: str, tables: Dataset) -> None:
    """Mark tables written to ``folder`` as complete, all at once; call it after the last write."""
    rows = [(name, df.schema.json()) for name, df in tables.items()]
    spark.createDataFrame(rows, "table_name string, fields string").coalesce(1).write.parquet(table_path(folder, PUBLISHED))


def read_published(spark: SparkSession, folder: str) -> Dataset:
    """The tables that :func:`publish` marked; fails when the writing job did not finish."""
    rows = spark.read.parquet(table_path(folder, PUBLISHED)).collect()
    return {r.table_name: spark.read.schema(StructType.fromJson(json.loads(r.fields))).parquet(table_path(folder, r.table_name)) for r in rows}
