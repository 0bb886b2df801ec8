"""Tenant-partitioned storage of the tenant-keyed tables.

Each table is written with ``partitionBy('tenant_id')``, so a read filtered on
one tenant is pruned to that tenant's folder (NULL tenants get Spark's default
partition). Writes go to a fresh folder, which is only made visible by its
``_SUCCESS`` marker; a restarted write replaces the whole folder, so no partial
or doubled output survives.

With very many tenants the folder count grows with them; then bucketing the
tables by tenant_id (``bucketBy``) inside a sorted layout is the better choice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry.sources.tables import Dataset, run_concurrently, table_path


# Rows per written file; a tenant gets as many files (and write tasks) as its size needs.
ROWS_PER_FILE = 1_000_000


def write_by_tenant(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``df`` laid out by tenant_id; rows of one tenant share a folder.

    Rows are counted per tenant first (a small table, one row per tenant);
    each tenant is then split over ceil(rows / rows_per_file) slices by a hash
    of the row, and the data is repartitioned by (tenant, slice). A tenant that
    owns a third of all rows is written by many tasks, a small tenant by one.
    """
    sizes = df.groupBy("tenant_id").agg(F.count("*").alias("_rows"))
    slices = sizes.select(
        "tenant_id", F.greatest(F.lit(1), F.ceil(F.col("_rows") / F.lit(rows_per_file))).cast("long").alias("_slices")
    )
    n_tenants = slices.count()
    if n_tenants <= 1_000_000:
        slices = F.broadcast(slices)
    keyed = df.join(slices, df["tenant_id"].eqNullSafe(slices["tenant_id"]), "left").drop(slices["tenant_id"])
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.col("_slices"))
    keyed = keyed.repartition("tenant_id", salt).drop("_slices")
    keyed.write.mode("overwrite").partitionBy("tenant_id").parquet(path)


def write_layout(ds: Dataset, folder: str, rows_per_file: int = ROWS_PER_FILE) -> dict[str, str]:
    paths = {name: table_path(folder, name) for name in ds}
    run_concurrently([lambda df=df, path=paths[name]: write_by_tenant(df, path, rows_per_file) for name, df in ds.items()])
    return paths


def read_layout(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """A table written by :func:`write_layout`, with its columns in the original order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(folder, name))
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df


def read_tenant(spark: SparkSession, folder: str, name: str, tenant_id: int | None, schema=None) -> DataFrame:
    """One tenant's rows of a laid-out table; only that tenant's folder is scanned."""
    df = read_layout(spark, folder, name, schema)
    cond = F.col("tenant_id").isNull() if tenant_id is None else F.col("tenant_id") == F.lit(tenant_id)
    return df.where(cond)
