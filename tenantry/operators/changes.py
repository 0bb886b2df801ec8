"""Table changes written as new snapshots: appends, keyed updates, merges, deletes.

Parquet files are never updated in place. Every change reads the current
snapshot and writes a new one to another folder, so a failed job leaves the
input intact and a retried job simply writes its output again.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantry import model
from tenantry.functions import keys
from tenantry.functions.joins import skew_safe_join
from tenantry.operators import tenancy
from tenantry.sources.tables import Dataset


class WriteRejected(ValueError):
    """Raised when a checked batch holds rows the writing tenant could not see."""


def _now(now: dt.datetime | None) -> Column:
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def append_with_defaults(table: DataFrame, rows: DataFrame, defaults: dict[str, Column], key_order: list[str], last_id: int | None = None) -> DataFrame:
    """New rows for ``table``: omitted columns get their default or NULL, ids follow the last one.

    ``rows`` carries the supplied columns; ``defaults`` fills omitted ones (an
    explicit NULL in ``rows`` stays NULL); ids are consecutive after the
    table's largest id, in ``key_order``.
    """
    if last_id is None:
        last_id = table.agg(F.max("id")).first()[0] or 0
    filled = rows
    for f in table.schema.fields:
        if f.name == "id" or f.name in rows.columns:
            continue
        filled = filled.withColumn(f.name, defaults.get(f.name, F.lit(None)).cast(f.dataType))
    numbered = keys.consecutive_ids(filled, key_order, start=last_id + 1, name="id")
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in table.schema.fields])


def missing_stock_rows(articles: DataFrame, stock: DataFrame, now: dt.datetime | None = None) -> DataFrame:
    """A zero-count stock row for every article without one; created is ``now``."""
    have = stock.where(F.col("articleid").isNotNull()).select(F.col("articleid").alias("_aid"))
    lacking = articles.select(F.col("id").alias("articleid")).join(have, F.col("articleid") == have["_aid"], "left_anti")
    return append_with_defaults(
        stock, lacking, {"count": F.lit(0), "created": _now(now), "updated": F.lit(None)}, ["articleid"]
    )


def update_from(target: DataFrame, source: DataFrame, on: tuple[str, str], set_cols: dict[str, str], where: Column | None = None) -> DataFrame:
    """Set target columns from a keyed source for matching target rows; other rows unchanged.

    ``on`` is (target column, source key); the source is made unique on its key
    first so the join never duplicates a target row. ``set_cols`` maps target
    column to source column; ``where`` restricts which target rows change.
    """
    t_col, s_key = on
    src = source.select(F.col(s_key).alias("_skey"), *[F.col(s).alias(f"_src_{t}") for t, s in set_cols.items()]).dropDuplicates(["_skey"])
    j = skew_safe_join(target, src, t_col, "_skey", "left")
    cond = F.col("_skey").isNotNull()
    if where is not None:
        cond = cond & where
    out = j
    for t in set_cols:
        out = out.withColumn(t, F.when(cond, F.col(f"_src_{t}")).otherwise(F.col(t)))
    return out.select(*target.columns)


def fill_shipping_address(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Orders with a NULL shipping address get their shopper's current address."""
    return update_from(
        orders, shoppers, ("customerid", "id"), {"shippingaddressid": "currentaddressid"}, F.col("shippingaddressid").isNull()
    )


def latest_version(rows: DataFrame, key: str = "id") -> DataFrame:
    """One row per key: the latest ``updated`` wins (NULL is oldest), then the latest ``created``."""
    order = F.struct(
        F.col("updated").isNotNull().alias("_u0"), F.col("updated").alias("_u"),
        F.col("created").isNotNull().alias("_c0"), F.col("created").alias("_c"),
    )
    cols = rows.columns
    best = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def repaired_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """(id, total_before, total_after) for orders whose total differs from their lines' sum."""
    from tenantry.operators.quality import check_order_totals

    return check_order_totals(orders, lines).withColumnsRenamed({"total": "total_before", "line_total": "total_after"})


def apply_total_repair(orders: DataFrame, repairs: DataFrame) -> DataFrame:
    """Every stored order row, with the total replaced where a repair exists."""
    r = repairs.select(F.col("id").alias("_rid"), F.col("total_after").cast(model.MONEY).alias("_new"))
    j = orders.join(r, orders["id"] == r["_rid"], "left")
    return j.withColumn("total", F.when(F.col("_rid").isNotNull(), F.col("_new")).otherwise(F.col("total"))).select(*orders.columns)


def check_writes(visible_parent: DataFrame, rows: DataFrame, fk: str, fail: bool = True) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected new child rows for a tenant's write; by default any reject fails."""
    accepted, rejected = tenancy.write_check(visible_parent, rows, fk)
    if fail and rejected.limit(1).count() > 0:
        raise WriteRejected("the batch holds rows the writing tenant cannot see")
    return accepted, rejected


def write_check_flags(rows: DataFrame, visible_parent: DataFrame, fk: str) -> DataFrame:
    """Each new row with ``accepted``: whether the tenant could see it after the write."""
    p = visible_parent.select(F.col("id").alias("_pid")).distinct()
    j = rows.join(p, rows[fk] == p["_pid"], "left")
    return j.withColumn("accepted", F.col("_pid").isNotNull()).drop("_pid")


def deactivate_scoped(ds: Dataset, t: int | None, category: str) -> DataFrame:
    """Articles after tenant t deactivates the articles of one category it can see.

    Only articles visible to t (through their product) and of that product
    category are touched; every other row keeps its values.
    """
    prods = tenancy.scope_direct(ds["products"], t).where(F.col("category") == F.lit(category)).select(F.col("id").alias("_pid"))
    a = ds["articles"].join(prods, ds["articles"]["productid"] == prods["_pid"], "left")
    touched = F.col("_pid").isNotNull()
    return a.withColumn("touched", touched).withColumn(
        "currentlyactive", F.when(touched, F.lit(False)).otherwise(F.col("currentlyactive"))
    ).drop("_pid")


def delete_scoped(ds: Dataset, table: str, where: Column, t: int | None) -> tuple[DataFrame, DataFrame]:
    """(rows kept, rows deleted) when tenant t deletes the rows of ``table`` matching ``where``.

    Only rows visible to t are deleted; matching rows of other tenants, and
    rows no tenant sees, are kept unchanged.
    """
    visible = tenancy.scope_dataset(ds, t)[table].where(where).select(F.col("id").alias("_vid")).distinct()
    rows = ds[table]
    flagged = skew_safe_join(rows, visible, "id", "_vid", "left")
    gone = F.col("_vid").isNotNull()
    return flagged.where(~gone).select(*rows.columns), flagged.where(gone).select(*rows.columns)


def delete_old_orders(orders: DataFrame, lines: DataFrame, t: int | None, cutoff: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """(orders kept, lines kept, ids of deleted orders, ids of deleted lines) when tenant t clears old orders.

    Orders of t placed before ``cutoff`` go, with all lines that name them. An
    order without a tenant or a time is kept, and so is a line without an order.
    """
    old = F.coalesce((F.col("tenant_id") == F.lit(t).cast("int")) & (F.col("ordertimestamp") < F.lit(cutoff)), F.lit(False))
    gone = orders.where(old).select("id").distinct()
    named = gone.withColumnRenamed("id", "orderid")
    return orders.where(~old), lines.join(named, "orderid", "left_anti").select(*lines.columns), gone, lines.join(named, "orderid", "left_semi").select("id").distinct()


# Purge ----------------------------------------------------------------------------

# Foreign keys whose dangling references a purge reports: (child, column, parent).
PURGE_REFERENCES = [
    ("products", "labelid", "brands"),
    ("articles", "productid", "products"),
    ("stock", "articleid", "articles"),
    ("order_positions", "articleid", "articles"),
    ("shoppers", "currentaddressid", "addresses"),
    ("shop_orders", "customerid", "shoppers"),
    ("shop_orders", "shippingaddressid", "addresses"),
]


def flag_purge(ds: Dataset, t: int | None) -> Dataset:
    """Every protected table with ``deleted``: whether tenant t sees (and so purges) the row."""
    owned = tenancy.owner_columns(ds)
    tv = tenancy.tenant_value(t)
    hit = F.coalesce(F.col("_owner") == tv, F.lit(False))
    return {name: owned[name].withColumn("deleted", hit).drop("_owner") for name in model.PROTECTED_TABLES}


def purge(ds: Dataset, t: int | None) -> tuple[Dataset, Dataset]:
    """Split every protected table into (rows tenant t sees, the rest)."""
    flagged = flag_purge(ds, t)
    deleted = {n: df.where(F.col("deleted")).drop("deleted") for n, df in flagged.items()}
    kept = {n: df.where(~F.col("deleted")).drop("deleted") for n, df in flagged.items()}
    return deleted, kept


def purge_report(deleted: Dataset, kept: Dataset) -> DataFrame:
    """Per protected table: rows deleted, rows left, and left rows pointing at a deleted row.

    Deleted and kept rows are tagged and counted together in one aggregation.
    """
    frames = []
    for name in model.PROTECTED_TABLES:
        flagged = kept[name]
        dangling = F.lit(False)
        for i, (child, col, parent) in enumerate(PURGE_REFERENCES):
            if child != name:
                continue
            gone = deleted[parent].select(F.col("id").alias(f"_gone{i}")).distinct()
            flagged = flagged.join(gone, flagged[col] == gone[f"_gone{i}"], "left")
            dangling = dangling | F.col(f"_gone{i}").isNotNull()
        tagged = deleted[name].select(F.lit(True).alias("_del"), F.lit(False).alias("_dang")).unionByName(
            flagged.select(F.lit(False).alias("_del"), dangling.alias("_dang"))
        )
        frames.append(
            tagged.agg(
                F.count_if(F.col("_del")).alias("rows_deleted"),
                F.count_if(~F.col("_del")).alias("rows_left"),
                F.count_if(F.col("_dang")).alias("dangling_left"),
            ).select(F.lit(name).alias("table_name"), "rows_deleted", "rows_left", "dangling_left")
        )
    return reduce(lambda a, b: a.unionByName(b), frames)
