"""Tenant isolation as DataFrame plans.

Eight tables are protected. ``brands``, ``products``, ``shoppers`` and
``shop_orders`` belong to the tenant in their own ``tenant_id``; ``articles``
belong to their product's tenant (their own ``tenant_id`` is ignored), ``stock``
to its article's, ``addresses`` to their shopper's and ``order_positions`` to
their order's. A NULL tenant, a NULL foreign key or a missing parent hides a row.

Two forms are offered:

* :func:`scope_dataset` restricts every table to one tenant with filters and
  ``left_semi`` joins; Catalyst pushes the tenant filter into the scan (and
  prunes partitions when the tables are laid out by tenant).
* :func:`owner_columns` labels every row with its owning tenant in one pass of
  joins, so reports over *all* tenants aggregate once instead of scanning the
  data once per tenant.

Scoping is a data filter for analytics, not access control.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantry import model
from tenantry.sources.tables import Dataset


class TenantContextError(ValueError):
    """Raised in strict mode when the tenant setting is missing or malformed."""


def tenant_value(t: int | None) -> Column:
    """The tenant as an int literal; ``None`` gives a NULL that matches no row."""
    return F.lit(t).cast("int")


def parse_setting(setting: str | int | None, strict: bool = False) -> int | None:
    """The tenant id named by a text setting, or ``None`` when it names none.

    Only plain digits count; NULL, empty or malformed text means no tenant.
    With ``strict=True`` a missing or malformed setting raises instead.
    """
    if isinstance(setting, int):
        return setting
    if setting is not None and re.fullmatch(r"[0-9]+", setting.strip() if strict else setting):
        return int(setting)
    if strict:
        raise TenantContextError(f"no usable tenant setting: {setting!r}")
    return None


def scope_direct(df: DataFrame, t: int | None) -> DataFrame:
    """Rows of a table with its own ``tenant_id`` that belong to ``t``."""
    return df.where(F.col("tenant_id") == tenant_value(t))


def scope_via(child: DataFrame, fk: str, visible_parent: DataFrame) -> DataFrame:
    """Rows of ``child`` whose ``fk`` names a visible parent id; never duplicates a row."""
    parent_ids = visible_parent.select(F.col("id").alias("_parent_id"))
    return child.join(parent_ids, child[fk] == parent_ids["_parent_id"], "left_semi")


def scope_articles(ds: Dataset, t: int | None) -> DataFrame:
    return scope_via(ds["articles"], "productid", scope_direct(ds["products"], t))


def scope_stock(ds: Dataset, t: int | None) -> DataFrame:
    return scope_via(ds["stock"], "articleid", scope_articles(ds, t))


def scope_address(ds: Dataset, t: int | None) -> DataFrame:
    return scope_via(ds["addresses"], "customerid", scope_direct(ds["shoppers"], t))


def scope_order_positions(ds: Dataset, t: int | None) -> DataFrame:
    return scope_via(ds["order_positions"], "orderid", scope_direct(ds["shop_orders"], t))


def scope_dataset(ds: Dataset, t: int | None) -> Dataset:
    """The dataset as tenant ``t`` sees it. Shared tables pass through whole.

    ``t=None`` (no tenant) leaves every protected table empty; Catalyst folds
    the NULL comparison to an empty relation, so nothing is scanned.
    """
    out: Dataset = {}
    for name, df in ds.items():
        if name not in model.OWNERSHIP:
            out[name] = df
    for name in ("brands", "products", "shoppers", "shop_orders"):
        if name in ds:
            out[name] = scope_direct(ds[name], t)
    for name in ("articles", "stock", "addresses", "order_positions"):
        if name not in ds:
            continue
        fk, parent = model.OWNERSHIP[name]
        out[name] = scope_via(ds[name], fk, out[parent])
    return out


def register_views(ds: Dataset, prefix: str = "") -> None:
    """Expose each table of ``ds`` as a temporary view under its usual name."""
    for name, df in ds.items():
        df.createOrReplaceTempView(prefix + name)


def owner_columns(ds: Dataset) -> Dataset:
    """Each protected table with ``_owner``: the tenant the row is visible to, or NULL.

    Parents are reduced to (id, owner) with one row per id before each join, so
    a repeated parent row never repeats a child row.
    """
    out: Dataset = {}
    for name in ("brands", "products", "shoppers", "shop_orders"):
        if name in ds:
            out[name] = ds[name].withColumn("_owner", F.col("tenant_id"))

    def parent_owner(parent: str) -> DataFrame:
        p = out[parent].select(F.col("id").alias("_pid"), F.col("_owner").alias("_powner"))
        return p.dropDuplicates(["_pid"]) if parent in model.REPEATING_TABLES else p

    for name in ("articles", "stock", "addresses", "order_positions"):
        if name not in ds:
            continue
        fk, parent = model.OWNERSHIP[name]
        po = parent_owner(parent)
        out[name] = (
            ds[name].join(po, ds[name][fk] == po["_pid"], "left")
            .withColumn("_owner", F.col("_powner"))
            .drop("_pid", "_powner")
        )
    return out


def write_check(visible_parent: DataFrame, rows: DataFrame, fk: str) -> tuple[DataFrame, DataFrame]:
    """Split new child rows into those the tenant could see afterwards and the rest."""
    parent_ids = visible_parent.select(F.col("id").alias("_parent_id"))
    cond = rows[fk] == parent_ids["_parent_id"]
    return rows.join(parent_ids, cond, "left_semi"), rows.join(parent_ids, cond, "left_anti")
