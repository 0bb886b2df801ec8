"""Integrity checks and table profiles.

Parquet tables enforce no keys, so each constraint is a job that returns its
violations; :func:`integrity_audit` counts them all and can gate a write. Every
check is a filter, an anti join or a grouped count, computed in one pass per
table where the check allows it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantry import model
from tenantry.functions.columns import dealt, orders_and_lines
from tenantry.functions.joins import BROADCAST_ROW_LIMIT, bounded_counts, skew_safe_join
from tenantry.sources.tables import Dataset


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _as_text(c: str) -> F.Column:
    return F.col(c).cast("string")


def check_unique(ds: Dataset, columns: list[tuple[str, str]] | None = None) -> DataFrame:
    """Values stored in more than one row, per (table, column); NULLs never collide."""
    cols = columns or ([(t, "id") for t in model.SHOP_TABLES if t in ds] + model.UNIQUE_COLUMNS)
    return _union(
        [
            ds[t].where(F.col(c).isNotNull())
            .groupBy(F.col(c))
            .agg(F.count("*").alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), _as_text(c).alias("value"), "n")
            for t, c in cols
        ]
    )


def _parent_ids(ds: Dataset, parent: str) -> DataFrame:
    ids = ds[parent].select(F.col("id").cast("long").alias("_pid"))
    return ids.distinct() if parent in model.REPEATING_TABLES or parent in model.SHARED_TABLES else ids


def parent_bounds(ds: Dataset, keys: list[tuple[str, str, str]]) -> dict[str, int]:
    """Capped row counts of every parent table named in ``keys``, in one job.

    A parent's stored rows bound its distinct ids, so the counts decide which
    parents are small enough to broadcast in :func:`dangling_rows`.
    """
    return bounded_counts({p: ds[p] for p in sorted({p for _, _, p in keys})}, BROADCAST_ROW_LIMIT)


def dangling_rows(ds: Dataset, child: str, column: str, parent: str, parent_rows: int | None = None) -> DataFrame:
    """Child rows (id, value) whose non-NULL ``column`` names no parent id.

    ``parent_rows`` is an optional known bound on the parent's rows (see
    :func:`parent_bounds`); without it the parent is counted here.
    """
    c = ds[child].where(F.col(column).isNotNull()).select("id", F.col(column).cast("long").alias("value"))
    p = _parent_ids(ds, parent)
    return skew_safe_join(c, p, "value", "_pid", "left_anti", right_rows=parent_rows)


def check_foreign_keys(ds: Dataset, keys: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """One row per constraint and distinct child id whose key names no parent row."""
    keys = keys or model.FOREIGN_KEYS
    bounds = parent_bounds(ds, keys)
    return _union(
        [
            dangling_rows(ds, child, col, parent, bounds[parent])
            .select(F.lit(f"{child}.{col}").alias("constraint_name"), F.col("id").alias("child_id"), "value")
            .dropDuplicates(["child_id"])
            for child, col, parent in keys
        ]
    )


def count_dangling(ds: Dataset, keys: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """(table_name, column_name, violations): distinct child rows per key that name no parent row.

    Rows are counted per key and value first, and the values of all keys then meet
    all parents in one join. So a value with very many rows is no hot key, and no
    parent table has to fit into the memory of one machine. Keys without
    violations have no row.
    """
    keys = keys or model.FOREIGN_KEYS
    number = {parent: i for i, parent in enumerate(dict.fromkeys(p for _, _, p in keys))}
    named = []
    for child in dict.fromkeys(c for c, _, _ in keys):
        own = [(col, parent) for c, col, parent in keys if c == child]
        rows = ds[child].select("id", *dict.fromkeys(col for col, _ in own))
        rows = dealt(rows, "id").distinct() if child in model.REPEATING_TABLES else rows
        refs = [F.struct(F.lit(col).alias("column_name"), F.lit(number[parent]).alias("parent"), F.col(col).cast("long").alias("value")) for col, parent in own]
        refs = rows.select(F.inline(F.array(*refs))).where("value IS NOT NULL")
        named.append(refs.groupBy("column_name", "parent", "value").count().withColumn("table_name", F.lit(child)))
    parents = [ds[p].select(F.lit(i).alias("parent"), F.col("id").cast("long").alias("value")) for p, i in number.items()]
    missing = _union(named).join(_union(parents), ["value", "parent"], "left_anti")
    return missing.groupBy("table_name", "column_name").agg(F.sum("count").alias("violations"))


def check_not_null(ds: Dataset, required: list[tuple[str, str]] | None = None) -> DataFrame:
    """NULL counts of required columns, one aggregation pass per table; zero counts included."""
    req = required or model.REQUIRED_AFTER_MIGRATION
    by_table: dict[str, list[str]] = {}
    for t, c in req:
        by_table.setdefault(t, []).append(c)
    frames = []
    for t, cols in by_table.items():
        agg = ds[t].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        frames.append(
            agg.selectExpr(f"stack({len(cols)}, {stack}) AS (column_name, nulls)").select(
                F.lit(t).alias("table_name"), "column_name", F.col("nulls").cast("bigint")
            )
        )
    return _union(frames)


def check_enum_domain(ds: Dataset, columns: list[tuple[str, str, list[str]]] | None = None) -> DataFrame:
    """Non-NULL values outside an enum's list, compared exactly, with their row counts."""
    return _union(
        [
            ds[t].where(F.col(c).isNotNull() & ~F.col(c).isin(values))
            .groupBy(F.col(c).alias("value"))
            .agg(F.count("*").alias("n"))
            .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "value", "n")
            for t, c, values in (columns or model.ENUM_COLUMNS)
        ]
    )


def check_restrict_delete(parent: DataFrame, children: dict[str, tuple[DataFrame, str]], picked) -> DataFrame:
    """Parent rows picked for deletion that still have children; no key cascades.

    ``children`` maps a child table name to (rows, foreign key column). Children
    are counted per key first, so the join sees one row per parent id.
    """
    p = parent.where(picked).select(F.col("id"))
    frames = []
    for name, (rows, fk) in children.items():
        counts = rows.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("_pid")).agg(F.count("*").alias("children"))
        frames.append(
            p.join(counts, p["id"] == counts["_pid"]).select("id", F.lit(name).alias("child_table"), "children")
        )
    return _union(frames)


def check_order_totals(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders whose stored total is not null-safe equal to the sum of their lines' prices."""
    o, l = orders_and_lines(orders, lines, ["total"], ["price"])
    t = l.groupBy("orderid").agg(F.sum("price").alias("line_total"))
    j = o.join(t, o["id"] == t["orderid"], "left")
    return j.where(~F.col("total").eqNullSafe(F.col("line_total"))).select(
        "id", "total", F.col("line_total").cast("decimal(29,2)")
    )


def check_article_prices(articles: DataFrame) -> DataFrame:
    """Articles whose reduced price and discount disagree with each other or with the price."""
    rp, pct, op = F.col("reducedprice"), F.col("discountinpercent"), F.col("originalprice")
    expected = F.round(op * (F.lit(100) - pct) / F.lit(100), 2)
    rules = [
        ("half_set", rp.isNull() != pct.isNull()),
        ("discount_range", pct.isNotNull() & ((pct < 1) | (pct > 40))),
        ("reduced_mismatch", rp.isNotNull() & pct.isNotNull() & op.isNotNull() & (rp != expected)),
    ]
    flagged = articles.select(
        "id", F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]).alias("_rules")
    )
    return flagged.select("id", F.explode("_rules").alias("rule")).where(F.col("rule").isNotNull())


def size_range_lookup(sizes: DataFrame, max_value: int = 60) -> DataFrame:
    """Every (gender, system, integer value 0..max) that falls in a size's half-open range.

    Instead of joining a probe grid to the sizes, each size row expands to the
    integers its range covers (clipped to 0..max), so overlapping ranges give
    one row per matching size and nothing is compared pairwise.
    """
    systems = F.explode(
        F.array(
            *[
                F.struct(F.lit(s).alias("system"), F.col(f"size_{s}").alias("r"))
                for s in ("us", "uk", "eu")
            ]
        )
    ).alias("x")
    per_system = sizes.where(F.col("gender").isin(model.GENDERS)).select(
        "gender", F.col("id").alias("size_id"), "size", systems
    )
    lo = F.greatest(F.col("x.r.lo"), F.lit(0))
    hi = F.least(F.col("x.r.hi"), F.lit(max_value + 1))
    return per_system.where(F.col("x.r.lo").isNotNull() & F.col("x.r.hi").isNotNull() & (lo < hi)).select(
        "gender",
        F.col("x.system").alias("system"),
        F.explode(F.sequence(lo, hi - 1)).alias("value"),
        "size_id",
        "size",
    )


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, and per column its type and actual NULL count, in one aggregation pass."""
    fields = df.schema.fields
    agg = df.agg(F.count("*").alias("_rows"), *[F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"_n{i}") for i, f in enumerate(fields)])
    stack = ", ".join(f"'{f.name}', '{f.dataType.simpleString()}', `_n{i}`" for i, f in enumerate(fields))
    return agg.selectExpr(
        f"'{name}' AS table_name", "_rows", f"stack({len(fields)}, {stack}) AS (column_name, data_type, nulls)"
    ).select("table_name", "column_name", "data_type", F.col("_rows").alias("rows"), F.col("nulls").cast("bigint"))


def profile_tables(ds: Dataset) -> DataFrame:
    return _union([profile_table(n, df) for n, df in ds.items()])


def implied_foreign_keys(ds: Dataset) -> DataFrame:
    """Candidate relationships and how many distinct child values exist as a parent id.

    Candidates: integer columns ending in ``id`` (not the table's own id) against
    every other table whose id has the same type. All child values are tagged and
    unioned, all parent ids likewise, and one join counts the matches. Each
    union is made distinct once over its tagged rows, so the whole candidate
    set costs two shuffles rather than one per table.
    """
    spark = next(iter(ds.values())).sparkSession
    integer = (T.LongType, T.IntegerType)

    def id_type(t: str):
        return ds[t].schema["id"].dataType.simpleString()

    candidates = []
    for t, df in ds.items():
        for f in df.schema.fields:
            if f.name != "id" and f.name.endswith("id") and isinstance(f.dataType, integer):
                for p in ds:
                    if p != t and "id" in ds[p].columns and id_type(p) == f.dataType.simpleString():
                        candidates.append((t, f.name, p))
    if not candidates:
        return spark.createDataFrame([], "child_table string, column_name string, parent_table string, values bigint, matched bigint")
    pairs = spark.createDataFrame(candidates, "child_table string, column_name string, parent_table string")
    child_cols = sorted({(t, c) for t, c, _ in candidates})
    values = _union(
        [
            ds[t].where(F.col(c).isNotNull())
            .select(F.lit(t).alias("child_table"), F.lit(c).alias("column_name"), F.col(c).cast("long").alias("v"),
                    F.lit(ds[t].schema[c].dataType.simpleString()).alias("vtype"))
            for t, c in child_cols
        ]
    ).distinct()
    parents = _union(
        [
            ds[p].select(F.lit(p).alias("parent_table"), F.col("id").cast("long").alias("pid"), F.lit(id_type(p)).alias("ptype"))
            for p in sorted({p for _, _, p in candidates})
        ]
    ).distinct()
    n_values = values.groupBy("child_table", "column_name").agg(F.count("*").alias("values"))
    matched = (
        values.join(parents, (values["v"] == parents["pid"]) & (values["vtype"] == parents["ptype"]))
        .where(F.col("parent_table") != F.col("child_table"))
        .groupBy("child_table", "column_name", "parent_table")
        .agg(F.count("*").alias("matched"))
    )
    return (
        pairs.join(n_values, ["child_table", "column_name"], "left")
        .join(matched, ["child_table", "column_name", "parent_table"], "left")
        .select(
            "child_table", "column_name", "parent_table",
            F.coalesce("values", F.lit(0)).cast("bigint").alias("values"),
            F.coalesce("matched", F.lit(0)).cast("bigint").alias("matched"),
        )
    )


def normal_email(c: str = "email") -> F.Column:
    """Email with surrounding white space removed, then lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def duplicate_emails(shoppers: DataFrame) -> DataFrame:
    """Normalised emails held by two or more shoppers."""
    e = shoppers.select("id", normal_email().alias("email")).where(F.col("email").isNotNull() & (F.col("email") != ""))
    return (
        e.groupBy("email")
        .agg(F.countDistinct("id").alias("shoppers"), F.min("id").alias("min_id"))
        .where(F.col("shoppers") >= 2)
    )


class IntegrityViolation(RuntimeError):
    pass


def integrity_audit(ds: Dataset) -> DataFrame:
    """Violation counts per (check, table, column), only where there are violations.

    Repeated rows count once: unique counts repeated values, foreign keys count
    distinct dangling rows, order totals count distinct orders.
    """
    uniq = check_unique(ds).groupBy("table_name", "column_name").agg(F.count("*").alias("violations"))
    fks = count_dangling(ds)
    once = {n: (df.dropDuplicates(["id"]) if n in model.REPEATING_TABLES else df) for n, df in ds.items()}
    nn = check_not_null(once, [(t, c) for t, c in model.REQUIRED_AFTER_MIGRATION if c != "id"]).select(
        "table_name", "column_name", F.col("nulls").alias("violations"))
    enum = check_enum_domain(ds).groupBy("table_name", "column_name").agg(F.sum("n").cast("bigint").alias("violations"))
    totals = check_order_totals(ds["shop_orders"], ds["order_positions"]).agg(F.count("*").alias("violations")).select(
        F.lit("shop_orders").alias("table_name"), F.lit("total").alias("column_name"), "violations")
    parts = [("unique", uniq), ("foreign_key", fks), ("not_null", nn), ("enum", enum), ("order_total", totals)]
    out = _union([df.select(F.lit(name).alias("check_name"), "table_name", "column_name", F.col("violations").cast("bigint")) for name, df in parts])
    return out.where(F.col("violations") > 0)


def gate(audit: DataFrame, checks: list[str]) -> None:
    """Raise when any of ``checks`` found violations; use before writing a dataset."""
    bad = audit.where(F.col("check_name").isin(checks)).limit(1).collect()
    if bad:
        raise IntegrityViolation(f"integrity check failed: {bad[0].asDict()}")
