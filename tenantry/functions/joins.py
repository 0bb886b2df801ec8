"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookups at or below this many rows are broadcast; larger ones are shuffled.
BROADCAST_ROW_LIMIT = 1_000_000


def small(df: DataFrame, rows: int | None = None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``limit`` rows, else unchanged.

    ``rows`` may be passed when already known; otherwise it is counted with a
    bounded scan (``limit + 1`` rows at most), so checking a large table is cheap.
    """
    n = rows if rows is not None else df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def bounded_counts(frames: dict[str, DataFrame], limit: int = BROADCAST_ROW_LIMIT) -> dict[str, int]:
    """Row counts of several frames in one job, each capped at ``limit + 1``.

    A capped count answers "at most ``limit`` rows?" for every frame without
    scanning any of them past that many rows.
    """
    if not frames:
        return {}
    parts = [df.limit(limit + 1).select(F.lit(name).alias("_name")) for name, df in frames.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counted = {r["_name"]: r["count"] for r in union.groupBy("_name").count().collect()}
    return {name: counted.get(name, 0) for name in frames}


def positions(df: DataFrame, order_col: str, name: str = "_pos") -> tuple[DataFrame, int]:
    """A small lookup numbered 0..n-1 in ``order_col`` order, and its row count n.

    Only for lookups (tenants, pools of bounded size): the numbering runs in one
    task, and the caller checks ``n`` before broadcasting the result.
    """
    from pyspark.sql import Window

    n = df.count()
    w = Window.orderBy(order_col)
    return df.withColumn(name, F.row_number().over(w) - 1), n


# A key holding at least this share of the sampled rows is treated as hot.
HOT_SHARE = 0.001
# Fraction of the rows sampled to find hot keys, and how many ways a hot key is split.
HOT_SAMPLE = 0.01
HOT_SPLITS = 64


def hot_keys(df: DataFrame, key: str, share: float = HOT_SHARE, fraction: float = HOT_SAMPLE, seed: int = 0) -> list:
    """Keys of ``df`` holding at least ``share`` of its rows, estimated from a sample.

    At most 1 / share keys qualify, so the list returned to the driver is bounded.
    """
    sample = df.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy("_k").agg(F.count("*").alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    if total == 0:
        return []
    limit = int(1 / share) + 1
    rows = counts.where(F.col("_n") >= F.lit(max(share * total, 2))).orderBy(F.col("_n").desc()).limit(limit).collect()
    return [r["_k"] for r in rows]


def skew_safe_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "inner",
    splits: int = HOT_SPLITS,
    right_rows: int | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """``left`` joined to ``right`` (unique on ``right_key``) without a hot key landing in one task.

    When ``right`` has a bounded size it is broadcast and skew cannot arise.
    Otherwise the keys holding a large share of ``left`` are found from a
    sample; their left rows are spread over ``splits`` salts by a hash of the
    row, and their right rows are repeated once per salt, so every left row
    still meets its one partner. Other keys join unchanged (salt 0).
    ``right_rows``, when given, is an upper bound on the rows of ``right``
    already known to the caller (for example from :func:`bounded_counts`).
    ``sample_from`` is a stored table with about the same shares of keys as
    ``left``: sampling it spares computing a costly ``left`` twice.
    """
    n = right_rows if right_rows is not None else right.limit(BROADCAST_ROW_LIMIT + 1).count()
    if n <= BROADCAST_ROW_LIMIT:
        return left.join(F.broadcast(right), left[left_key] == right[right_key], how)
    hot = hot_keys(left if sample_from is None else sample_from, left_key)
    if not hot:
        return left.join(right, left[left_key] == right[right_key], how)
    is_hot_l = F.col(left_key).isin(hot)
    is_hot_r = F.col(right_key).isin(hot)
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])
    l2 = left.withColumn("_lsalt", F.when(is_hot_l, F.pmod(row_hash, F.lit(splits))).otherwise(F.lit(0)))
    r2 = right.withColumn(
        "_rsalt", F.explode(F.when(is_hot_r, F.sequence(F.lit(0), F.lit(splits - 1))).otherwise(F.array(F.lit(0))))
    )
    cond = (l2[left_key] == r2[right_key]) & (l2["_lsalt"] == r2["_rsalt"])
    out = l2.join(r2, cond, how)
    return out.drop("_lsalt", "_rsalt") if how not in ("left_semi", "left_anti", "semi", "anti") else out.drop("_lsalt")
