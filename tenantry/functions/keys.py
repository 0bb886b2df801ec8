"""Consecutive numbering of rows in a global order, without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task. The
numbering here is exact and distributed instead:

1. Cut the sort order into buckets that never decrease along it. By default a
   numeric key is cut at approximate quantiles and each range again into equal
   steps, so the number of buckets follows the number of rows.
2. Count the rows of each bucket. This is a small table: one row per bucket.
3. Turn the counts into running offsets.
4. Number rows within each bucket with ``row_number()`` partitioned by bucket,
   and add the bucket's offset. Few offsets are broadcast; many are joined by
   bucket, on the partitioning that the window needs anyway.

The result does not depend on how the input is partitioned. The order columns
must break all ties, or tied rows are numbered in an arbitrary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantry.functions import joins
from tenantry.session import checkpoint_root

# Target rows per bucket: each bucket is numbered by one window task.
ROWS_PER_BUCKET = 1_000_000
# Ranges between quantiles; each is cut further by its own rows.
RANGES = 256
_STEP_BITS = 40


def ordered_buckets(df: DataFrame, key: str, rows: int = ROWS_PER_BUCKET, name: str = "_bucket") -> DataFrame:
    """``df`` with ``name``: a bucket that never decreases along the numeric ``key``, of about ``rows`` rows.

    A first pass finds ``RANGES`` approximate quantiles, which follow clustered
    keys; each range is then cut into equal steps, as many as its rows ask for.
    NULL keys come first, in a bucket of their own. Only rows with equal keys
    can make a bucket much larger than ``rows``. The upper bits of a bucket are
    its range (:func:`bucket_range`).
    """
    number = F.col(key).cast("double")
    probs = [i / RANGES for i in range(1, RANGES)]
    total, cuts = df.agg(F.count("*"), F.percentile_approx(number, probs, 4 * RANGES)).first()
    if total <= rows:
        return df.withColumn(name, F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long"))
    from pyspark.ml.feature import Bucketizer

    splits = [float("-inf"), *sorted({float(c) for c in cuts or []}), float("inf")]
    keyed = df.withColumn("_number", F.coalesce(number, F.lit(0.0)))
    ranged = Bucketizer(splits=splits, inputCol="_number", outputCol="_range").transform(keyed)
    known = ranged.where(F.col(key).isNotNull()).groupBy(F.col("_range").alias("_r"))
    ranges = known.agg(F.count("*").alias("_n"), F.min("_number").alias("_lo"), F.max("_number").alias("_hi"))
    step = F.floor((F.col("_number") - F.col("_lo")) * F.col("_n") / ((F.col("_hi") - F.col("_lo") + 1) * rows))
    bucket = F.shiftleft(F.col("_range").cast("long"), _STEP_BITS) + step.cast("long")
    return (
        ranged.join(F.broadcast(ranges), F.col("_range") == F.col("_r"), "left")
        .withColumn(name, F.when(F.col(key).isNull(), F.lit(-1).cast("long")).otherwise(bucket))
        .drop("_number", "_range", "_r", "_n", "_lo", "_hi")
    )


def bucket_range(bucket: str | Column) -> Column:
    """The quantile range that a bucket of :func:`ordered_buckets` lies in; at most ``RANGES`` + 1 values."""
    return F.shiftright(F.col(bucket) if isinstance(bucket, str) else bucket, _STEP_BITS)


def _offsets(keyed: DataFrame, parts: list[str]) -> tuple[DataFrame, int]:
    """(offsets per bucket, bucket count) for rows with a ``_bucket`` column.

    The small offsets table is materialised once in the shared checkpoint
    folder, so the input is scanned once for counting and once for numbering.
    """
    counts = keyed.groupBy(*parts, "_bucket").count()
    running = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket", F.coalesce(F.sum("count").over(running), F.lit(0)).alias("_offset"))
    checkpoint_root(keyed.sparkSession)
    offsets = offsets.checkpoint(eager=True)
    return offsets, offsets.count()


def consecutive_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    start: int,
    name: str = "new_id",
    bucket: Column | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``name`` = start, start+1, ... in the order of ``order_by``.

    ``bucket`` must be non-decreasing along ``order_by`` (rows of a lower bucket
    come first). Without it, the first order column must be numeric and is cut
    by :func:`ordered_buckets`. With ``partition_by`` the numbering restarts at
    ``start`` for every value of those columns (for example per file).
    """
    parts = list(partition_by)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    if bucket is not None:
        keyed = df.withColumn("_bucket", bucket)
    elif isinstance(order_by[0], str):
        keyed = ordered_buckets(df, order_by[0], ROWS_PER_BUCKET)
    else:
        raise ValueError("give a bucket expression when the first order key is not a column name")
    offsets, n_buckets = _offsets(keyed, parts)
    within = Window.partitionBy(*parts, "_bucket").orderBy(*order_cols)
    off = offsets.select(*[F.col(c).alias(f"_o_{c}") for c in [*parts, "_bucket"]], "_offset")
    cond = None
    for c in [*parts, "_bucket"]:
        eq = keyed[c].eqNullSafe(off[f"_o_{c}"])
        cond = eq if cond is None else cond & eq
    return (
        keyed.join(joins.small(off, n_buckets), cond)
        .withColumn(name, F.lit(int(start)) + F.col("_offset") + F.row_number().over(within) - F.lit(1))
        .drop("_bucket", "_offset", *[f"_o_{c}" for c in [*parts, "_bucket"]])
    )
