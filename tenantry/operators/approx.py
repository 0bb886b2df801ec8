"""Cheap estimates over the whole order history.

Distinct buyers use HyperLogLog++ (``approx_count_distinct``) and quantiles the
Greenwald-Khanna sketch behind ``percentile_approx``; both merge partial
sketches from every task, so one pass over the data suffices and no group is
ever gathered whole. Frequent articles are counted exactly with a partial
(map-side) aggregation, which already stays within the error bound at the cost
of one shuffle of (article, count) pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantry.functions.columns import distinct_ids, utc_month

# Relative standard deviation of the distinct-count sketch: estimates are
# typically within 2-3% and a 5% error is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def distinct_buyers(orders: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per tenant and UTC month."""
    o = orders.where(F.col("tenant_id").isNotNull() & F.col("customerid").isNotNull() & F.col("ordertimestamp").isNotNull())
    return o.groupBy("tenant_id", utc_month("ordertimestamp").alias("month")).agg(
        F.approx_count_distinct("customerid", rsd).alias("buyers")
    )


def order_total_quantiles(orders: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimated median, 90th and 99th percentile of distinct orders' totals per tenant."""
    o = distinct_ids(orders.where(F.col("tenant_id").isNotNull() & F.col("total").isNotNull()), "tenant_id", "total")
    q = o.groupBy("tenant_id").agg(F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy).alias("_q"))
    return q.select(
        "tenant_id",
        F.col("_q")[0].cast("decimal(19,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(19,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(19,2)").alias("p99"),
    )


def frequent_articles(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Articles on at least ``share`` of all distinct lines, with their line counts."""
    l = distinct_ids(lines.where(F.col("articleid").isNotNull()), "articleid")
    counts = l.groupBy("articleid").agg(F.count("*").alias("lines"))
    total = counts.agg(F.sum("lines")).first()[0] or 0
    return counts.where(F.col("lines") >= F.lit(share * total))
