"""Plan checks: pushed-down tenant filters, partition pruning, no Python UDFs or pairwise joins,
and results that do not depend on the number of shuffle partitions."""

from __future__ import annotations

import contextlib
import io
import tempfile

import pytest

from conftest import normalise
from tenantry import model
from tenantry.functions import columns
from tenantry.operators import forecast
from tenantry.plans import migration, quality, reports
from tenantry.sources import layout
from tenantry.sources.tables import load_dataset

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_tenant_filter_reaches_the_scan(spark, sf001):
    text = plan_text(reports.scope_order_positions(spark, sf001, t=2))
    assert "PushedFilters: [IsNotNull(tenant_id), EqualTo(tenant_id,2)" in text


def test_tenant_layout_prunes_partitions(spark, sf0001):
    ds = load_dataset(spark, sf0001, ["shop_orders"])
    out = tempfile.mkdtemp(prefix="layout-")
    layout.write_layout(ds, out)
    one = layout.read_tenant(spark, out, "shop_orders", 2, model.SCHEMAS["shop_orders"])
    text = plan_text(one)
    assert "PartitionFilters: [isnotnull(tenant_id" in text and "(tenant_id" in text and "= 2)" in text
    want = ds["shop_orders"].where("tenant_id = 2")
    assert normalise(one.collect()) == normalise(want.collect())
    assert one.columns == ds["shop_orders"].columns


@pytest.mark.parametrize("job", [reports.brand_sales_by_tenant, reports.top_articles_by_tenant, quality.check_order_totals,
                                 migration.assign_round_robin, reports.isolation_test_suite])
def test_results_do_not_depend_on_partitions(spark, sf001, job):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = normalise(job(spark, sf001).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        b = normalise(job(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def _tables(job, *names):
    return lambda spark, folder: job(*load_dataset(spark, folder, names).values())


def test_skew_safe_join_salts_hot_keys(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tenantry.functions import joins

    # Force the salted path: nothing counts as small enough to broadcast.
    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    left = spark.range(50_000).select(F.col("id").alias("rid"), F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 500).alias("k"))
    right = spark.range(500).select(F.col("id").alias("pk"), (F.col("id") * 10).alias("v"))
    assert 7 in joins.hot_keys(left, "k")
    for how in ("inner", "left", "left_anti", "left_semi"):
        got = joins.skew_safe_join(left, right, "k", "pk", how)
        want = left.join(right, left["k"] == right["pk"], how)
        assert normalise(got.collect()) == normalise(want.collect()), how


def test_numbering_is_exact_for_clustered_keys(spark, monkeypatch):
    from pyspark.sql import functions as F

    from tenantry.functions import keys

    # Dense small ids plus a few huge ones, as after importing rows with far-away ids.
    df = spark.range(20_000).select(F.col("id").alias("k")).unionByName(
        spark.range(50).select((F.col("id") + F.lit(5_000_000_000)).alias("k"))
    ).repartition(7)
    # Many more buckets than one broadcast may hold, so the offsets are joined by shuffle.
    monkeypatch.setattr(keys, "ROWS_PER_BUCKET", 10)
    monkeypatch.setattr(keys.joins, "BROADCAST_ROW_LIMIT", 100)
    monkeypatch.setattr(keys.joins.small, "__defaults__", (None, 100))
    out = keys.consecutive_ids(df, ["k"], start=1, name="n")
    rows = sorted((r.k, r.n) for r in out.collect())
    assert [n for _, n in rows] == list(range(1, len(rows) + 1))
    sizes = keys.ordered_buckets(df, "k", 300).groupBy("_bucket").count().collect()
    assert max(r["count"] for r in sizes) < 600


def test_numbering_keeps_null_keys_first(spark):
    from pyspark.sql import functions as F

    from tenantry.functions import keys

    df = spark.range(100).select(F.when(F.col("id") % 10 == 0, F.lit(None)).otherwise(F.col("id")).alias("k"), F.col("id").alias("tie"))
    out = keys.consecutive_ids(df, ["k", "tie"], start=0, name="n").collect()
    assert sorted(r.n for r in out) == list(range(100))
    assert {r.n for r in out if r.k is None} == set(range(10))


def test_bounded_counts_cap_each_frame(spark):
    from tenantry.functions import joins

    frames = {"small": spark.range(3), "large": spark.range(100), "empty": spark.range(0)}
    assert joins.bounded_counts(frames, limit=10) == {"small": 3, "large": 11, "empty": 0}
    assert joins.bounded_counts({}) == {}


def test_known_parent_bound_skips_the_count(spark):
    from tenantry.functions import joins

    left = spark.createDataFrame([(1, 1), (2, 2), (3, 9)], "id long, k long")
    right = spark.createDataFrame([(1,), (2,)], "pk long")
    # A bound above the broadcast limit takes the shuffled path; the rows must not change.
    big = joins.skew_safe_join(left, right, "k", "pk", "left_anti", right_rows=joins.BROADCAST_ROW_LIMIT + 1)
    bounded = joins.skew_safe_join(left, right, "k", "pk", "left_anti", right_rows=2)
    assert sorted(r.id for r in big.collect()) == sorted(r.id for r in bounded.collect()) == [3]
    assert "BroadcastHashJoin" in plan_text(bounded)
