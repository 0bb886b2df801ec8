"""Streaming jobs: a feed split into files, a stop and restart midway, and the batch equivalents."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from conftest import assert_same, duck, normalise
from tenantry import model
from tenantry.operators import changes, reports
from tenantry.plans import streams, streams_sql
from tenantry.sources.tables import read_table


def split_feed(src: str, parts: int) -> tuple[str, list[str]]:
    """The table's rows in stored order, cut into ``parts`` files with increasing times."""
    table = pq.read_table(src)
    folder = tempfile.mkdtemp(prefix="feed-")
    staged = tempfile.mkdtemp(prefix="feed-staged-")
    step = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def release(folder: str, files: list[str]) -> None:
    """Move prepared feed files into the watched folder, oldest first."""
    for f in files:
        target = os.path.join(folder, os.path.basename(f))
        os.replace(f, target)
        t = time.time()
        os.utime(target, (t, t))
        time.sleep(0.02)


@pytest.fixture(scope="module")
def feeds(sf001):
    out = {}
    for name in ("order_positions", "shop_orders"):
        out[name] = split_feed(os.path.join(sf001, f"{name}.parquet"), 5)
    return out


def _run_in_two_parts(job, feed_folder, files, **kw):
    work = tempfile.mkdtemp(prefix="stream-work-")
    release(feed_folder, files[:2])
    job(work=work, **kw)
    release(feed_folder, files[2:])
    return job(work=work, **kw)


def test_lines_dedup_exactly_once(spark, sf001, feeds):
    folder, files = feeds["order_positions"]

    def job(work, **kw):
        return streams.order_lines_stream_dedup(spark, sf001, source=folder, work=work, files_per_batch=1)

    got = _run_in_two_parts(job, folder, files)
    want = read_table(spark, sf001, "order_positions").distinct()
    assert got.count() == want.count()
    assert normalise(got.collect()) == normalise(want.collect())


def test_upsert_merge_matches_batch(spark, sf001, feeds):
    folder, files = feeds["shop_orders"]

    def job(work, **kw):
        return streams.orders_upsert_merge(spark, sf001, source=folder, work=work, files_per_batch=2)

    got = _run_in_two_parts(job, folder, files)
    want = changes.latest_version(read_table(spark, sf001, "shop_orders"))
    assert normalise(got.collect()) == normalise(want.collect())


def test_revenue_stream_matches_daily_sales(spark, sf001):
    folder, files = split_feed(os.path.join(sf001, "shop_orders.parquet"), 4)
    release(folder, files)
    got = streams.tenant_revenue_stream(spark, sf001, source=folder, files_per_batch=1)
    want = reports.daily_sales_by_tenant(read_table(spark, sf001, "shop_orders")).where("tenant_id IS NOT NULL")
    assert normalise(got.collect()) == normalise(want.collect())


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_mismatch_stream_matches_batch(spark, request, source):
    folder = request.getfixturevalue(source)
    lf, lfiles = split_feed(os.path.join(folder, "order_positions.parquet"), 3)
    of, ofiles = split_feed(os.path.join(folder, "shop_orders.parquet"), 3)
    work = tempfile.mkdtemp(prefix="stream-work-")

    def job():
        return streams.tenant_mismatch_stream(spark, folder, lines_source=lf, orders_source=of, work=work, files_per_batch=1)

    # All lines come first, and most orders only after a stop.
    release(lf, lfiles)
    release(of, ofiles[:1])
    job()
    release(of, ofiles[1:])
    want = reports.cross_tenant_line_details(
        read_table(spark, folder, "order_positions"), read_table(spark, folder, "shop_orders"), read_table(spark, folder, "articles")
    )
    assert normalise(job().collect()) == normalise(want.collect())


def test_mismatches_need_no_state_store_and_a_repeated_batch_counts_once(spark, tmp_path):
    # Made-up rows: a line before its order, a copy of it after, and the last batch run again as after a crash.
    spark.createDataFrame([(7, 2)], "id long, tenant_id int").write.parquet(f"{tmp_path}/articles.parquet")
    for i in range(2):
        spark.createDataFrame([(1, 5, 7)], "id long, orderid long, articleid long").coalesce(1).write.parquet(f"{tmp_path}/lines/{i}")
        spark.createDataFrame([(5 if i else 6, 1)], "id long, tenant_id int").coalesce(1).write.parquet(f"{tmp_path}/orders/{i}")
    work = tmp_path / "work"

    def job():
        found = streams.tenant_mismatch_stream(spark, str(tmp_path), f"{tmp_path}/lines/*", f"{tmp_path}/orders/*", str(work), 1)
        return [tuple(r) for r in found.collect()]

    assert job() == [(1, 5, 7, 1, 2)]
    assert not (work / "checkpoint" / "state").exists()
    for name in ("1", ".1.crc"):
        if (work / "checkpoint" / "commits" / name).exists():
            os.remove(work / "checkpoint" / "commits" / name)
    assert job() == [(1, 5, 7, 1, 2)]


@pytest.mark.parametrize("fold_batches", [3, 100])
@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_stock_levels_equal_reference_sql(spark, request, source, fold_batches):
    folder = request.getfixturevalue(source)
    feed, files = split_feed(os.path.join(folder, "stock_movements.parquet"), 8)

    def job(work):
        return streams.stock_level_stream(spark, folder, source=feed, work=work, files_per_batch=1, fold_batches=fold_batches)

    assert_same(_run_in_two_parts(job, feed, files), duck(folder), streams_sql.STOCK_LEVEL_STREAM)


def test_a_repeated_batch_of_movements_counts_once(spark, tmp_path):
    # Made-up movements in two files; the second batch is run again as after a crash.
    rows = [[(1, 7, "sale", -1, None), (2, 7, None, None, None), (3, None, "sale", 5, None)], [(1, 7, "sale", -1, None), (4, 7, "delivery", 9, None)]]
    for i, part in enumerate(rows):
        spark.createDataFrame(part, model.SCHEMAS["stock_movements"]).coalesce(1).write.parquet(f"{tmp_path}/feed/{i}")
    work = str(tmp_path / "work")

    def job():
        return [tuple(r) for r in streams.stock_level_stream(spark, "", source=f"{tmp_path}/feed/*", work=work, files_per_batch=1, fold_batches=2).collect()]

    assert job() == [(7, 8, None)]
    os.remove(f"{work}/checkpoint/commits/1")
    if os.path.exists(f"{work}/checkpoint/commits/.1.crc"):
        os.remove(f"{work}/checkpoint/commits/.1.crc")
    assert job() == [(7, 8, None)]
