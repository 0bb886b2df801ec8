"""Concurrent table writes: every table lands, and a failing write is reported."""

from __future__ import annotations

import tempfile

import pytest

from tenantry.sources.tables import run_concurrently, table_path, write_tables


def test_write_tables_writes_every_table(spark):
    out = tempfile.mkdtemp(prefix="tenantry-write-")
    frames = {table_path(out, f"t{i}"): spark.range(0, 50 * (i + 1)).withColumnRenamed("id", "v") for i in range(11)}
    write_tables(frames)
    for i in range(11):
        back = spark.read.parquet(table_path(out, f"t{i}"))
        assert sorted(r.v for r in back.collect()) == list(range(50 * (i + 1)))


def test_write_tables_partitioned(spark):
    out = tempfile.mkdtemp(prefix="tenantry-write-")
    df = spark.range(0, 20).selectExpr("id", "id % 2 = 0 AS even")
    write_tables({table_path(out, "flags"): df}, "overwrite", ["even"])
    back = spark.read.schema("id bigint, even boolean").parquet(table_path(out, "flags"))
    assert back.where("even").count() == 10
    assert back.where("NOT even").count() == 10


def test_failure_is_raised_after_all_actions_ran():
    ran = []

    def ok(i):
        return lambda: ran.append(i)

    def bad():
        raise ValueError("write failed")

    with pytest.raises(ValueError, match="write failed"):
        run_concurrently([ok(0), bad, ok(1), ok(2)], limit=2)
    # The wave holding the failure finishes; later waves are not started.
    assert 0 in ran
    assert 1 not in ran and 2 not in ran


def test_single_and_empty():
    ran = []
    run_concurrently([])
    run_concurrently([lambda: ran.append(1)])
    assert ran == [1]
