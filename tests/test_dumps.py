"""Text exports: scanning against a brute-force parser, typed loading, and the export round trip."""

from __future__ import annotations

import os
import re
import tempfile
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import normalise
from tenantry import model
from tenantry.plans import dumps as jobs
from tenantry.sources import dump
from tenantry.sources.tables import load_dataset, read_published, read_table

HEADER = re.compile(r'^COPY shop\.("?)([^"\s(]+)\1 \(([^)]*)\) FROM stdin;$')


def brute_force_scan(rows):
    """Sequential reference parser over (file_name, line_no, line) rows."""
    out = []
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, []).append((n, line))
    for f, lines in by_file.items():
        table = None
        for n, line in sorted(lines):
            if table is None:
                m = HEADER.match(line)
                if m:
                    table = m.group(2)
            elif line == "\\.":
                table = None
            else:
                fields = []
                for x in line.split("\t"):
                    if x == "\\N":
                        fields.append(None)
                        continue
                    x = x.replace("\\\\", "\0").replace("\\t", "\t").replace("\\n", "\n").replace("\\r", "\r").replace("\0", "\\")
                    fields.append(x)
                out.append((f, n, table, fields))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.001", "sf0.01", "odd"])
def test_scan_matches_brute_force(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    lines = read_table(spark, folder, "dump_lines")
    want = brute_force_scan([(r.file_name, r.line_no, r.line) for r in lines.collect()])
    got = jobs.dump_scan(spark, folder).collect()
    assert normalise(got) == normalise(want)


def _made_up_lines(spark):
    # A made-up export file with several blocks and deliberately broken rows.
    text = [
        "-- comment",
        "SET client_encoding = 'UTF8';",
        "COPY shop.labels (id, name, slugname, icon) FROM stdin;",
        "\\.",
        'COPY shop."order" (id, customer, ordertimestamp, shippingaddressid, total, shippingcost, created, updated) FROM stdin;',
        "1\t7\t2024-03-14 06:52:31.662986+01\t\\N\t-$1,234.50\t$3.90\t2024-03-14 06:52:31+01\t\\N",
        "2\t7\t2024-02-30 06:52:31+01\t\\N\t$1.00\t$3.90\t\\N\t\\N",
        "3\t7\t2024-03-14 06:52:31+01\t\\N\t$1.0\t$3.90\t\\N\t\\N",
        "4\t7\t2024-03-14 06:52:31+01\t\\N\t$1.00\t$3.90\t\\N\t\\N\textra",
        "\\.",
        "COPY shop.customer (id, firstname, lastname, gender, email, dateofbirth, currentaddressid, created, updated) FROM stdin;",
        "9\tJürgen\ta\\tb\tmale\t\t1990-01-01\t\\N\t\\N\t\\N",
        "\\.",
    ]
    return spark.createDataFrame([("f1.sql", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no long, line string")


def test_typed_load_and_rejects(spark):
    lines = _made_up_lines(spark)
    scanned = dump.scan(lines)
    good, bad = dump.typed_rows(scanned, "order")
    rows = {r.id: r for r in good.collect()}
    assert set(rows) == {1}
    assert rows[1].total == Decimal("-1234.50") and rows[1].customerid == 7
    assert str(rows[1].ordertimestamp) == "2024-03-14 05:52:31.662986"
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {7: "bad ordertimestamp", 8: "bad total", 9: "field count"}
    cust, _ = dump.typed_rows(scanned, "customer")
    c = cust.collect()[0]
    # NULL and the empty string stay distinct; the escaped tab is decoded.
    assert (c.lastname, c.email, c.currentaddressid) == ("a\tb", "", None)
    _, _, report = dump.restore(lines)
    got = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in report.collect()}
    assert got == {"labels": (0, 0), "orders": (1, 3), "customer": (1, 0)}


def test_export_restore_round_trip(spark, odd):
    ds = load_dataset(spark, odd)
    out = tempfile.mkdtemp(prefix="export-")
    jobs.export_dataset(ds, out)
    for name in model.SHOP_TABLES:
        folder = dump.table_folder(out, name)
        files = [f for f in os.listdir(folder) if f.startswith("part-")]
        assert files, name
        for f in files:
            with open(os.path.join(folder, f), encoding="utf-8") as fh:
                content = fh.read().split("\n")
            assert content[0].startswith("COPY shop."), (name, f)
            assert content[-2] == "\\.", (name, f)
    lines = dump.read_export_files(spark, out + "/*/*")
    tables, rejects, _ = dump.restore(lines)
    assert rejects.count() == 0
    for name in model.SHOP_TABLES:
        assert normalise(tables[name].drop("file_name", "line_no").collect()) == normalise(ds[name].collect()), name


def test_blocks_follow_the_rows(spark, tmp_path):
    rows = spark.range(95).select("id", F.concat(F.lit("c"), "id").alias("name"))
    dump.write_exports({"colors": rows, "sizes": rows.limit(0)}, str(tmp_path), rows_per_block=10)
    lines = [r.value for r in spark.read.text(dump.table_folder(str(tmp_path), "colors")).collect()]
    assert sum(x.startswith("COPY") for x in lines) == lines.count("\\.") == 10 and len(lines) == 95 + 20
    assert spark.read.text(dump.table_folder(str(tmp_path), "sizes")).count() == 2


def test_rows_become_text_after_the_shuffle(spark):
    # Made-up colours; neighbours must come out side by side.
    rows = spark.range(1000).select("id", F.lit("c").alias("name"))
    lines = [r.value for r in dump._in_blocks(rows, "colors", 4, 100).collect()]
    ids = [int(x.split("\t")[0]) for x in lines if "\t" in x]
    assert sorted(ids) == list(range(1000)) and lines.count("\\.") == 4
    assert len({i // 100 for i in ids}) == 1 + sum(a // 100 != b // 100 for a, b in zip(ids, ids[1:]))


def test_every_export_file_is_a_complete_block(spark, tmp_path):
    dump.write_exports({"colors": spark.range(95).select("id")}, str(tmp_path), rows_per_block=10)
    files = list((tmp_path / "table_name=colors").glob("part-*"))
    texts = [f.read_text() for f in files]
    assert len(files) == 10 and all(t.startswith("COPY") and t.endswith("\n\\.\n") for t in texts)


def test_export_text_forms(spark):
    df = spark.createDataFrame(
        [(Decimal("-1234.5"), "a\\b\tc\nd", None, bytes([1, 171]))],
        "m decimal(19,2), s string, t timestamp, b binary",
    ).withColumn("t", F.timestamp_micros(F.lit(1_700_000_000_123_400)))
    line = df.select(dump.export_lines(df)).first()[0]
    assert line == "-$1,234.50\ta\\\\b\\tc\\nd\t2023-11-14 22:13:20.1234+00\t\\\\x01ab"


def test_surrogate_keys_are_consecutive(spark, sf001):
    out = jobs.assign_surrogate_keys(spark, sf001).collect()
    last = read_table(spark, sf001, "shoppers").agg(F.max("id")).first()[0]
    ordered = sorted(out, key=lambda r: (r.file_name, r.line_no))
    assert [r.new_id for r in ordered] == list(range(last + 1, last + 1 + len(ordered)))


def test_export_without_tenants(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "tenants.parquet":
            (tmp_path / name).symlink_to(os.path.join(sf0001, name))
    names = {r.table_name for r in jobs.export_tables_to_dump(spark, str(tmp_path)).select("table_name").distinct().collect()}
    assert "tenants" not in names and "shoppers" in names


def _exported(spark, folder, text: list[str]) -> str:
    rows = [("f.sql", i + 1, t) for i, t in enumerate(text)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{folder}/dump_lines.parquet")
    return str(folder)


ADDRESS = "COPY shop.{} (id, customerid) FROM stdin;"


def test_restore_unites_names_and_reports_what_is_wrong(spark, tmp_path):
    text = [ADDRESS.format("address"), "1\t5", "2\t\\N", "\\.", ADDRESS.format("addresses"), "3\t6", "4\n\t6", "\\."]
    text += ["COPY shop.customer (id) FROM stdin;", "5", "\\.", "COPY shop.coupons (id) FROM stdin;", "1", "\\."]
    folder = _exported(spark, tmp_path, text)
    report = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in jobs.restore_dump_to_tables(spark, folder, f"{folder}/out").collect()}
    assert report == {"address": (2, 0), "addresses": (1, 1), "customer": (1, 0), "coupons": (0, 1)}
    assert {r.id for r in read_table(spark, f"{folder}/out", "addresses").collect()} == {1, 2, 3}
    dangling = spark.read.parquet(f"{folder}/out/_dangling.parquet").collect()
    assert [(r.constraint_name, r.child_id, r.value) for r in dangling] == [("addresses.customerid", 3, 6)]


def test_restore_refuses_repeated_ids(spark, tmp_path):
    folder = _exported(spark, tmp_path, [ADDRESS.format("address"), "1\t5", "1\t6", "\\."])
    with pytest.raises(ValueError, match="addresses 1"):
        jobs.restore_dump_to_tables(spark, folder, f"{folder}/out")
    assert not os.path.exists(f"{folder}/out")


def test_typed_load_keeps_rejects(spark, sf001, tmp_path):
    loaded = jobs.dump_typed_load(spark, sf001, str(tmp_path)).count()
    rejected = spark.read.parquet(f"{tmp_path}/rejected.parquet")
    everything = jobs.dump_scan(spark, sf001).where("table_name = 'order'").count()
    assert rejected.count() == everything - loaded and rejected.where("reason IS NULL").count() == 0


def test_import_publishes_orders_and_lines_together(spark, sf001, tmp_path):
    out = str(tmp_path / "whole")
    pairs = jobs.insert_parent_child(spark, sf001, out)
    new = read_published(spark, out)
    assert new["order_positions"].join(new["shop_orders"].select(F.col("id").alias("orderid")), "orderid").count() == pairs.count() > 0
    assert new["order_positions"].where("price IS NOT NULL AND articleid IS NOT NULL").count() > 0.9 * pairs.count()
    broken = str(tmp_path / "broken")
    spark.range(1).write.parquet(f"{broken}/order_positions.parquet")
    with pytest.raises(AnalysisException):
        jobs.insert_parent_child(spark, sf001, broken)
    with pytest.raises(AnalysisException):
        read_published(spark, broken)
