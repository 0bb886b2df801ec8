"""Integrity and profiling jobs against reference SQL, plus checks on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, duck
from tenantry.operators import quality
from tenantry.plans import quality as jobs
from tenantry.plans import quality_sql as sql
from tenantry.sources.tables import load_dataset
from test_plans import plan_text

CASES = [
    ("check_unique", jobs.check_unique, sql.CHECK_UNIQUE),
    ("check_foreign_keys", jobs.check_foreign_keys, sql.CHECK_FOREIGN_KEYS),
    ("check_not_null", jobs.check_not_null, sql.CHECK_NOT_NULL),
    ("check_enum_domain", jobs.check_enum_domain, sql.CHECK_ENUM_DOMAIN),
    ("check_restrict_delete", jobs.check_restrict_delete, sql.CHECK_RESTRICT_DELETE),
    ("check_order_totals", jobs.check_order_totals, sql.CHECK_ORDER_TOTALS),
    ("check_article_prices", jobs.check_article_prices, sql.CHECK_ARTICLE_PRICES),
    ("size_range_lookup", jobs.size_range_lookup, sql.SIZE_RANGE_LOOKUP),
    ("duplicate_emails", jobs.duplicate_emails, sql.DUPLICATE_EMAILS),
    ("integrity_audit", jobs.integrity_audit, sql.INTEGRITY_AUDIT),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, query, folder_name, sf001, odd):
    folder = sf001 if folder_name == "sf0.01" else odd
    assert_same(job(spark, folder), duck(folder), query)


def test_profile_counts_rows_and_nulls(spark, sf001):
    prof = {(r.table_name, r.column_name): r for r in jobs.profile_tables(spark, sf001).collect()}
    con = duck(sf001)
    n, nulls = con.execute("SELECT count(*), count(*) FILTER (WHERE tenant_id IS NULL) FROM shop_orders").fetchall()[0]
    r = prof[("shop_orders", "tenant_id")]
    assert (r.rows, r.nulls, r.data_type) == (n, nulls, "int")
    assert prof[("sizes", "size_us")].data_type == "struct<lo:int,hi:int>"
    assert prof[("shop_orders", "total")].data_type == "decimal(19,2)"


def test_implied_foreign_keys_counts_matches(spark, sf001):
    rows = {(r.child_table, r.column_name, r.parent_table): r for r in jobs.implied_foreign_keys(spark, sf001).collect()}
    con = duck(sf001)
    values, matched = con.execute(
        "SELECT count(DISTINCT productid), count(DISTINCT productid) FILTER (WHERE productid IN (SELECT id FROM products)) FROM articles"
    ).fetchall()[0]
    r = rows[("articles", "productid", "products")]
    assert (r.values, r.matched) == (values, matched)
    # tenant_id is an int, so its only candidate parent is the int-keyed tenants table.
    assert {k[2] for k in rows if k[:2] == ("products", "tenant_id")} == {"tenants"}
    assert ("articles", "productid", "articles") not in rows


def test_integrity_audit_finds_injected_faults(spark, sf0001):
    ds = load_dataset(spark, sf0001)
    clean_counts = {(r.check_name, r.table_name, r.column_name): r.violations for r in quality.integrity_audit(ds).collect()}
    # A made-up product repeating an existing id, with an unknown category and a dangling brand.
    extra = ds["products"].limit(1).withColumn("category", F.lit("Nonsense")).withColumn("labelid", F.lit(-5).cast("long"))
    ds["products"] = ds["products"].unionByName(extra)
    faulty = {(r.check_name, r.table_name, r.column_name): r.violations for r in quality.integrity_audit(ds).collect()}
    assert faulty[("unique", "products", "id")] == clean_counts.get(("unique", "products", "id"), 0) + 1
    assert faulty[("enum", "products", "category")] == clean_counts.get(("enum", "products", "category"), 0) + 1
    assert faulty[("foreign_key", "products", "labelid")] == clean_counts.get(("foreign_key", "products", "labelid"), 0) + 1
    with pytest.raises(quality.IntegrityViolation):
        quality.gate(quality.integrity_audit(ds), ["unique"])


def test_dangling_keys_count_the_same_for_large_parents(spark, odd, monkeypatch):
    ds = load_dataset(spark, odd)
    at_once = sorted(map(tuple, quality.count_dangling(ds).collect()))
    monkeypatch.setattr(quality, "BROADCAST_ROW_LIMIT", -1)
    assert sorted(map(tuple, quality.count_dangling(ds).collect())) == at_once and any(n for *_, n in at_once)


def test_the_audit_broadcasts_no_parent_table(spark, sf0001):
    ds = load_dataset(spark, sf0001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Spark may broadcast what it finds small; the audit must not ask for it.
        assert "BroadcastExchange" not in plan_text(quality.integrity_audit(ds))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_size_lookup_overlap(spark):
    # Two made-up unisex sizes whose US ranges overlap at 7 and 8.
    sizes = spark.createDataFrame(
        [(1, "unisex", "Apparel", "S", (5, 8), (1, 2), (1, 2)), (2, "unisex", "Apparel", "M", (7, 9), (1, 2), (1, 2))],
        "id long, gender string, category string, size string, size_us struct<lo:int,hi:int>, size_uk struct<lo:int,hi:int>, size_eu struct<lo:int,hi:int>",
    )
    out = quality.size_range_lookup(sizes).where("system = 'us'")
    got = sorted((r.value, r.size_id) for r in out.collect())
    assert got == [(5, 1), (6, 1), (7, 1), (7, 2), (8, 2)]
