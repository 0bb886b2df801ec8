"""Migration steps against reference SQL, and the laws the migration must keep."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import assert_same, duck
from tenantry.operators import migration, reports
from tenantry.plans import migration as jobs
from tenantry.plans import migration_sql as sql
from tenantry.sources.tables import load_dataset, read_published

CASES = [
    ("assign_modulo", jobs.assign_modulo, sql.ASSIGN_MODULO),
    ("inherit_article_tenant", jobs.inherit_article_tenant, sql.INHERIT_ARTICLE_TENANT),
    ("assign_round_robin", jobs.assign_round_robin, sql.ASSIGN_ROUND_ROBIN),
    ("order_tenant_conflicts", jobs.order_tenant_conflicts, sql.ORDER_TENANT_CONFLICTS),
    ("reassign_customers", jobs.reassign_customers, sql.REASSIGN_CUSTOMERS),
    ("inherit_order_tenant", jobs.inherit_order_tenant, sql.INHERIT_ORDER_TENANT),
    ("migrate_to_multi_tenant", jobs.migrate_to_multi_tenant, sql.MIGRATE_TO_MULTI_TENANT),
    ("tenant_layout", jobs.tenant_layout, sql.TENANT_LAYOUT),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, query, folder_name, sf001, odd):
    folder = sf001 if folder_name == "sf0.01" else odd
    assert_same(job(spark, folder), duck(folder), query)


def test_random_tenant_laws(spark, sf001):
    brands = load_dataset(spark, sf001, ["brands", "tenants"])
    a = jobs.assign_random_tenant(spark, sf001, seed=3)
    tenant_ids = {r.id for r in brands["tenants"].collect()}
    rows = {r.id: r.tenant_id for r in a.collect()}
    assert None not in rows.values() and set(rows.values()) <= tenant_ids
    before = {r.id: r.tenant_id for r in brands["brands"].collect()}
    assert all(rows[i] == t for i, t in before.items() if t is not None)
    # Same seed, different partitioning: same draws.
    again = migration.assign_random_tenant(brands["brands"].repartition(7), brands["tenants"], 3)
    assert {r.id: r.tenant_id for r in again.collect()} == rows
    # One draw for all unassigned brands when per_row is off.
    single = migration.assign_random_tenant(brands["brands"], brands["tenants"], 3, per_row=False)
    drawn = {r.tenant_id for r in single.collect() if before[r.id] is None}
    assert len(drawn) == 1


def test_round_robin_with_gaps(spark):
    # Made-up tenants with gaps in their ids and made-up shoppers.
    tenants = spark.createDataFrame([(2,), (5,), (9,)], "id int")
    shoppers = spark.createDataFrame([(10, None), (11, None), (20, 5), (40, None), (41, None)], "id long, tenant_id int")
    got = {r.id: r.tenant_id for r in migration.assign_round_robin(shoppers, tenants).collect()}
    assert got == {10: 2, 11: 5, 20: 5, 40: 9, 41: 2}


def test_conflicting_customer_goes_to_lowest(spark):
    # A made-up customer with two unassigned orders spanning tenants {1, 2} and {2, 3}.
    orders = spark.createDataFrame([(1, 7, None), (2, 7, None)], "id long, customerid long, tenant_id int")
    lines = spark.createDataFrame([(1, 1, 100), (2, 1, 200), (3, 2, 200), (4, 2, 300)], "id long, orderid long, articleid long")
    articles = spark.createDataFrame([(100, 1), (200, 2), (300, 3)], "id long, tenant_id int")
    shoppers = spark.createDataFrame([(7, 3)], "id long, tenant_id int")
    c = migration.order_tenant_conflicts(orders, lines, articles)
    s = migration.reassign_customers(shoppers, c).collect()
    assert [(r.id, r.tenant_id, r.changed) for r in s] == [(7, 1, True)]
    o = migration.inherit_order_tenant(orders, migration.reassign_customers(shoppers, c).drop("changed"))
    assert {r.tenant_id for r in o.collect()} == {1}


def test_migration_gate_and_rerun(spark, sf001):
    ds = load_dataset(spark, sf001)
    out = tempfile.mkdtemp(prefix="mig-")
    m = migration.migrate_dataset(ds, out + "/s1", seed=1)
    # Orphan articles and orders of unknown shoppers keep NULL tenants, so nothing is published.
    assert not m.published and any(v > 0 for v in m.null_tenants.values())
    with pytest.raises(AnalysisException):
        read_published(spark, out + "/s1")
    with pytest.raises(migration.MigrationGateError):
        migration.migrate_dataset(ds, out + "/s2", seed=1, fail=True)
    # A rerun on the migrated result changes nothing.
    again = migration.migrate_tables({**ds, **m.tables}, seed=1)
    for name, df in again.items():
        before = m.tables[name].select("id", F.col("tenant_id").alias("t0"))
        diff = df.select("id", "tenant_id").join(before, "id").where(~F.col("tenant_id").eqNullSafe(F.col("t0")))
        assert diff.count() == 0, name


def test_migration_writes_when_clean(spark, sf0001):
    ds = load_dataset(spark, sf0001)
    # Drop the rows whose tenant cannot be found, so the gate passes.
    ds["articles"] = ds["articles"].join(ds["products"].select(F.col("id").alias("productid")), "productid", "left_semi")
    ds["shop_orders"] = ds["shop_orders"].join(ds["shoppers"].select(F.col("id").alias("customerid")), "customerid", "left_semi")
    root = tempfile.mkdtemp(prefix="mig-")
    m = migration.migrate_dataset(ds, root + "/out", seed=1)
    assert m.published and all(v == 0 for v in m.null_tenants.values())
    written = read_published(spark, root + "/out")
    assert written["shop_orders"].where("tenant_id IS NULL").count() == 0
    want = reports.consistency_audit(ds["order_positions"], written["shop_orders"], written["articles"]).collect()
    assert written["consistency_audit"].collect() == want
