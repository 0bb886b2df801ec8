"""Tenant scoping rules on small hand-made tables, and scope laws on the sample data."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tenantry import model
from tenantry.operators import quality, reports, tenancy
from tenantry.sources.tables import load_dataset


def table(spark, name, rows):
    """A table with the model's schema from dicts; omitted columns are NULL."""
    schema = model.SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


@pytest.fixture(scope="module")
def shop(spark):
    # A made-up shop: tenants 1, 2 and an empty tenant 7.
    return {
        "tenants": table(spark, "tenants", [{"id": 1, "key": "k1", "name": "One", "slug": "one"},
                                            {"id": 2, "key": "k2", "name": "Two", "slug": "two"},
                                            {"id": 7, "key": "k7", "name": "Empty", "slug": "empty"}]),
        "colors": table(spark, "colors", [{"id": 1, "name": "red"}]),
        "sizes": table(spark, "sizes", [{"id": 1, "gender": "male"}]),
        "brands": table(spark, "brands", [{"id": 1, "name": "B1", "tenant_id": 1}, {"id": 2, "name": "B2", "tenant_id": 2}]),
        "products": table(spark, "products", [{"id": 10, "name": "P1", "labelid": 2, "tenant_id": 1},
                                              {"id": 11, "name": "P2", "labelid": 1, "tenant_id": 1},
                                              {"id": 20, "name": "P3", "labelid": 2, "tenant_id": 2}]),
        # Article 100 carries tenant 2 but belongs to tenant 1's product.
        "articles": table(spark, "articles", [{"id": 100, "productid": 10, "tenant_id": 2},
                                              {"id": 101, "productid": 11, "tenant_id": 1},
                                              {"id": 200, "productid": 20, "tenant_id": 2},
                                              {"id": 300, "productid": None, "tenant_id": 1}]),
        "stock": table(spark, "stock", [{"id": 1, "articleid": 100, "count": 3}, {"id": 2, "articleid": 200, "count": 1}]),
        "shoppers": table(spark, "shoppers", [{"id": 1, "firstname": "Ann", "lastname": None, "tenant_id": 1},
                                              {"id": 2, "firstname": "Bob", "lastname": "Zed", "tenant_id": 1},
                                              {"id": 3, "firstname": "Cy", "lastname": "Young", "tenant_id": 2}]),
        "addresses": table(spark, "addresses", [{"id": 1, "customerid": 1}, {"id": 2, "customerid": None}, {"id": 3, "customerid": 3}]),
        "shop_orders": table(spark, "shop_orders", [{"id": 1, "customerid": 1, "total": Decimal("10.00"), "tenant_id": 1},
                                                    {"id": 2, "customerid": 2, "total": Decimal("5.00"), "tenant_id": 1},
                                                    {"id": 2, "customerid": 2, "total": Decimal("5.00"), "tenant_id": 1}]),
        # Line 2 is a tenant-1 order line for a tenant-2 article.
        "order_positions": table(spark, "order_positions", [{"id": 1, "orderid": 1, "articleid": 101},
                                                            {"id": 2, "orderid": 1, "articleid": 200}]),
    }


def test_revenue_fanout(shop):
    right = {r.tenant_id: r for r in reports.revenue_by_tenant(shop["tenants"], shop["shoppers"], shop["shop_orders"]).collect()}
    fan = {r.tenant_id: r for r in reports.revenue_by_tenant_fanout(shop["tenants"], shop["shoppers"], shop["shop_orders"]).collect()}
    assert right[1].total_revenue == Decimal("15.00") and right[1].total_orders == 2
    # Two shopper rows repeat each stored order row (three rows, one a copy): (10 + 5 + 5) * 2.
    assert fan[1].total_revenue == Decimal("40.00")
    assert (right[7].total_customers, right[7].total_orders, right[7].total_revenue) == (0, 0, Decimal("0.00"))


def test_articles_follow_their_product(shop):
    s1 = tenancy.scope_dataset(shop, 1)
    s2 = tenancy.scope_dataset(shop, 2)
    assert sorted(r.id for r in s1["articles"].collect()) == [100, 101]
    assert sorted(r.id for r in s2["articles"].collect()) == [200]
    assert [r.id for r in s1["stock"].collect()] == [1]


def test_foreign_brand_blanks_the_name(shop):
    rows = {r.id: r.label_name for r in reports.product_listing(shop["products"], shop["brands"], 1, 10).collect()}
    assert rows == {10: None, 11: "B1"}


def test_cross_tenant_line(shop):
    kept = tenancy.scope_order_positions(shop, 1)
    assert sorted(r.id for r in kept.collect()) == [1, 2]
    scoped = reports.consistency_scoped(shop, 1).first()
    assert scoped.total_order_positions == 1
    audit = reports.consistency_audit(shop["order_positions"], shop["shop_orders"], shop["articles"]).first()
    assert (audit.sample_size, audit.consistent, audit.inconsistent) == (2, 1, 1)


def test_null_customer_address_is_nobodys(shop):
    for t in (1, 2):
        assert 2 not in [r.id for r in tenancy.scope_address(shop, t).collect()]
    bad = quality.check_foreign_keys(shop).where("constraint_name = 'addresses.customerid'").collect()
    assert bad == []


@pytest.mark.parametrize("setting", [None, "", "x", "99"])
def test_bad_setting_hides_everything(shop, setting):
    rows = {r.table_name: r.visible_rows for r in reports.scope_no_context(shop, (setting,)).collect()}
    assert all(rows[t] == 0 for t in model.PROTECTED_TABLES)
    assert rows["tenants"] == 3 and rows["colors"] == 1 and rows["sizes"] == 1


def test_strict_setting_raises():
    with pytest.raises(tenancy.TenantContextError):
        tenancy.parse_setting("", strict=True)
    assert tenancy.parse_setting("12") == 12


def test_null_last_name_sorts_last(shop):
    rows = reports.customer_listing(shop["shoppers"], 1, 10).collect()
    assert [r.id for r in rows] == [2, 1]
    sample = {r.id: r.name for r in reports.entity_sample(shop["products"], shop["shoppers"], 1).where("type = 'customer'").collect()}
    assert sample == {1: None, 2: "Bob Zed"}


def test_write_check_rejects_foreign_address(spark, shop):
    visible = tenancy.scope_direct(shop["shoppers"], 1)
    ok, bad = tenancy.write_check(visible, shop["addresses"], "customerid")
    assert sorted(r.id for r in ok.collect()) == [1]
    assert sorted(r.id for r in bad.collect()) == [2, 3]


def test_scopes_are_disjoint_and_cover_owned_rows(spark, sf001):
    ds = load_dataset(spark, sf001)
    tenant_ids = [r.id for r in ds["tenants"].collect()]
    for name in model.PROTECTED_TABLES:
        scoped = [tenancy.scope_dataset(ds, t)[name].select("id", F.lit(t).alias("t")) for t in tenant_ids]
        union = scoped[0]
        for s in scoped[1:]:
            union = union.unionByName(s)
        owned = tenancy.owner_columns(ds)[name].where(F.col("_owner").isin(tenant_ids))
        assert union.count() == owned.count(), name
        assert union.select("id").distinct().count() == owned.select("id").distinct().count(), name


def test_delete_only_visible_rows(shop):
    from tenantry.operators import changes

    kept, gone = changes.delete_scoped(shop, "articles", F.col("id") >= 100, 1)
    assert sorted(r.id for r in gone.collect()) == [100, 101]
    assert sorted(r.id for r in kept.collect()) == [200, 300]
