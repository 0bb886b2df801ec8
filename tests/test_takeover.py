"""Taking exported shops over, against plain Python versions on the same typed rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tenantry.operators.migration import MigrationGateError
from tenantry.plans import takeover
from tenantry.sources import dump
from tenantry.sources.tables import read_published, read_table

COPY = "COPY shop.{} ({}) FROM stdin;"


def exported(spark, folder: str) -> dict[str, dict[int, object]]:
    tables, _, _ = dump.restore(read_table(spark, folder, "dump_lines"))
    return {name: {r.id: r for r in tables[name].collect() if r.id is not None} for name in takeover.SHOP_DATA}


def made_up_shop(spark, folder, source: str, text: list[str], tables: list[str]) -> str:
    """A folder with made-up export lines beside tables of another folder."""
    rows = [("f.sql", i + 1, t) for i, t in enumerate(text)]
    spark.createDataFrame(rows, "file_name string, line_no long, line string").write.parquet(f"{folder}/dump_lines.parquet")
    for name in tables:
        (folder / f"{name}.parquet").symlink_to(os.path.join(source, f"{name}.parquet"))
    return str(folder)


#: Made-up exports: an address and an order of unknown customers, a row without an id, keys that name nothing.
ODD_SHOP = [
    COPY.format("customer", "id, firstname, currentaddressid"), "7\ta\t30", "5\tb\t99", "6\tc\t\\N", "\\N\td\t30", "x\te\t30", "\\.",
    COPY.format("address", "id, customerid"), "30\t7", "31\t8", "32\t\\N", "\\.",
    COPY.format('"order"', "id, customer, shippingaddressid, total"), "900\t5\t30\t$1.00", "800\t7\t31\t\\N", "801\t8\t30\t$2.00", "802\t\\N\t\\N\t\\N", "\\.",
    COPY.format("order_positions", "id, orderid, articleid, amount"), "2\t800\t-5\t1", "1\t900\t\\N\t2", "3\t801\t1\t1", "4\t12345\t1\t1", "\\.",
]


def test_onboarding_renumbers_all_keys(spark, sf001, tmp_path):
    now = dt.datetime(2025, 1, 1)
    got = {(r.table_name, r.old_id): (r.new_id, r.parent_id) for r in takeover.onboard_shop_as_tenant(spark, sf001, "Shop", now, f"{tmp_path}/new").collect()}
    old = exported(spark, sf001)
    old["addresses"] = {i: r for i, r in old["addresses"].items() if r.customerid in old["shoppers"]}
    old["shop_orders"] = {i: r for i, r in old["shop_orders"].items() if r.customerid in old["shoppers"]}
    old["order_positions"] = {i: r for i, r in old["order_positions"].items() if r.orderid in old["shop_orders"]}
    new = {}
    for name, rows in old.items():
        last = read_table(spark, sf001, name).agg(F.max("id")).first()[0]
        new[name] = {i: last + 1 + n for n, i in enumerate(sorted(rows))}
    parents = {"shoppers": ("currentaddressid", "addresses"), "addresses": ("customerid", "shoppers"), "shop_orders": ("customerid", "shoppers"), "order_positions": ("orderid", "shop_orders")}
    want = {(name, i): (new[name][i], new[parent].get(r[column])) for name, (column, parent) in parents.items() for i, r in old[name].items()}
    assert got == want and len(want) > 400

    written = read_published(spark, f"{tmp_path}/new")
    tenant = read_table(spark, sf001, "tenants").agg(F.max("id")).first()[0] + 1
    assert [(r.id, r.name, r.created) for r in written["tenants"].collect()] == [(tenant, "Shop", now)]
    for r in written["shop_orders"].collect():
        before = old["shop_orders"][r.old_id]
        assert (r.tenant_id, r.total, r.shippingaddressid) == (tenant, before.total, new["addresses"].get(before.shippingaddressid))
    assert {r.tenant_id for r in written["shoppers"].collect()} == {tenant}


def test_onboarding_leaves_rows_out_with_a_reason(spark, sf0001, tmp_path):
    folder = made_up_shop(spark, tmp_path, sf0001, ODD_SHOP, ["tenants", *takeover.SHOP_DATA])
    got = {(r.table_name, r.old_id) for r in takeover.onboard_shop_as_tenant(spark, folder, out_dir=f"{folder}/new").collect()}
    assert got == {("shoppers", 5), ("shoppers", 6), ("shoppers", 7), ("addresses", 30), ("shop_orders", 800), ("shop_orders", 900), ("order_positions", 1), ("order_positions", 2)}
    written = read_published(spark, f"{folder}/new")
    assert {r.old_id: r.currentaddressid is None for r in written["shoppers"].collect()} == {5: True, 6: True, 7: False}
    assert {r.old_id: r.shippingaddressid is None for r in written["shop_orders"].collect()} == {800: True, 900: False}
    reasons = sorted((r.table_name, r.line_no, r.reason) for r in written["left_out"].collect())
    assert reasons == [
        ("addresses", 10, "no customer"), ("addresses", 11, "no customer"), ("customer", 6, "bad id"), ("order_positions", 22, "no order"),
        ("order_positions", 23, "no order"), ("shop_orders", 16, "no customer"), ("shop_orders", 17, "no customer"), ("shoppers", 5, "no id"),
    ]


def test_repeated_ids_write_nothing(spark, sf0001, tmp_path):
    text = [COPY.format("address", "id, customerid"), "1\t5", "1\t6", "\\."]
    folder = made_up_shop(spark, tmp_path, sf0001, text, ["tenants", "products", "articles", *takeover.SHOP_DATA])
    for job in (takeover.onboard_shop_as_tenant, takeover.restore_to_multi_tenant):
        with pytest.raises(ValueError, match="addresses 1"):
            job(spark, folder, out_dir=f"{folder}/new")
        assert not os.path.exists(f"{folder}/new")


@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_restored_shop_gets_tenants(spark, request, tmp_path, source):
    folder = request.getfixturevalue(source)
    got = {(r.table_name, r.id): r.tenant_id for r in takeover.restore_to_multi_tenant(spark, folder, f"{tmp_path}/new").collect()}
    old = exported(spark, folder)
    tenants = sorted(r.id for r in read_table(spark, folder, "tenants").collect())
    products = {r.id: r.tenant_id for r in read_table(spark, folder, "products").collect()}
    for n, i in enumerate(sorted(i for i, t in products.items() if t is None)):
        products[i] = n % 3 + 1
    articles = {r.id: products.get(r.productid) if r.tenant_id is None else r.tenant_id for r in read_table(spark, folder, "articles").collect()}
    owner = {i: tenants[n % len(tenants)] for n, i in enumerate(sorted(old["shoppers"]))}
    orders = {i: r for i, r in old["shop_orders"].items() if r.customerid in owner}
    met: dict = {}
    for r in old["order_positions"].values():
        if r.orderid in orders and articles.get(r.articleid) is not None:
            met.setdefault(r.orderid, set()).add(articles[r.articleid])
    moves: dict = {}
    for i, found in met.items():
        if len(found) > 1:
            moves.setdefault(orders[i].customerid, set()).update(found)
    owner |= {c: min(found) for c, found in moves.items()}
    want = {("customer", i): t for i, t in owner.items()} | {("orders", i): owner[r.customerid] for i, r in orders.items()}
    assert got == want and None not in want.values()

    written = read_published(spark, f"{tmp_path}/new")
    audit = written["consistency_audit"].first()
    pairs = [(owner[orders[r.orderid].customerid], articles[r.articleid]) for r in old["order_positions"].values() if r.orderid in orders and r.articleid in articles]
    assert audit.consistent == sum(a == b for a, b in pairs if b is not None)
    assert written["orders_aside"].count() == len(old["shop_orders"]) - len(orders)
    assert written["order_positions"].count() + written["lines_aside"].count() == len(old["order_positions"])
    assert sum(r["count"] for r in written["rows_per_tenant"].collect()) == len(want)


def test_a_failed_gate_publishes_nothing(spark, sf0001, tmp_path):
    folder = made_up_shop(spark, tmp_path, sf0001, ODD_SHOP, ["products", "articles"])
    read_table(spark, sf0001, "tenants").limit(0).write.parquet(f"{folder}/tenants.parquet")
    with pytest.raises(MigrationGateError):
        takeover.restore_to_multi_tenant(spark, folder, f"{folder}/new")
    assert not os.path.exists(f"{folder}/new")


def test_an_export_without_rows_gives_no_rows(spark, sf0001, tmp_path):
    folder = made_up_shop(spark, tmp_path, sf0001, ["-- empty"], ["tenants", "products", "articles", *takeover.SHOP_DATA])
    assert takeover.restore_to_multi_tenant(spark, folder).collect() == []
    assert takeover.onboard_shop_as_tenant(spark, folder).collect() == []


def test_a_broken_write_publishes_nothing(spark, sf0001, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/order_positions.parquet")
    with pytest.raises(AnalysisException):
        takeover.onboard_shop_as_tenant(spark, sf0001, out_dir=str(tmp_path))
    with pytest.raises(AnalysisException):
        read_published(spark, str(tmp_path))
