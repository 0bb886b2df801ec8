"""Change jobs against reference SQL and brute-force versions, and their laws."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conftest import assert_same, duck, normalise
from tenantry.operators import changes, graph, masking
from tenantry.plans import changes as jobs
from tenantry.plans import changes_sql as sql
from tenantry.sources.tables import load_dataset, read_published, read_table

CASES = [
    ("update_from", jobs.update_from, sql.UPDATE_FROM),
    ("order_total_repair", jobs.order_total_repair, sql.ORDER_TOTAL_REPAIR),
    ("scope_write_check", jobs.scope_write_check, sql.SCOPE_WRITE_CHECK),
    ("scope_update_delete", jobs.scope_update_delete, sql.SCOPE_UPDATE_DELETE),
    ("tenant_purge", jobs.tenant_purge, sql.TENANT_PURGE),
    ("tenant_order_retention", jobs.tenant_order_retention, sql.TENANT_ORDER_RETENTION),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, name, job, query, folder_name, sf001, odd):
    folder = sf001 if folder_name == "sf0.01" else odd
    assert_same(job(spark, folder), duck(folder), query)


def test_append_with_defaults_then_rerun(spark, odd):
    now = dt.datetime(2025, 1, 2, 3, 4, 5)
    out = tempfile.mkdtemp(prefix="append-")
    appended = jobs.append_with_defaults(spark, odd, now=now, out_dir=out).collect()
    con = duck(odd)
    lacking = sorted(r[0] for r in con.execute("SELECT id FROM articles WHERE id NOT IN (SELECT articleid FROM stock WHERE articleid IS NOT NULL)").fetchall())
    last = con.execute("SELECT max(id) FROM stock").fetchall()[0][0]
    got = sorted((r["id"], r["articleid"], r["count"], r["updated"]) for r in appended)
    assert got == [(last + 1 + i, a, 0, None) for i, a in enumerate(lacking)]
    assert {r.created for r in appended} == {now}
    # A rerun on the new snapshot appends nothing.
    stock2 = spark.read.parquet(out + "/stock.parquet")
    again = changes.missing_stock_rows(read_table(spark, odd, "articles"), stock2, now)
    assert again.count() == 0


def test_write_check_fails_by_default(spark, sf001):
    ds = load_dataset(spark, sf001, ["addresses", "shoppers"])
    visible = ds["shoppers"].where("tenant_id = 1")
    with pytest.raises(changes.WriteRejected):
        changes.check_writes(visible, ds["addresses"], "customerid")
    ok, bad = changes.check_writes(visible, ds["addresses"], "customerid", fail=False)
    assert ok.count() + bad.count() == ds["addresses"].count()


def _bfs(shoppers, addresses, orders, lines, roots):
    sets = {"shoppers": {}, "addresses": {}}
    s_ref = {r.id: r.currentaddressid for r in shoppers}
    a_ref = {r.id: r.customerid for r in addresses}
    frontier = [("shoppers", r) for r in roots if r in s_ref]
    for t, i in frontier:
        sets[t][i] = 0
    depth = 0
    while frontier:
        depth += 1
        nxt = []
        ids_s = {i for t, i in frontier if t == "shoppers"}
        ids_a = {i for t, i in frontier if t == "addresses"}
        for a, c in a_ref.items():
            if c in ids_s and a not in sets["addresses"]:
                sets["addresses"][a] = depth
                nxt.append(("addresses", a))
        for s, a in s_ref.items():
            if a in ids_a and s not in sets["shoppers"]:
                sets["shoppers"][s] = depth
                nxt.append(("shoppers", s))
        frontier = nxt
    out = [(t, i, d) for t in sets for i, d in sets[t].items()]
    od = {}
    for o in orders:
        ds_ = [sets["shoppers"].get(o.customerid), sets["addresses"].get(o.shippingaddressid)]
        ds_ = [d for d in ds_ if d is not None]
        if ds_:
            od[o.id] = min(ds_) + 1
    out += [("shop_orders", i, d) for i, d in od.items()]
    seen = set()
    for line in lines:
        if line.orderid in od and line.id not in seen:
            seen.add(line.id)
            out.append(("order_positions", line.id, od[line.orderid] + 1))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_delete_closure_matches_bfs(spark, folder_name, sf001, odd):
    folder = sf001 if folder_name == "sf0.01" else odd
    ds = load_dataset(spark, folder, ["shoppers", "addresses", "shop_orders", "order_positions"])
    want = _bfs(ds["shoppers"].collect(), ds["addresses"].collect(), ds["shop_orders"].collect(), ds["order_positions"].collect(), [102])
    got = jobs.delete_closure(spark, folder).collect()
    assert normalise(got) == normalise(want)


def _clusters(shoppers, addresses):
    parent = {r.id: r.id for r in shoppers}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    def norm(v):
        return v.strip().lower() if v is not None else None

    by_key = {}
    for r in shoppers:
        e = norm(r.email)
        if e:
            by_key.setdefault(("e", e), []).append(r.id)
    for a in addresses:
        if a.customerid in parent and norm(a.address1) is not None and norm(a.zip) is not None:
            by_key.setdefault(("a", norm(a.address1), norm(a.zip)), []).append(a.customerid)
    for ids in by_key.values():
        for i in ids[1:]:
            union(ids[0], i)
    roots = {i: find(i) for i in parent}
    size = {}
    for r in roots.values():
        size[r] = size.get(r, 0) + 1
    return [(i, r, size[r]) for i, r in roots.items()]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, folder_name, sf001, odd):
    folder = sf001 if folder_name == "sf0.01" else odd
    ds = load_dataset(spark, folder, ["shoppers", "addresses"])
    want = _clusters(ds["shoppers"].collect(), ds["addresses"].collect())
    got = jobs.shopper_identity_clusters(spark, folder).collect()
    assert normalise(got) == normalise(want)


def test_purged_rows_are_not_in_the_new_snapshot(spark, sf0001, tmp_path):
    from tenantry.sources.tables import load_dataset

    jobs.tenant_purge(spark, sf0001, t=2, out_dir=str(tmp_path / "new")).collect()
    before, after = load_dataset(spark, sf0001, ["shoppers"])["shoppers"], load_dataset(spark, str(tmp_path / "new"), ["shoppers"])["shoppers"]
    gone = before.where("tenant_id = 2").count()
    assert gone and after.where("tenant_id = 2").count() == 0
    assert after.count() == before.count() - gone


def test_batch_with_rejected_rows_is_written_only_in_part(spark, sf0001, tmp_path):
    with pytest.raises(changes.WriteRejected):
        jobs.scope_write_check(spark, sf0001, out_dir=str(tmp_path / "all"))
    assert not (tmp_path / "all").exists()
    flags = jobs.scope_write_check(spark, sf0001, out_dir=str(tmp_path / "some"), partial=True).collect()
    for name, accepted in (("addresses", True), ("rejected", False)):
        assert read_table(spark, str(tmp_path / "some"), name).count() == sum(r.accepted == accepted for r in flags)


def test_retention_touches_only_old_orders_of_the_tenant(spark, odd, tmp_path):
    out = str(tmp_path / "first")
    gone = {(r.table_name, r.id) for r in jobs.tenant_order_retention(spark, odd, out_dir=out).collect()}
    new = read_published(spark, out)
    for name in ("shop_orders", "order_positions"):
        before = read_table(spark, odd, name).collect()
        assert Counter(map(str, new[name].collect())) == Counter(str(r) for r in before if (name, r.id) not in gone)
    assert new["order_positions"].join(spark.createDataFrame([(i,) for n, i in gone if n == "shop_orders"], "orderid long"), "orderid").count() == 0
    # A second run on the result, an unknown tenant and none at all delete nothing.
    assert jobs.tenant_order_retention(spark, out).count() == 0
    assert jobs.tenant_order_retention(spark, odd, t=99).count() == jobs.tenant_order_retention(spark, odd, t=None).count() == 0
    broken = str(tmp_path / "broken")
    spark.range(1).write.parquet(f"{broken}/order_positions.parquet")
    with pytest.raises(AnalysisException):
        jobs.tenant_order_retention(spark, odd, out_dir=broken)
    with pytest.raises(AnalysisException):
        read_published(spark, broken)


def test_masked_copy_laws(spark, odd, tmp_path):
    out = str(tmp_path)
    jobs.masked_test_copy(spark, odd, "one", out)
    masked = read_published(spark, out)
    other = {r.id: r for r in jobs.masked_test_copy(spark, odd, "two").collect()}
    by_value: dict = {}
    for table, columns in {"shoppers": ["firstname", "lastname", "email"], "addresses": ["firstname", "lastname", "address1", "address2"]}.items():
        before = {r.id: r for r in read_table(spark, odd, table).collect()}
        after = {r.id: r for r in masked[table].collect()}
        assert before.keys() == after.keys()
        for column in columns:
            plain = {i: None if r[column] is None else r[column].strip().lower() for i, r in before.items()}
            found = {(plain[i], r[column]) for i, r in after.items()}
            assert len({a for a, _ in found}) == len({b for _, b in found}) == len(found)
            assert all((a is None) == (b is None) for a, b in found)
            assert not {b.lower() for _, b in found if b} & set(plain.values())
            # Names of shoppers and addresses are replaced alike.
            for a, b in found:
                assert by_value.setdefault((column, a), b) == b
        for column in set(before[next(iter(before))].asDict()) - {*columns, "dateofbirth"}:
            assert all(before[i][column] == r[column] for i, r in after.items())
        if table == "shoppers":
            assert all(r.dateofbirth == (before[i].dateofbirth and before[i].dateofbirth.replace(month=1, day=1)) for i, r in after.items())
            assert all(r.email is None or r.email.count("@") == 1 for r in after.values())
            assert all(r.firstname is None or r.firstname != other[i].firstname for i, r in after.items())


def test_masking_does_not_depend_on_other_rows(spark, odd):
    shoppers = read_table(spark, odd, "shoppers")
    some = {tuple(r) for r in masked_names(shoppers.where("id % 3 = 0").repartition(7))}
    assert some <= {tuple(r) for r in masked_names(shoppers)}


def masked_names(shoppers):
    return masking.masked_shoppers(shoppers, "s").select("id", "firstname", "lastname", "email").collect()


def test_closure_of_a_root_without_a_shopper(spark):
    # Made-up rows that name shopper 999, who is not stored.
    shoppers = spark.createDataFrame([(1, 10), (2, None)], "id long, currentaddressid long")
    addresses = spark.createDataFrame([(10, 999), (11, 2)], "id long, customerid long")
    orders = spark.createDataFrame([(100, 999, None), (101, 2, 11), (102, 1, None)], "id long, customerid long, shippingaddressid long")
    lines = spark.createDataFrame([(7, 100), (8, 101), (9, 102)], "id long, orderid long")
    got = {(r.table_name, r.id, r.depth) for r in graph.delete_closure(shoppers, addresses, orders, lines, [999]).collect()}
    assert got == {("addresses", 10, 1), ("shoppers", 1, 2), ("shop_orders", 100, 1), ("shop_orders", 102, 3), ("order_positions", 7, 2), ("order_positions", 9, 4)}
