"""Report and scoping jobs against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest
from tenantry.plans import reports as jobs


def test_listings_for_all_tenants_match_single_tenant(spark, sf001):
    from conftest import normalise
    from tenantry.operators import reports
    from tenantry.sources.tables import load_dataset

    ds = load_dataset(spark, sf001)
    every_c = reports.customer_listings(ds["shoppers"], 10)
    every_o = reports.recent_orders_all(ds["shop_orders"], ds["shoppers"], 10)
    every_p = reports.product_listings(ds["products"], ds["brands"], 10)
    for t in [r.id for r in ds["tenants"].collect()]:
        one = reports.customer_listing(ds["shoppers"], t, 10)
        assert normalise(every_c.where(f"tenant_id = {t}").select(*one.columns).collect()) == normalise(one.collect())
        one = reports.recent_orders(ds["shop_orders"], ds["shoppers"], t, 10)
        assert normalise(every_o.where(f"tenant_id = {t}").select(*one.columns).collect()) == normalise(one.collect())
        one = reports.product_listing(ds["products"], ds["brands"], t, 10)
        assert normalise(every_p.where(f"tenant_id = {t}").select(*one.columns).collect()) == normalise(one.collect())
