"""Seeding tables from literal rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tenantry import model
from tenantry.sources import seed


def test_seed_types_defaults_and_ids(spark):
    now = dt.datetime(2024, 1, 1, 12, 0)
    # Made-up tenants; the second has no id and gets the next one.
    t = seed.seed_table(spark, "tenants", [(3, "Acme", "acme"), (None, "Beta", "beta")], ["id", "name", "slug"], now=now)
    rows = sorted(t.collect(), key=lambda r: r.id)
    assert t.schema == model.SCHEMAS["tenants"]
    assert [(r.id, r.name, r.active, r.created) for r in rows] == [(3, "Acme", True, now), (4, "Beta", True, now)]
    assert all(r.key for r in rows) and rows[0].key != rows[1].key


def test_seed_rejects_wrong_field_count(spark):
    # A made-up address row with one field too many.
    with pytest.raises(seed.SeedRowError):
        seed.seed_table(spark, "addresses", [(1, 2, None, "Doe", "1 Road", None, "Town", "123", "extra")],
                        ["id", "customerid", "firstname", "lastname", "address1", "address2", "city", "zip"])


def test_seed_sizes_with_ranges(spark):
    sizes = seed.seed_table(spark, "sizes", [(1, "unisex", "Apparel", "S", (7, 8), (1, 2), (3, 4))],
                            ["id", "gender", "category", "size", "size_us", "size_uk", "size_eu"])
    r = sizes.first()
    assert (r.size_us.lo, r.size_us.hi) == (7, 8)
    assert seed.seed_enum_check(sizes, "gender", model.GENDERS).count() == 0
