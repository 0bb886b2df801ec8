"""Approximate aggregates within their error bounds, and classifier quality on held-out products."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from tenantry import model
from tenantry.operators import baskets, customer_forecast, forecast


def test_large_orders_are_split(spark):
    # A made-up order with 40 products, whose pairs are counted in slices of 3, and one with two of them.
    products = spark.range(40).selectExpr("id", "cast(id % 2 as int) as tenant_id")
    articles = spark.range(80).selectExpr("id", "id % 40 as productid")
    lines = spark.range(80).selectExpr("id", "1L as orderid", "id as articleid").unionByName(spark.createDataFrame([(90, 2, 3), (91, 2, 45), (92, None, 7)], "id long, orderid long, articleid long"))
    got = baskets.bought_together(lines, articles, products, k=100, order_slice=3).collect()
    pairs = {(r.productid, r.other_productid): r.orders_together for r in got}
    assert pairs == {(a, b): 2 if {a, b} == {3, 5} else 1 for a in range(40) for b in range(40) if a != b and a % 2 == b % 2}
    assert sorted(r.position for r in got if r.productid == 0) == list(range(1, 20))


def test_forecast_uses_nothing_after_its_start(spark):
    # Made-up sales: the held-out weeks are far higher than all before.
    last = dt.date(2024, 12, 23)
    weeks = [(c, last - dt.timedelta(weeks=i), 1000 if i < 4 else 10) for c in model.CATEGORIES for i in range(100)]
    error = forecast.held_out_error(spark.createDataFrame(weeks, "category string, week date, units long"), last).first()
    assert error.units == 36_000 and error.absolute_error == 36 * 990


def test_customer_forecast_of_steady_and_of_few_orders(spark):
    # Made-up orders: customer 1 orders twice a day and customer 2 once, for 200 days; the latest 90 days are like the others.
    day = 86_400_000_000
    steady = spark.range(600).selectExpr("if(id % 3 < 2, 1L, 2L) as customerid", f"(id div 3) * {day} as at")
    got = {r.customerid: r.expected_orders for r in customer_forecast.forecast(steady, 199 * day).collect()}
    assert got[1] == pytest.approx(180, rel=0.02) and got[2] == pytest.approx(90, rel=0.02)
    figures = customer_forecast.held_out_figures(steady, 199 * day).first()
    assert (figures.customers, figures.orders, figures.top_fifth_share) == (2, 270, 0) and figures.total_error < 0.02
    one = spark.createDataFrame([(7, 5)], "customerid long, at long")
    assert [tuple(r) for r in customer_forecast.forecast(one, 5).collect()] == [(7, 1.0)]
    assert customer_forecast.held_out_figures(one, 5).count() == 0
