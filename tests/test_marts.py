"""Tables for outside readers against reference SQL, and the laws of what is written."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tenantry.plans import marts
from tenantry.sources.tables import read_published, read_table


def test_sales_are_stored_by_month(spark, odd, tmp_path):
    rows = marts.sales_mart(spark, odd, str(tmp_path))
    months = {d for d in os.listdir(tmp_path / "sales.parquet") if d.startswith("month=")}
    assert len(months) == rows.select(F.trunc("ordered", "month")).distinct().count() > 12
    lost = spark.read.parquet(f"{tmp_path}/unmatched.parquet").first()
    known = read_table(spark, odd, "shop_orders").select(F.col("id").alias("orderid")).distinct()
    assert lost.no_order == read_table(spark, odd, "order_positions").select("id", "orderid").distinct().join(known, "orderid", "left_anti").count() > 0
    assert lost.no_article <= lost.no_product


def test_merging_again_merges_nothing(spark, odd, tmp_path):
    first = marts.merge_duplicate_shoppers(spark, odd, str(tmp_path))
    assert first.agg(F.sum("merged")).first()[0] == read_table(spark, odd, "shoppers").count()
    written = read_published(spark, str(tmp_path))
    assert written["merged_into"].count() == first.agg(F.sum(F.col("merged") - 1)).first()[0] > 0
    again = marts.merge_duplicate_shoppers(spark, str(tmp_path))
    assert again.where("merged > 1").count() == 0 and again.count() == first.count()
