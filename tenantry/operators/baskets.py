"""Products bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantry.functions import joins

#: Products of one order that a task pairs with each other; larger orders are split.
ORDER_SLICE = 500


def bought_together(lines: DataFrame, articles: DataFrame, products: DataFrame, k: int = 5, order_slice: int = ORDER_SLICE) -> DataFrame:
    """For each product, the ``k`` products of its tenant that are in most orders with it.

    Lines collapse to one row per order and article before they meet the articles,
    and each pair is counted in one direction only. The products of a large order
    are dealt to slices, and each slice meets the whole order in a task of its own.
    """
    placed = lines.where("orderid IS NOT NULL AND articleid IS NOT NULL").select("orderid", "articleid").distinct()
    owned = products.where("tenant_id IS NOT NULL").select(F.col("id").alias("_pid"), "tenant_id")
    sold = articles.select(F.col("id").alias("_aid"), "productid").join(owned, F.col("productid") == F.col("_pid")).drop("_pid")
    held = joins.skew_safe_join(placed, sold, "articleid", "_aid").select("orderid", "tenant_id", "productid").distinct()
    basket = ["orderid", "tenant_id"]
    sizes = held.groupBy(*basket).agg(F.count("*").alias("_size")).where("_size > 1")
    held = held.join(sizes, basket).withColumn("_slices", F.ceil(F.col("_size") / order_slice))
    one = held.withColumn("_slice", F.pmod(F.xxhash64("productid"), F.col("_slices")))
    other = held.withColumn("_slice", F.explode(F.expr("sequence(0, _slices - 1)"))).withColumnRenamed("productid", "other")
    met = one.select(*basket, "_slice", "productid").join(other.select(*basket, "_slice", "other"), [*basket, "_slice"]).where("productid < other")
    counted = met.groupBy("productid", "other").agg(F.count("*").alias("orders_together"))
    both = F.explode(F.array(F.struct(F.col("productid").alias("a"), F.col("other").alias("b")), F.struct(F.col("other").alias("a"), F.col("productid").alias("b"))))
    pairs = counted.select("orders_together", both.alias("_pair")).select(F.col("_pair.a").alias("productid"), F.col("_pair.b").alias("other_productid"), "orders_together")
    best = Window.partitionBy("productid").orderBy(F.desc("orders_together"), "other_productid")
    return pairs.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).select("productid", "position", "other_productid", "orders_together")
