"""Customer cohorts: who orders again in the months after a first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenantry.functions.columns import utc_month


def retention(orders: DataFrame) -> DataFrame:
    """Customers of each tenant's monthly cohorts who order in each later month.

    Orders collapse to one row per tenant, customer and month before anything
    else, so neither repeated rows nor a customer with very many orders matter.
    """
    usable = orders.where("tenant_id IS NOT NULL AND customerid IS NOT NULL AND ordertimestamp IS NOT NULL")
    active = usable.select("tenant_id", "customerid", utc_month("ordertimestamp").alias("month")).distinct()
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("tenant_id", "customerid")))
    since = (12 * (F.year("month") - F.year("cohort")) + F.month("month") - F.month("cohort")).alias("months_since")
    counted = active.groupBy("tenant_id", "cohort", since).agg(F.count("*").alias("customers"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("tenant_id", "cohort"))
    return counted.select("tenant_id", "cohort", "months_since", size.alias("cohort_size"), "customers")
