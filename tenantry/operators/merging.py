"""Merging shopper records that stand for the same customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantry.functions import joins

#: Columns that a merged shopper takes one by one from the first record that has a value.
FILLED = ["firstname", "lastname", "gender", "dateofbirth", "currentaddressid", "created", "updated"]


def same_customer(shoppers: DataFrame) -> DataFrame:
    """(id, kept): each shopper with the lowest id of its tenant's records that have the same email.

    Emails compare without surrounding white space and in lower case; a missing or
    empty one is like no other. An email that very many records share is split.
    """
    email = F.lower(F.regexp_replace("email", r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z", ""))
    keyed = shoppers.select("id", F.when(email != "", F.concat_ws("\u0000", F.coalesce(F.col("tenant_id").cast("string"), F.lit("")), email)).alias("_key"))
    lowest = keyed.where("_key IS NOT NULL").groupBy(F.col("_key").alias("_same")).agg(F.min("id").alias("_lowest"), F.count("*").alias("_n")).where("_n > 1")
    return joins.skew_safe_join(keyed, lowest, "_key", "_same", "left").select("id", F.coalesce("_lowest", "id").alias("kept"))


def merged_shoppers(shoppers: DataFrame, into: DataFrame) -> DataFrame:
    """One row per kept shopper with ``merged``, the number of records it stands for."""
    held = shoppers.join(into, "id")
    first = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in FILLED]
    own = [F.min_by(F.col(c), F.col("id")).alias(c) for c in ("email", "tenant_id")]
    return held.groupBy(F.col("kept").alias("id")).agg(F.count("*").alias("merged"), *first, *own)


def moved(rows: DataFrame, into: DataFrame) -> DataFrame:
    """``rows`` whose ``customerid`` names a merged shopper, now naming the kept one; the others as they are."""
    gone = into.where("id <> kept").select(F.col("id").alias("_old"), F.col("kept").alias("_new"))
    found = joins.skew_safe_join(rows, gone, "customerid", "_old", "left")
    return found.withColumn("customerid", F.coalesce("_new", "customerid")).select(*rows.columns)
