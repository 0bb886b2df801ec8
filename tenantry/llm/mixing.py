"""Mixing sources to target weights by repeating whole documents.

Each source gets a target number of words from its weight. Its repetition rate
is target over size: every document is emitted floor(rate) times, and once more
with a probability equal to the fraction, drawn from a seeded hash of its id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantry.functions import draws, joins
from tenantry.llm import tables

WEIGHTS = (3.0, 1.0, 2.0)
#: Words of the mix over words of the input, and the most a source may be repeated.
TOTAL = 1.5
MOST = 2.0
SEED = 11


def word_count(text: str | Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(
    sized: DataFrame, source: str = "source", size: str = "size", weights: Sequence[float] = WEIGHTS, total: float = TOTAL, most: float = MOST
) -> DataFrame:
    """(source, source_size, target, rate): the words each source gives to the mix.

    Sources take the weights in turn, in code-point order with null last. They
    share ``total`` times all words by weight, but none gives more than ``most``
    times its own; the others share the excess by weight. So every target is
    min(most * size, weight * level) with one common level. Sorted by the level
    at which each source is full, the level is the largest one found by taking
    the sources before a row as full and all others as open.
    """
    sizes = sized.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    weighed = sizes.withColumn("_weight", weight).withColumn("_most", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_ = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    level = F.max("_level").over(every)
    return (
        weighed.withColumn("_level", (F.lit(float(total)) * F.sum("source_size").over(every) - full) / open_)
        .withColumn("target", F.least("_most", F.col("_weight") * level))
        .select("source", "source_size", "target", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    )


def copies(rate: Column, key: Column, seed: int = SEED) -> Column:
    """How often the document with this key is emitted; the same on every run."""
    whole = F.floor(rate)
    return (whole + (draws.uniform(seed, "mix", key) < rate - whole).cast("int")).cast("int")


def with_copies(docs: DataFrame, sized: DataFrame, key: str = "doc_id", source: str = "source") -> DataFrame:
    """``docs`` with ``_source_size``, ``_target`` and ``_copies``, from the (source, size) rows in ``sized``.

    The table of sources is broadcast when it is small; documents stay where they are.
    """
    plan = tables.stored(targets(sized), "mixing")
    plan = plan.select(F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"), F.col("rate").alias("_rate"))
    joined = docs.join(joins.small(plan), docs[source].eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("_copies", copies(F.col("_rate"), docs[key])).drop("_source", "_rate")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words every document gives to the mix of all sources.

    Null and empty texts have no words and give none, and so does a source
    without words.
    """
    docs = tables.read(spark, folder, "documents")
    sized = tables.stored(docs.select("doc_id", "source", word_count("text").alias("size")), "mixing")
    mixed = with_copies(sized, sized)
    taken = F.col("size") * F.col("_copies")
    return mixed.select("doc_id", "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"), taken.alias("taken"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the mix, each repeated as often as it was drawn, with all their columns."""
    sized = docs.select("source", word_count("text").alias("size"))
    drawn = with_copies(docs, sized).where(F.col("_copies") > 0)
    return drawn.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).drop("_copy", "_copies", "_source_size", "_target")
