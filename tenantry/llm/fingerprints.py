"""Document fingerprints: bottom-k sketches of word-shingle hashes.

A fingerprint is the ascending list of the k smallest distinct hashes of a
text's shingles. The sketch of a union is the k smallest of both sketches, so
sketches merge across parts, and two of them estimate how much their texts
resemble or contain each other. Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantry.functions import joins, keys
from tenantry.llm import tables

SHINGLE_WORDS = 5
SIZE = 128
#: Rows per ordered bucket when each document meets its successor.
NEIGHBOUR_ROWS = 4_000
_SPACE = r"[\x20\x09-\x0D]+"


def with_fingerprint(df: DataFrame, text: str, name: str, width: int = SHINGLE_WORDS, size: int = SIZE) -> DataFrame:
    """Add the fingerprint of column ``text`` as an array of hashes.

    A text of fewer than ``width`` words has one shingle, all its words; a null
    or empty text has an empty fingerprint.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")
    hashed = df.withColumn("_words", F.transform(words, lambda w: F.xxhash64(w)))
    at = F.sequence(F.lit(0), F.size("_words") - width)
    many = F.transform(at, lambda i: F.xxhash64(*[F.get("_words", i + j) for j in range(width)]))
    one = F.array(F.xxhash64("_words"))
    none = F.array().cast("array<bigint>")
    shingles = F.when(F.size("_words") >= width, many).when(F.size("_words") > 0, one).otherwise(none)
    return hashed.withColumn(name, F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)).drop("_words")


def merge(parts: DataFrame, key: str, fingerprint: str, size: int = SIZE) -> DataFrame:
    """(key, fingerprint) of whole documents from the fingerprints of their parts.

    Each task keeps only its ``size`` smallest hashes of a key before the
    shuffle, so a key with very many parts costs no more than any other.
    """
    hashes = parts.select(F.col(key), F.explode(fingerprint).alias("_hash"))
    smallest = Window.partitionBy(key).orderBy("_hash")
    top = hashes.withColumn("_rank", F.dense_rank().over(smallest)).where(F.col("_rank") <= size)
    merged = top.groupBy(key).agg(F.sort_array(F.collect_set("_hash")).alias(fingerprint))
    return parts.select(key).distinct().join(merged, key, "left").withColumn(
        fingerprint, F.coalesce(fingerprint, F.array().cast("array<bigint>"))
    )


def _union(a: Column, b: Column, size: int) -> Column:
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the fingerprint is not full."""
    share = (F.element_at(a, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of both texts that they have in common; 1 for two empty texts."""
    union = _union(a, b, size)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(shared / F.size(union))


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 for an empty first text."""
    shared = resemblance(a, b, size) * distinct_shingles(_union(a, b, size), size)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a: Column) -> Column:
    """A fingerprint as one string: 16 hexadecimal digits per hash."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def in_order_buckets(df: DataFrame, key: str, rows: int = NEIGHBOUR_ROWS) -> DataFrame:
    """Add ``bucket`` and ``tail``, so that a row and its successor by ``key`` share a bucket.

    Rows are dealt to buckets in key order. The first rows of each bucket also
    appear, with ``tail`` true, at the end of the bucket before; those of the
    first bucket appear at the end of the last one.
    """
    dealt = keys.ordered_buckets(df, key, rows, "bucket")
    heads = dealt.groupBy("bucket").agg(F.min(key).alias("_head"))
    spans = heads.groupBy(keys.bucket_range("bucket").alias("_range")).agg(F.max("bucket").alias("_last"))
    overall = Window.orderBy("_range")
    spans = spans.select("_range", F.coalesce(F.lag("_last").over(overall), F.max("_last").over(Window.partitionBy())).alias("_before"))
    within = Window.partitionBy("_r").orderBy("bucket")
    linked = heads.withColumn("_r", keys.bucket_range("bucket")).withColumn("_previous", F.lag("bucket").over(within))
    linked = linked.join(F.broadcast(spans), F.col("_r") == F.col("_range"))
    linked = linked.select(F.col("bucket").alias("_of"), "_head", F.coalesce("_previous", "_before").alias("_previous"))
    found = dealt.join(joins.small(linked), dealt["bucket"].eqNullSafe(linked["_of"]) & dealt[key].eqNullSafe(linked["_head"]), "left")
    own = F.struct(F.col("bucket").alias("bucket"), F.lit(False).alias("tail"))
    copy = F.struct(F.col("_previous").alias("bucket"), F.lit(True).alias("tail"))
    places = F.when(F.col("_previous").isNull(), F.array(own)).otherwise(F.array(own, copy))
    return found.withColumn("_place", F.explode(places)).drop("bucket", "_of", "_head", "_previous").select("*", "_place.*").drop("_place")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint every document, and again after replacing its last quarter by the start of the next one.

    The next document is the one with the next larger id; the last is followed
    by the first. ``near_edited`` and ``near_next`` estimate how much a
    document resembles its edited text and the next document. Null texts count
    as empty; rows that repeat an id follow each other by their text.
    """
    docs = tables.read(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    placed = with_fingerprint(in_order_buckets(docs, "doc_id").repartition("bucket"), "text", "own")
    order = Window.partitionBy("bucket").orderBy("tail", "doc_id", "text")
    n = F.char_length("text").cast("long")
    paired = placed.withColumn("next", F.lead(F.struct("text", "own")).over(order)).where(~F.col("tail"))
    start = F.expr("substring(next.text, 1, cast(floor(char_length(text) / 4) as int))")
    kept = F.expr("substring(text, 1, char_length(text) - cast(floor(char_length(text) / 4) as int))")
    edited = with_fingerprint(paired.withColumn("edited", F.concat(kept, start)), "edited", "changed")
    return edited.select(
        "doc_id",
        n.alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        resemblance(F.col("own"), F.col("changed")).alias("near_edited"),
        resemblance(F.col("own"), F.col("next.own")).alias("near_next"),
        distinct_shingles(F.col("own")).alias("n_shingles"),
    )
