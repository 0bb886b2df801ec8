"""Chat formatting: drop logged snapshots of longer conversations, then render the rest.

A chat log often stores a conversation again after every turn. The hash of a
conversation's first n turns is the exclusive-or of one hash per turn, salted
with the turn's place, so a running window gives the hashes of all prefixes. A
conversation whose whole hash is a prefix hash of a longer one is a snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantry.llm import tables

#: How a turn is written: role, then text.
TURN = "<|%s|>\n%s\n<|end|>\n"


def prefixes(turns: DataFrame) -> DataFrame:
    """(conv_id, place, role, text, prefix): turns in order, each with the hash of the conversation up to it.

    Turns are numbered by their order, so gaps in ``turn`` do not matter, and a
    turn logged twice (same conversation, number, role and text) counts once.
    Rows without a conversation id are left out; a null role or text is kept
    apart from an empty one.
    """
    rows = turns.where(F.col("conv_id").isNotNull()).select("conv_id", "turn", "role", "text").distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("place", F.row_number().over(order))
    said = [F.col("place"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    up_to = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    halves = [F.bit_xor(F.xxhash64(F.lit(salt), *said)).over(up_to).alias(name) for salt, name in ((1, "a"), (2, "b"))]
    return placed.select("conv_id", "place", "role", "text", F.struct(*halves).alias("prefix"))


def maximal(hashed: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies): conversations that no longer conversation starts with.

    Of equal conversations the smallest id stays. Both sides of the anti-join
    hold each prefix once, so a first turn that opens a third of all
    conversations is one row there.
    """
    ends = hashed.groupBy("conv_id").agg(F.max_by("prefix", "place").alias("prefix"), F.max("place").alias("n_turns"))
    whole = ends.groupBy("n_turns", "prefix").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    last = F.max("place").over(Window.partitionBy("conv_id"))
    inner = hashed.select("place", "prefix", last.alias("_last")).where(F.col("place") < F.col("_last"))
    inner = inner.select(F.col("place").alias("n_turns"), "prefix").distinct()
    return whole.join(inner, ["n_turns", "prefix"], "left_anti").select("conv_id", "n_turns", "n_copies")


def render(hashed: DataFrame, kept: DataFrame) -> DataFrame:
    """(conv_id, n_turns, n_copies, text): the kept conversations, each as one text."""
    turn = F.format_string(TURN, F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")))
    spoken = hashed.select("conv_id", "place", turn.alias("said")).join(kept, "conv_id")
    grouped = spoken.groupBy("conv_id", "n_turns", "n_copies").agg(F.sort_array(F.collect_list(F.struct("place", "said"))).alias("t"))
    return grouped.select("conv_id", "n_turns", "n_copies", F.array_join(F.col("t.said"), "").alias("text"))


def formatted_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Every maximal conversation as one text in chat format."""
    hashed = tables.stored(prefixes(tables.read(spark, folder, "conversations")), "chats")
    return render(hashed, maximal(hashed))
