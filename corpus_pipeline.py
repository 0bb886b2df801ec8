"""From raw documents to token ids: filter, dedup, decontaminate, mix and encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenantry.llm import decontamination, jaccard_join, mixing, quality, shards, tables

#: Each stage takes (spark, docs, folder) and returns the documents it keeps; the last describes the encoded ones.
STAGES = [
    ("quality", quality.keep_good),
    ("near duplicates", jaccard_join.keep_one),
    ("decontamination", decontamination.keep_clean),
    ("mixing", mixing.mix),
    ("token ids", shards.encode_table),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``, each reading what the one before has written."""
    docs = tables.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = tables.stored(stage(spark, docs, folder), f"pipeline/{name.replace(' ', '-')}")
    return docs
