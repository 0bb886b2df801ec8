"""Reading the text tables and writing intermediate tables of the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry.session import stored, work_dir
from tenantry.sources import tables

__all__ = ["fold", "read", "stored", "work_dir"]


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return tables.read_table(spark, folder, name)


def fold(key: str | Column, folds: int) -> Column:
    """A stable fold number from the CRC-32 of the key's text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(key.cast("string")) % folds
