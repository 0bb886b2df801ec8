"""Small column helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


#: Rows that one task gets when a table is dealt by a key, however large the table is.
ROWS_PER_TASK = 250_000


def task_count(df: DataFrame) -> int:
    """How many tasks the rows of ``df`` need; 1 when they are few."""
    tasks = -(-df.count() // ROWS_PER_TASK)
    return max(tasks, df.sparkSession.sparkContext.defaultParallelism) if tasks > 1 else 1


def dealt(df: DataFrame, key: str | list[str], tasks: int | None = None) -> DataFrame:
    """``df`` dealt by ``key``, one column or several, over ``tasks`` tasks, or as many as its rows need.

    What a later de-duplication, join or sum by ``key`` holds in memory then stays
    the same as tables grow. Few rows are left to Spark, which picks fewer tasks.
    """
    tasks = task_count(df) if tasks is None else tasks
    keys = [key] if isinstance(key, str) else key
    return df.repartition(tasks, *keys) if tasks > 1 else df.repartition(*keys)


def distinct_ids(df: DataFrame, *columns: str, tasks: int | None = None) -> DataFrame:
    """One row per id of a table whose repeated rows are identical copies.

    Only the given columns are kept, so the shuffle carries no more than needed.
    Copies are rare, so many rows are dealt by id before any of them is held in memory.
    """
    cols = list(dict.fromkeys(["id", *columns]))
    tasks = task_count(df) if tasks is None else tasks
    rows = df.select(*cols)
    return (dealt(rows, "id", tasks) if tasks > 1 else rows).dropDuplicates(["id"])


def distinct_lines_by_order(lines: DataFrame, *columns: str, tasks: int | None = None) -> DataFrame:
    """Order lines naming an order, one row per line id, hash-partitioned by order id.

    Copies of a line are identical and so share their order id. Partitioning by
    the order id first lets the de-duplication, and any later join or
    aggregation on the order, reuse that one shuffle of the largest table
    instead of shuffling once by line id and again by order id.
    """
    cols = list(dict.fromkeys(["id", "orderid", *columns]))
    tasks = task_count(lines) if tasks is None else tasks
    return dealt(lines.where(F.col("orderid").isNotNull()).select(*cols), "orderid", tasks).dropDuplicates(["orderid", "id"])


def orders_and_lines(orders: DataFrame, lines: DataFrame, order_columns: list[str], line_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Distinct orders, and distinct lines that name an order, dealt alike by order id, so that joining them shuffles neither again."""
    tasks = task_count(lines)
    return distinct_ids(orders, *order_columns, tasks=tasks), distinct_lines_by_order(lines, *line_columns, tasks=tasks)
