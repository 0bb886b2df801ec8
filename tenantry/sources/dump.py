"""Database text exports (``COPY ... FROM stdin`` blocks): scan, typed load, export.

An export file holds comment and ``SET`` lines, then blocks. A block starts
with ``COPY shop.<table> (<columns>) FROM stdin;``, holds one tab-separated row
per line, and ends with a line ``\\.``. ``\\N`` is NULL, and ``\\t``, ``\\n``,
``\\r``, ``\\\\`` are escaped tab, newline, carriage return and backslash.

Scanning is parallel over lines: only the few marker lines (headers and
terminators) are ordered per file, into a small table of blocks; every data line
then finds its block with an equi-join on (file, line-number bucket) and a range
condition, so no file is ever read by one task as a whole.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantry import model
from tenantry.functions import keys
from tenantry.functions.joins import small
from tenantry.session import checkpoint_root, work_dir
from tenantry.sources.tables import run_concurrently, table_path, write_tables

HEADER_PATTERN = r'^COPY shop\.("?)([^"\s(]+)\1 \(([^)]*)\) FROM stdin;$'
END_LINE = "\\."
NULL_FIELD = "\\N"
# Width of the line-number buckets used to join data lines to their blocks.
LINE_BUCKET = 1 << 16
_PLACEHOLDER = "\u0000"


def unescape(c: Column) -> Column:
    """Decode one field's backslash escapes, left to right.

    An escaped backslash is first parked on a NUL character (text exports
    cannot contain NUL), so ``\\\\t`` decodes to a backslash and a ``t``.
    """
    x = F.replace(c, F.lit("\\\\"), F.lit(_PLACEHOLDER))
    x = F.replace(x, F.lit("\\t"), F.lit("\t"))
    x = F.replace(x, F.lit("\\n"), F.lit("\n"))
    x = F.replace(x, F.lit("\\r"), F.lit("\r"))
    return F.replace(x, F.lit(_PLACEHOLDER), F.lit("\\"))


def escape(c: Column) -> Column:
    """Encode text for a data line: backslash first, then tab, newline, carriage return."""
    x = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    x = F.replace(x, F.lit("\t"), F.lit("\\t"))
    x = F.replace(x, F.lit("\n"), F.lit("\\n"))
    return F.replace(x, F.lit("\r"), F.lit("\\r"))


def decode_fields(line: Column) -> Column:
    """Split a data line on every tab (trailing empty fields kept) and decode each field."""
    return F.transform(
        F.split(line, "\t", -1), lambda f: F.when(f == F.lit(NULL_FIELD), F.lit(None).cast("string")).otherwise(unescape(f))
    )


def blocks(lines: DataFrame) -> DataFrame:
    """The blocks of every file: (file_name, start, end, table_name, columns).

    Only marker lines take part. A header opens a block when the marker before it
    in the same file is a terminator (or there is none); the block ends at the
    next terminator. A header-like line inside a block is data.
    """
    m = lines.where(F.col("line").rlike(HEADER_PATTERN) | (F.col("line") == F.lit(END_LINE))).select(
        "file_name",
        "line_no",
        (F.col("line") == F.lit(END_LINE)).alias("is_end"),
        F.regexp_extract("line", HEADER_PATTERN, 2).alias("table_name"),
        F.regexp_extract("line", HEADER_PATTERN, 3).alias("column_list"),
    )
    w = Window.partitionBy("file_name").orderBy("line_no")
    m = m.withColumn("_prev_end", F.lag("is_end").over(w)).withColumn(
        "_next_end", F.min(F.when(F.col("is_end"), F.col("line_no"))).over(w.rowsBetween(1, Window.unboundedFollowing))
    )
    heads = m.where(~F.col("is_end") & (F.col("_prev_end").isNull() | F.col("_prev_end")))
    cols = F.transform(F.split("column_list", ",\\s*"), lambda c: F.regexp_replace(F.trim(c), '"', ""))
    return heads.where(F.col("_next_end").isNotNull()).select(
        "file_name",
        F.col("line_no").alias("start"),
        F.col("_next_end").alias("end"),
        "table_name",
        cols.alias("columns"),
    )


def scan(lines: DataFrame) -> DataFrame:
    """Data rows of every block: (file_name, line_no, table_name, columns, fields).

    Blocks are spread over the line-number buckets they span; each data line
    joins the block of its own bucket whose range contains it. The blocks table
    has one row per block and bucket, broadcast when its size allows.
    """
    b = blocks(lines)
    spans = b.select(
        "*",
        F.explode(
            F.sequence(F.floor(F.col("start") / LINE_BUCKET), F.floor(F.col("end") / LINE_BUCKET))
        ).alias("_bucket"),
    )
    spans = small(spans)
    data = lines.withColumn("_bucket", F.floor(F.col("line_no") / LINE_BUCKET))
    j = data.join(
        spans,
        (data["file_name"] == spans["file_name"])
        & (data["_bucket"] == spans["_bucket"])
        & (data["line_no"] > spans["start"])
        & (data["line_no"] < spans["end"]),
    )
    return j.select(
        data["file_name"], data["line_no"], spans["table_name"], spans["columns"], decode_fields(data["line"]).alias("fields")
    )


def dump_scan(lines: DataFrame) -> DataFrame:
    return scan(lines).select("file_name", "line_no", "table_name", "fields")


# Typed conversion -------------------------------------------------------------------

INTEGER_RE = r"^-?[0-9]+\z"
MONEY_RE = r"^-?\$([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\.[0-9]{2}\z"
DECIMAL_RE = r"^-?[0-9]+(\.[0-9]+)?\z"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?[+-][0-9]{2}\z"
RANGE_RE = r"^\[(-?[0-9]+),(-?[0-9]+)\)\z"


def convert(raw: Column, dtype: T.DataType) -> Column:
    """Text of the export format to ``dtype``; NULL when the text does not convert."""
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType)):
        return F.when(raw.rlike(INTEGER_RE), raw.try_cast(dtype))
    if isinstance(dtype, T.DecimalType) and dtype.scale == 2 and dtype.precision == 19:
        digits = F.regexp_replace(raw, r"[$,]", "")
        return F.when(raw.rlike(MONEY_RE), digits.try_cast(dtype))
    if isinstance(dtype, T.DecimalType):
        return F.when(raw.rlike(DECIMAL_RE), raw.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        return F.when(raw == "t", F.lit(True)).when(raw == "f", F.lit(False))
    if isinstance(dtype, T.DateType):
        return F.when(raw.rlike(DATE_RE), F.try_to_date(raw, "yyyy-MM-dd"))
    if isinstance(dtype, T.TimestampType):
        return F.when(raw.rlike(TIMESTAMP_RE), F.try_to_timestamp(raw, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]x")))
    if isinstance(dtype, T.BinaryType):
        return F.when(raw.rlike(r"^\\x([0-9a-fA-F]{2})*\z"), F.unhex(F.substring(raw, 3, 1 << 30))).otherwise(F.encode(raw, "UTF-8"))
    if isinstance(dtype, T.StructType) and [f.name for f in dtype.fields] == ["lo", "hi"]:
        return F.when(
            raw.rlike(RANGE_RE),
            F.struct(
                F.regexp_extract(raw, RANGE_RE, 1).try_cast("int").alias("lo"),
                F.regexp_extract(raw, RANGE_RE, 2).try_cast("int").alias("hi"),
            ),
        )
    return raw.cast(dtype)


def target_table(export_name: str) -> str:
    """Our table for a name used in the exports (``order`` is ``shop_orders``)."""
    return model.EXPORT_NAMES.get(export_name, export_name)


def report_name(export_name: str) -> str:
    """The name a restore reports a block under; the source's ``order`` becomes ``orders``."""
    return "orders" if export_name == "order" else export_name


def converted(scanned: DataFrame, export_name: str, schema: T.StructType | None = None) -> DataFrame:
    """Rows of one exported table with every field converted to its column's type.

    Fields are matched to columns by the names in each block's header, so blocks
    may list their columns in any order; header names the exports spell
    differently (``customer`` for ``customerid``) are mapped. ``_count_ok`` says
    whether a row has as many fields as its header, and ``_bad`` names the
    columns whose text does not convert; those are NULL.
    """
    target = target_table(export_name)
    schema = schema or model.SCHEMAS[target]
    aliases = model.EXPORT_COLUMN_ALIASES.get(target, {})
    rows = scanned.where(F.col("table_name") == F.lit(export_name))
    names = F.transform("columns", lambda c: _alias_expr(c, aliases))
    rows = rows.withColumn("_count_ok", F.size("fields") == F.size("columns")).withColumn(
        "_m", F.when(F.col("_count_ok"), F.map_from_arrays(names, F.col("fields")))
    )
    values, failures = [], []
    for f in schema.fields:
        raw = F.col("_m").getItem(f.name)
        val = convert(raw, f.dataType)
        values.append(val.alias(f.name))
        failures.append(F.when(raw.isNotNull() & val.isNull(), F.lit(f.name)))
    return rows.select("file_name", "line_no", "fields", "_count_ok", *values, F.array_compact(F.array(*failures)).alias("_bad"))


def typed_rows(scanned: DataFrame, export_name: str, schema: T.StructType | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows of one exported table converted to the table's schema, and the rejects.

    A row is rejected when its field count differs from its header's, or a
    non-NULL field does not convert. Rejects keep file, line number and a reason.
    """
    return _accepted(converted(scanned, export_name, schema), export_name)


def _accepted(staged: DataFrame, export_name: str) -> tuple[DataFrame, DataFrame]:
    """Converted rows split into good ones and rejects."""
    ok = F.col("_count_ok") & (F.size("_bad") == 0)
    good = staged.where(ok).drop("fields", "_count_ok", "_bad")
    reason = F.when(~F.col("_count_ok"), F.lit("field count")).otherwise(F.concat(F.lit("bad "), F.array_join("_bad", ", ")))
    bad = staged.where(~ok).select("file_name", "line_no", F.lit(report_name(export_name)).alias("table_name"), reason.alias("reason"))
    return good, bad


def _alias_expr(c: Column, aliases: dict[str, str]) -> Column:
    out = c
    for old, new in aliases.items():
        out = F.when(c == F.lit(old), F.lit(new)).otherwise(out)
    return out


def restore(lines: DataFrame) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Typed tables, rejects and a per-table load report from export lines.

    Blocks of two names for the same table are restored together. Rows of a
    table that the shop does not have are rejects. The report has one row per
    table name that has a block (empty blocks give zeros), summed over all files.
    """
    # The scanned rows feed one conversion per table, and each converted table
    # feeds checks, report and writes: both are written once to the shared folder.
    spark = lines.sparkSession
    checkpoint_root(spark)
    scanned = scan(lines).checkpoint(eager=True)
    names = sorted(r.table_name for r in blocks(lines).select("table_name").distinct().collect())
    known = [n for n in names if target_table(n) in model.SCHEMAS]
    rejects = scanned.where(~F.col("table_name").isin(known)).select("file_name", "line_no", "table_name", F.lit("unknown table").alias("reason"))
    tables: dict[str, DataFrame] = {}
    staging = work_dir(spark, "typed-exports")
    typed = {name: converted(scanned, name).drop("fields") for name in known}
    write_tables({table_path(staging, name): df for name, df in typed.items()})
    counted = spark.createDataFrame([(report_name(n), 0, 0) for n in names], "table_name string, loaded int, rejected int")
    for name in known:
        target = target_table(name)
        good, bad = _accepted(spark.read.schema(typed[name].schema).parquet(table_path(staging, name)), name)
        tables[target] = tables[target].unionByName(good) if target in tables else good
        rejects = rejects.unionByName(bad)
        counted = counted.unionByName(good.select(F.lit(report_name(name)).alias("table_name"), F.lit(1).alias("loaded"), F.lit(0).alias("rejected")))
    counted = counted.unionByName(rejects.select("table_name", F.lit(0).alias("loaded"), F.lit(1).alias("rejected")))
    report = counted.groupBy("table_name").agg(F.sum("loaded").alias("rows_loaded"), F.sum("rejected").alias("rows_rejected"))
    return tables, rejects, report


# Export ------------------------------------------------------------------------------

_MICROS_PER_DAY = 86_400_000_000


def _timestamp_text(c: Column) -> Column:
    """UTC ``YYYY-MM-DD HH:MM:SS[.ffffff]+00`` from epoch microseconds, whatever the session zone."""
    us = F.unix_micros(c)
    days = F.floor(us / F.lit(_MICROS_PER_DAY))
    rest = us - days * F.lit(_MICROS_PER_DAY)
    secs = F.floor(rest / F.lit(1_000_000))
    frac = rest - secs * F.lit(1_000_000)
    hh, mm, ss = F.floor(secs / 3600), F.floor(F.pmod(secs, F.lit(3600)) / 60), F.pmod(secs, F.lit(60))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    frac_text = F.when(frac == 0, F.lit("")).otherwise(
        F.concat(F.lit("."), F.regexp_replace(F.lpad(frac.cast("string"), 6, "0"), "0+$", ""))
    )
    date_text = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    return F.concat(date_text, F.lit(" "), two(hh), F.lit(":"), two(mm), F.lit(":"), two(ss), frac_text, F.lit("+00"))


def field_text(c: Column, dtype: T.DataType) -> Column:
    """One column in the export's text form (NULL stays NULL)."""
    if isinstance(dtype, T.DecimalType) and dtype.scale == 2 and dtype.precision == 19:
        sign = F.when(c < 0, F.lit("-$")).otherwise(F.lit("$"))
        # Amounts below 1,000 need no grouping: a plain cast avoids the number formatter.
        digits = F.when(F.abs(c) < 1000, F.abs(c).cast("string")).otherwise(F.format_number(F.abs(c), 2))
        return F.concat(sign, digits)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("t")).when(~c, F.lit("f"))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return _timestamp_text(c)
    if isinstance(dtype, T.BinaryType):
        return F.concat(F.lit("\\x"), F.lower(F.hex(c)))
    if isinstance(dtype, T.StructType):
        return F.when(c.isNotNull(), F.concat(F.lit("["), c.getField("lo").cast("string"), F.lit(","), c.getField("hi").cast("string"), F.lit(")")))
    return c.cast("string")


def _needs_escape(dtype: T.DataType) -> bool:
    """Only text (and the backslash of binary's hex form) needs escaping; other types print none."""
    return isinstance(dtype, (T.StringType, T.BinaryType))


def line_of(fields: list[T.StructField], prefix: str = "") -> Column:
    """The data line of a row: fields joined by tabs, text escaped, NULL as ``\\N``."""
    parts = []
    for f in fields:
        text = field_text(F.col(f"{prefix}`{f.name}`"), f.dataType)
        if _needs_escape(f.dataType):
            text = escape(text)
        parts.append(F.coalesce(text, F.lit(NULL_FIELD)))
    return F.concat_ws("\t", *parts)


def export_lines(df: DataFrame) -> Column:
    """The data line of each row of ``df``."""
    return line_of(df.schema.fields)


def header_line(name: str, columns: list[str]) -> str:
    table = f'"{name}"' if name == "order" else name
    return f"COPY shop.{table} ({', '.join(columns)}) FROM stdin;"


TABLE_COLUMN = "table_name"
#: Data lines per block of an export, on average.
ROWS_PER_BLOCK = 250_000


def _in_blocks(df: DataFrame, name: str, blocks: int, together: int) -> DataFrame:
    """(value): the text lines of a table in ``blocks`` complete blocks, each with its header and terminator.

    Rows are shuffled as they are and become text in their block, which takes
    less room than shuffling text. About ``together`` rows with neighbouring ids
    stay together, since they are much alike and compress well.
    """
    first = df.schema.fields[0]
    near = isinstance(first.dataType, T.IntegralType)
    key = [F.floor(F.col(f"`{first.name}`") / together)] if near else [F.col(f"`{c}`") for c in df.columns]
    rows = df.withColumns({"_g": F.pmod(F.xxhash64(*key), F.lit(blocks)), "_o": F.lit(1)})
    marks = F.array(*[F.struct(F.lit(o).alias("_o"), F.lit(v).alias("_mark")) for o, v in ((0, header_line(name, df.columns)), (2, END_LINE))])
    marks = df.sparkSession.range(0, blocks, 1, 1).select(F.col("id").alias("_g"), F.inline(marks))
    framed = rows.unionByName(marks, allowMissingColumns=True).repartitionById(blocks, F.col("_g").cast("int")).sortWithinPartitions("_g", "_o")
    return framed.select(F.coalesce("_mark", export_lines(df)).alias("value"))


def _block_counts(ds: dict[str, DataFrame], rows_per_block: int) -> dict[str, int]:
    """How many blocks each table needs, from one job that counts the rows of all."""
    counts = [df.agg(F.count("*").alias("n")).select(F.lit(name).alias("name"), "n") for name, df in ds.items()]
    return {r.name: max(1, -(-r.n // rows_per_block)) for r in reduce(DataFrame.unionByName, counts).collect()}


def write_exports(ds: dict[str, DataFrame], path: str, rows_per_block: int = ROWS_PER_BLOCK) -> None:
    """Write every table as text-copy files, one folder per table.

    Each table's rows are spread over as many blocks as they need, so a task
    sorts about as many however large the table is. Every task has one block, so
    each file Spark writes under ``<path>/table_name=<table>/`` is complete.
    """
    blocks = _block_counts(ds, rows_per_block)

    def writer(name: str, df: DataFrame) -> Callable[[], None]:
        lines = _in_blocks(df, name, blocks[name], max(1, rows_per_block // 1000))
        return lambda: lines.write.mode("overwrite").text(table_folder(path, name))

    run_concurrently([writer(name, df) for name, df in ds.items()])


def table_folder(path: str, name: str) -> str:
    """The folder :func:`write_exports` writes one table's files into."""
    return f"{path.rstrip('/')}/{TABLE_COLUMN}={name}"


def read_written_lines(spark: SparkSession, path: str) -> DataFrame:
    """(table_name, line): the data lines of the files :func:`write_exports` wrote."""
    lines = spark.read.schema("value string, table_name string").text(path)
    header = F.col("value").startswith("COPY shop.") & ~F.col("value").contains("\t")
    return lines.where(~header & (F.col("value") != F.lit(END_LINE))).select(TABLE_COLUMN, F.col("value").alias("line"))


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Text export files as (file_name, line_no, line), numbered from 1 within each file.

    Lines are positioned by their split's offset in the file and their order in
    the split; numbering then restarts per file without reading a file in one task.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = keys.consecutive_ids(
        raw, ["_block", "_pos"], start=1, name="line_no", bucket=F.col("_block"), partition_by=["file_name"]
    )
    return numbered.select("file_name", "line_no", "line")
