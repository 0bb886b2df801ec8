"""Web archives (WARC 1.1): writing pages as records, and reading archives that may be damaged.

The reader checks each record's length, end and digests. After a failed check it
searches for the next gzip member or version line that starts a record which
passes, goes on from there, and reports the bytes between as a gap with a reason.
It reads plain archives and compressed ones, whatever a member holds.

Archives are written as text files whose lines are whole records, so Spark's
committer guards them against lost executors, on any file system that it knows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry.functions import joins
from tenantry.llm import tables

#: Bytes of records in one archive: one task reads an archive as a whole.
ARCHIVE_BYTES = 16 << 20
#: Payloads below this size are stored again instead of referring to an equal one.
LEAST_REVISITED = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_END = "\r\n\r\n"
_VERSION = re.compile(rb"WARC/1\.[0-9]\r\n")
_STARTS = re.compile(_VERSION.pattern + rb"|\x1f\x8b\x08")
_PIECE = 1 << 16
_RETURNED_BYTES = 8 << 20
_SCHEMA = "archive string, start long, end long, problem string, headers map<string,string>, http map<string,string>, payload binary"


# Writing -------------------------------------------------------------------------------


def _fields(**values: str | Column | None) -> Column:
    """Header lines ``Name: value``; an underscore in a name stands for a hyphen, and a null value has no line."""
    lines = []
    for name, value in values.items():
        text = F.lit(value) if isinstance(value, str) else value
        text = F.replace(F.replace(text, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
        lines.append(F.coalesce(F.concat(F.lit(name.replace("_", "-") + ": "), text, F.lit("\r\n")), F.lit("")))
    return F.concat(*lines)


def write_archives(pages: DataFrame, path: str, key: str, uri: str, payload: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record per page below ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISITED`` bytes, the one with
    the smallest key is a response and the others are revisits that refer to it;
    smaller payloads are stored each time. A null payload is an empty one, and a
    null address has no header line. Rows that repeat the smallest key, or have
    no key while all equal ones have none, are responses. No rows write no records.
    """
    body = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(key).alias("key"), F.col(uri).cast("string").alias("uri"), body.alias("body"), F.sha2(body, 256).alias("digest"))
    size = F.octet_length("body")
    mean = rows.agg(F.coalesce(F.avg(size), F.lit(0))).first()[0]
    equal = rows.where(size >= LEAST_REVISITED).groupBy(F.col("digest").alias("same")).agg(F.min("key").alias("original"), F.count("*").alias("n"))
    equal = tables.stored(equal.where("n > 1 AND original IS NOT NULL").drop("n"), "warc-equal-payloads")
    # One payload may have a large share of all pages, so its rows are split or meet a bounded side.
    known = joins.skew_safe_join(rows, equal, "digest", "same", "left")
    again = F.coalesce(F.col("original") != F.col("key"), F.col("original").isNotNull())
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\n"), _fields(Content_Type="text/html; charset=utf-8", Content_Length=size.cast("string")), F.lit("\r\n"))
    named = known.select("key", "uri", "digest", "original", again.alias("again"), F.when(again, http).otherwise(F.concat(http, "body")).alias("block"))
    head = _fields(
        WARC_Type=F.when(F.col("again"), "revisit").otherwise("response"),
        WARC_Record_ID=record_id(F.col("key")),
        WARC_Date=F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        WARC_Target_URI=F.col("uri"),
        WARC_Refers_To=F.when(F.col("again"), record_id(F.col("original"))),
        WARC_Profile=F.when(F.col("again"), REVISIT_PROFILE),
        WARC_Block_Digest=F.concat(F.lit("sha256:"), F.sha2("block", 256)),
        WARC_Payload_Digest=F.concat(F.lit("sha256:"), F.col("digest")),
        Content_Type="application/http;msgtype=response",
        Content_Length=F.octet_length("block").cast("string"),
    )
    records = named.select(F.concat(F.lit("WARC/1.1\r\n"), head, F.lit("\r\n"), "block"))
    most = max(1, int(archive_bytes / (mean + 600)))
    records.write.option("lineSep", _END).option("maxRecordsPerFile", most).text(path)


def record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(key.cast("string"), F.lit("")), F.lit(">"))


def page_key(identifier: Column) -> Column:
    """The page's key in a record's identifier; null for a page without one."""
    return F.regexp_extract(identifier, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long")


# Reading -------------------------------------------------------------------------------


def _headers(text: bytes) -> dict[str, str]:
    """Header lines after the first as a dict with names in lower case; folded lines are joined."""
    lines = re.sub(r"\r\n[ \t]+", " ", text.decode("utf-8", "replace")).split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, mark, value in (line.partition(":") for line in lines) if mark}


def _check_digest(headers: dict[str, str], name: str, data: bytes) -> None:
    """Compare a digest that the headers give, as hexadecimal or base-32 text, with the data's own."""
    algorithm, _, told = headers.get(name, "").partition(":")
    if algorithm.lower() in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm.lower(), data).digest()
        if told.lower() not in (digest.hex(), base64.b32encode(digest).decode().lower()):
            raise ValueError(f"{name} does not match")


def read_record(data: bytes, at: int) -> tuple[int, dict[str, str], dict[str, str], bytes]:
    """(end, headers, HTTP headers, payload) of the record at ``at``; raises ValueError when a check fails."""
    if not _VERSION.match(data, at):
        raise ValueError("no version line")
    start = data.find(b"\r\n\r\n", at)
    if _VERSION.search(data, at + 1, max(start, at)):
        raise ValueError("another record starts inside the headers")
    headers = _headers(data[at:start]) if start >= 0 else {}
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("no usable length")
    start, end = start + 4, start + 4 + int(headers["content-length"])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("the record does not end where its length says")
    block = data[start:end]
    _check_digest(headers, "warc-block-digest", block)
    http: dict[str, str] = {}
    if headers.get("content-type", "").lower().startswith("application/http"):
        head, _, block = block.partition(b"\r\n\r\n")
        http = _headers(head)
    if headers.get("warc-type") != "revisit":
        _check_digest(headers, "warc-payload-digest", block)
    return end + 4, headers, http, block


def _member(data: bytes, at: int) -> tuple[int, bytes]:
    """(end, content) of the gzip member at ``at``."""
    unpack, found = zlib.decompressobj(31), []
    while not unpack.eof:
        if at >= len(data):
            raise ValueError("the compressed member is cut off")
        found.append(unpack.decompress(data[at : at + _PIECE]))
        at += _PIECE
    return min(at, len(data)) - len(unpack.unused_data), b"".join(found)


def salvage(data: bytes) -> Iterator[tuple]:
    """All records of an archive as (start, end, None, headers, HTTP headers, payload), and its gaps.

    A gap is (start, end, problem, None, None, None). Together they cover every
    byte. What a compressed member holds has the member's start and end. Text
    inside a damaged record that is itself a whole record is taken for one.
    """
    at, lost, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b\x08", at):
                end, content = _member(data, at)
                found = [(at, end, *rest) for _, _, *rest in salvage(content)]
            else:
                end, *record = read_record(data, at)
                found = [(at, end, None, *record)]
        except (ValueError, zlib.error) as failed:
            if lost is None:
                lost, problem = at, str(failed)
            later = _STARTS.search(data, at + 1)
            at = later.start() if later else len(data)
            continue
        if lost is not None:
            yield lost, at, problem, None, None, None
            lost = None
        yield from found
        at = end
    if lost is not None:
        yield lost, len(data), problem, None, None, None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``, and the gaps between them.

    A row is a record, with ``headers`` and ``http`` by lower-case name and its
    ``payload``, or a gap, with its ``problem``; ``archive``, ``start`` and ``end``
    say where it lies. Empty archives have no rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0), batch.column(1)):
                rows, held = [], 0
                for row in salvage(content.as_py()):
                    rows.append((name.as_py(), *row))
                    held += len(row[-1] or b"") + 1_000
                    if held > _RETURNED_BYTES:
                        yield _batch(rows)
                        rows, held = [], 0
                yield _batch(rows)

    return spark.read.format("binaryFile").load(path).select("path", "content").mapInArrow(read, _SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    texts = pa.map_(pa.string(), pa.string())
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), texts, texts, pa.binary()]
    columns = list(zip(*rows)) or [()] * len(types)
    columns = [[list(v.items()) if isinstance(v, dict) else v for v in c] if t == texts else c for c, t in zip(columns, types)]
    names = ["archive", "start", "end", "problem", "headers", "http", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and describe each from its record.

    Archives that were just written must be whole, so a gap in one is an error.
    Null pages count as empty.
    """
    path = tables.work_dir(spark, "archives")
    write_archives(tables.read(spark, folder, "pages"), path, "page_id", "url", "html")
    found = read_archives(spark, path)
    kind = F.when(F.col("problem").isNotNull(), F.raise_error(F.concat_ws(" ", "archive", "start", "problem"))).otherwise(F.col("headers")["warc-type"])
    told = F.substring_index(F.col("headers")["warc-payload-digest"], ":", -1)
    return found.select(
        page_key(F.col("headers")["warc-record-id"]).alias("page_id"),
        F.when(kind == "revisit", F.col("http")["content-length"].cast("long")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(kind == "revisit", told).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        kind.alias("record_type"),
        page_key(F.col("headers")["warc-refers-to"]).alias("refers_to"),
    )
