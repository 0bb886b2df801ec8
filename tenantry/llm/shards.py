"""Token-id output: binary shards with a minimal perfect hash index over document keys.

A shard is one row of a Parquet table, so Spark's committer publishes it once
whatever executors are lost, on any file system. It holds the raw ids of its
documents one after another, the keys in that order, and an index. The index
places every key in a slot of its own without storing the key: a cascade of bit
sets, where a key belongs to the first level at which no other key of the shard
meets it, and its slot is the number of set bits before it. A slot holds a
fingerprint of its key, so foreign keys are refused, and where its ids lie.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantry.functions import joins
from tenantry.llm import tables, tokens, words

#: A shard is closed once it holds this many ids.
SHARD_IDS = 4_000_000
END_ID = 2
_LEVELS = 200
_SCHEMA = (
    "task int, number int, n_docs int, n_ids long, id_bytes int, ids binary, keys binary, copies binary, "
    "levels array<int>, bits binary, fingerprints binary, starts binary"
)


def key_hashes(keys: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """Hash of each (document key, copy number); distinct for distinct keys with the same copy number."""
    return words.mix(keys.astype(np.uint64) + words.mix(copies.astype(np.uint64)))


def _place(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (words.mix(hashes + np.uint64(level * 0x9E3779B9)) % np.uint64(size)).astype(np.int64)


def build_index(hashes: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """(level sizes, bits, slot of every hash) of a minimal perfect hash over distinct ``hashes``."""
    sizes, levels, before = [], [], 0
    slot, left = np.empty(len(hashes), np.int64), np.arange(len(hashes))
    while len(left):
        if len(sizes) == _LEVELS:
            raise ValueError("two keys of a shard have the same hash")
        size = len(left) * 3 // 2 + 1
        at = _place(hashes[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        placed = alone[at]
        slot[left[placed]] = before + np.cumsum(alone)[at[placed]] - 1
        before += int(alone.sum())
        left = left[~placed]
        sizes.append(size)
        levels.append(alone)
    return sizes, np.concatenate([np.zeros(0, bool), *levels]), slot


class Shard:
    """Keyed access to the documents of one shard row."""

    def __init__(self, row: dict) -> None:
        self.ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
        self.levels = row["levels"]
        self.bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=sum(self.levels)).astype(bool)
        self.rank = np.cumsum(self.bits)
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self.starts = np.frombuffer(row["starts"], "<i8")

    def slots(self, keys: np.ndarray, copies: np.ndarray | None = None) -> np.ndarray:
        """Slot of each key, -1 where the fingerprint says that the shard does not hold it."""
        hashes = key_hashes(keys, np.zeros(len(keys)) if copies is None else copies)
        found, base = np.full(len(keys), -1), 0
        for level, size in enumerate(self.levels):
            at = base + _place(hashes, level, size)
            hit = (found < 0) & self.bits[at]
            found[hit] = self.rank[at[hit]] - 1
            base += size
        held = found >= 0
        held[held] = self.fingerprints[found[held]] == (hashes[held] & np.uint64(0xFFFFFFFF))
        return np.where(held, found, -1)

    def span(self, slot: int) -> tuple[int, int]:
        """First id and the one after the last of the document in a slot."""
        return int(self.starts[2 * slot]), int(self.starts[2 * slot + 1])


def _shard(number: int, keys: list[np.ndarray], counts: list[np.ndarray], ids: list[np.ndarray]) -> dict:
    key, count, flat = np.concatenate(keys), np.concatenate(counts), np.concatenate(ids)
    first = np.append(True, key[1:] != key[:-1]) if len(key) else np.zeros(0, bool)
    copy = np.arange(len(key)) - np.maximum.accumulate(np.where(first, np.arange(len(key)), 0))
    hashes = key_hashes(key, copy)
    levels, bits, slot = build_index(hashes)
    fingerprints, starts = np.empty(len(key), "<u4"), np.empty((len(key), 2), "<i8")
    ends = np.cumsum(count)
    fingerprints[slot] = hashes & np.uint64(0xFFFFFFFF)
    starts[slot, 0], starts[slot, 1] = ends - count, ends
    return {
        "task": TaskContext.get().partitionId(), "number": number, "n_docs": len(key), "n_ids": len(flat), "id_bytes": flat.itemsize,
        "ids": flat.tobytes(), "keys": key.astype("<i8").tobytes(), "copies": copy.astype("<i4").tobytes(), "levels": levels,
        "bits": np.packbits(bits).tobytes(), "fingerprints": fingerprints.tobytes(), "starts": starts.tobytes(),
    }


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(counts), end_id)


def write_shards(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> None:
    """Encode every text and write the ids in ascending key order.

    Each document's ids end with ``end_id``. A null text is an empty one, a null
    key is left out, and rows that repeat a key are stored as numbered copies.
    Shards cover ranges of keys in order of (``task``, ``number``).
    """
    schema = pa.schema([("task", pa.int32()), ("number", pa.int32()), ("n_docs", pa.int32()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()), ("ids", pa.binary()), ("keys", pa.binary()), ("copies", pa.binary()), ("levels", pa.list_(pa.int32())), ("bits", pa.binary()), ("fingerprints", pa.binary()), ("starts", pa.binary())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        number, held = 0, ([], [], [])
        for batch in batches:
            step = 1_000
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                keys = part.column(0).to_numpy()
                if sum(map(len, held[2])) >= shard_ids and keys[0] != held[0][-1][-1]:
                    yield pa.RecordBatch.from_pylist([_shard(number, *held)], schema)
                    number, held = number + 1, ([], [], [])
                ids, counts = encoder.encode(part.column(1))
                for kept, value in zip(held, (keys, counts + 1, _with_end(ids, counts, end_id))):
                    kept.append(value)
        if held[0]:
            yield pa.RecordBatch.from_pylist([_shard(number, *held)], schema)

    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    rows = rows.repartitionByRange("k").sortWithinPartitions("k", "t")
    rows.mapInArrow(encode, _SCHEMA).write.option("compression", "zstd").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, copy, start, n_tokens, ids_crc32) of every document, looked up by key in its shard.

    ``start`` counts the ids of all documents before it; the checksum is over
    the ids as little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(_SCHEMA).parquet(path)
    before = F.sum("n_ids").over(Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select(F.col("task").alias("_t"), F.col("number").alias("_n"), F.coalesce(before, F.lit(0)).alias("offset"))
    placed = shards.join(joins.small(offsets), (F.col("task") == F.col("_t")) & (F.col("number") == F.col("_n")))
    columns = ["offset", "id_bytes", "ids", "keys", "copies", "levels", "bits", "fingerprints", "starts"]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            shard, keys, copies = Shard(row), np.frombuffer(row["keys"], "<i8"), np.frombuffer(row["copies"], "<i4")
            spans = shard.starts.reshape(-1, 2)[shard.slots(keys, copies)]
            sums = [zlib.crc32(shard.ids[a:b].astype("<u4")) for a, b in spans.tolist()]
            found = [keys, copies, spans[:, 0] + row["offset"], spans[:, 1] - spans[:, 0], np.array(sums, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["doc_id", "copy", "start", "n_tokens", "ids_crc32"])

    return placed.select(*columns).mapInArrow(look_up, "doc_id long, copy int, start long, n_tokens long, ids_crc32 long")


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Path of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode_table(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the shards of ``docs`` to the shared folder and describe its documents from them."""
    path = tables.work_dir(spark, "shards")
    write_shards(docs, path, tokenizer_file())
    return read_documents(spark, path)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents to token-id shards and read every document back by its key."""
    return encode_table(spark, tables.read(spark, folder, "documents"), folder)
