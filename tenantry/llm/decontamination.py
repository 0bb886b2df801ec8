"""Benchmark decontamination: search test phrases in an index of every shard of the corpus.

A phrase is a run of consecutive words of a test item. Each task indexes its
texts shard by shard (:mod:`tenantry.llm.fm_index`), searches all phrases
backwards at once, locates their occurrences and merges them into spans of
words to remove. A word that no phrase holds ends every match, so the index
keeps only stretches of phrase words at least as long as the shortest phrase.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry.llm import tables, words
from tenantry.llm.fm_index import FMIndex

PHRASE_WORDS = 10
#: Test items are searched in blocks of about so many characters, each in one pass over the corpus.
BLOCK_CHARS = 16_000_000
SHARD_BYTES = 1 << 20
#: Letters, digits and all non-ASCII characters form words.
_CLASSES = words.byte_classes(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
_FOUND = "struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"
_FOUND_ARROW = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), ("items", pa.list_(pa.string()))])


def _tokens(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row, hash) of every word after lower-casing A-Z."""
    lowered = words.LOWER[data]
    start, end, row = words.split(lowered, borders, _CLASSES)
    return start, end, row, words.hashes(lowered, start, end)


@dataclass(frozen=True)
class Phrases:
    """Distinct phrases as word numbers (1 and up), and the items that hold each of them."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    phrase_of: np.ndarray
    item_of: np.ndarray
    items: list[str | None]

    @classmethod
    def of(cls, texts: pa.Array, items: list[str | None], width: int = PHRASE_WORDS) -> Phrases:
        """All runs of ``width`` words of each text, or all its words if they are fewer."""
        runs, owners = [], []
        for first, last, data, borders in words.slices(texts):
            _, _, row, hashes = _tokens(data, borders)
            cuts = np.searchsorted(row, np.arange(last - first + 1))
            for k in range(last - first):
                own = hashes[cuts[k] : cuts[k + 1]]
                if len(own):
                    found = np.lib.stride_tricks.sliding_window_view(own, min(width, len(own)))
                    runs.append(np.pad(found, ((0, 0), (width - found.shape[1], 0))))
                    owners.append(np.full(len(found), first + k))
        runs.append(np.zeros((0, width), np.uint64))
        flat, phrase = np.unique(np.concatenate(runs), axis=0, return_inverse=True)
        vocabulary = np.unique(flat[flat != 0])
        numbers = np.where(flat == 0, 0, np.searchsorted(vocabulary, flat) + 1)
        owner = np.concatenate([np.zeros(0, np.int64), *owners])
        return cls(vocabulary, numbers, (flat != 0).sum(axis=1), phrase.reshape(-1), owner, items)

    def holders(self, phrases: np.ndarray) -> list[str]:
        """Ids of the items that hold any of these phrases, as sorted text."""
        return sorted({self.items[i] for i in self.item_of[np.isin(self.phrase_of, phrases)]} - {None})


def _stretches(row: np.ndarray, number: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """(symbols, word places) of all runs of phrase words within a row of at least ``shortest`` words.

    Symbol 1 follows every run; phrase words are 2 and up.
    """
    known = np.flatnonzero(number)
    if not len(known):
        return known, known
    new = np.append(True, (np.diff(known) > 1) | (np.diff(row[known]) > 0))
    start = np.flatnonzero(new)
    length = np.diff(np.append(start, len(known)))
    kept = known[np.repeat(length >= shortest, length)]
    ends = np.cumsum(length[length >= shortest])
    return np.insert(number[kept] + 1, ends, 1), np.insert(kept, ends, -1)


def _occurrences(row: np.ndarray, hashes: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(word place, phrase) of every occurrence of a phrase in one shard."""
    none = np.zeros(0, np.int64)
    if not len(phrases.lengths) or not len(hashes):
        return none, none
    listed = np.zeros(1 << 16, bool)
    listed[phrases.vocabulary >> np.uint64(48)] = True
    maybe = np.flatnonzero(listed[hashes >> np.uint64(48)])
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes[maybe]), len(phrases.vocabulary) - 1)
    number = np.zeros(len(hashes), np.int64)
    number[maybe] = np.where(phrases.vocabulary[at] == hashes[maybe], at + 1, 0)
    text, place = _stretches(row, number, int(phrases.lengths.min()))
    if not len(text):
        return none, none
    index = FMIndex(text, len(phrases.vocabulary) + 1)
    low, high = index.search(phrases.words + 1, phrases.lengths)
    count = high - low
    hit = np.flatnonzero(count > 0)
    rows = np.concatenate([none, *(np.arange(low[p], high[p]) for p in hit)])
    return place[index.locate(rows)], np.repeat(hit, count[hit])


def search(texts: pa.Array, before: pa.Array, phrases: Phrases) -> pa.Array:
    """Spans of words of each text inside an occurrence of a phrase, merged with those found ``before``."""
    out = []
    earlier = before.to_pylist()
    for first, last, data, borders in words.slices(texts, SHARD_BYTES):
        _, _, row, hashes = _tokens(data, borders)
        place, phrase = _occurrences(row, hashes, phrases)
        change = np.zeros(len(row) + 1, np.int32)
        np.add.at(change, place, 1)
        np.add.at(change, place + phrases.lengths[phrase], -1)
        # Summed over all texts: a phrase that ends a text is closed at the first word of the next.
        covered = np.cumsum(change) > 0
        starts = np.searchsorted(row, np.arange(last - first + 1))
        hit_row = row[place]
        found: dict[int, np.ndarray] = {int(r): phrase[hit_row == r] for r in np.unique(hit_row)}
        for k in range(last - first):
            old = earlier[first + k] or {"spans": [], "items": []}
            spans, items = old["spans"], old["items"]
            if k in found:
                inside = covered[starts[k] : starts[k + 1]]
                for span in spans:
                    inside[span["start"] : span["end"]] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]]))).reshape(-1, 2)
                spans = [{"start": a, "end": b} for a, b in edges.tolist()]
                items = sorted({*items, *phrases.holders(np.unique(found[k]))})
            out.append({"n_words": int(starts[k + 1] - starts[k]), "spans": spans, "items": items})
    return pa.array(out, _FOUND_ARROW)


def blocks(benchmark: DataFrame, item: str = "item_id", text: str = "text", chars: int = BLOCK_CHARS, width: int = PHRASE_WORDS) -> Iterator[Phrases]:
    """The phrases of all test items, in blocks small enough to send to every task."""
    total = benchmark.agg(F.sum(F.char_length(text))).first()[0] or 0
    n = -(-total // chars) or 1
    block = F.pmod(F.xxhash64(item, text), F.lit(n))
    for k in range(n):
        got = benchmark.where(block == k).select(F.col(item).cast("string").alias("i"), F.col(text).alias("t")).toArrow()
        yield Phrases.of(got["t"].combine_chunks().cast(pa.large_string()), got["i"].to_pylist(), width)


def find(docs: DataFrame, benchmark: DataFrame, name: str, text: str = "text") -> DataFrame:
    """``docs`` with ``name``: the number of words, the merged spans of test phrases and the items they are from.

    Spans are word places, the end excluded. A null or empty text has no words;
    a text without test phrases has no spans.
    """
    found = F.lit(None).cast(_FOUND)
    for phrases in blocks(benchmark):
        found = F.arrow_udf(lambda t, b, p=phrases: search(t, b, p), _FOUND)(docs[text], found)
    return docs.withColumn(name, found)


def without_spans(text: Column, spans: Column) -> Column:
    """The text without the words of the spans and what stands between them."""

    def cut(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for value, gone in zip(texts.to_pylist(), removed.to_pylist()):
            if value and gone:
                raw = value.encode()
                data = np.frombuffer(raw, np.uint8)
                start, end, _, _ = _tokens(data, np.array([0, len(data)]))
                edges = [0, *(x for s in gone for x in (start[s["start"]], end[s["end"] - 1])), len(raw)]
                value = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            out.append(value)
        return pa.array(out, pa.string())

    return F.arrow_udf(cut, "string")(text, spans)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie inside phrases of test items, and of which items."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    found = find(docs, tables.read(spark, folder, "benchmark"), "found").select("doc_id", "found.*")
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "spans",
    )


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without any phrase of a test item, with all their columns."""
    found = find(docs, tables.read(spark, folder, "benchmark"), "_found")
    return found.where(F.size("_found.spans") == 0).drop("_found")
