"""Source divergence audit: how far the sources of a language differ in the terms they use.

The counts of terms by source form a matrix that is mostly zero. A quadtree over
it knows which squares are empty, and is walked for two sources at a time: where
both have only zeros, all terms of the square differ by the same amount, which is
priced at once; only squares with a count are compared cell by cell.

The matrix is cut into tiles of terms and blocks of sources. A task walks the tree
of one tile for one pair of blocks, and the sums of all tiles are added up.
All arithmetic is on integers: a share of 1 is ``SCALE``.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantry.functions import joins
from tenantry.llm import tables

SCALE = 1_000_000_000
#: Terms of one tile, and sources of one block.
TILE_TERMS, BLOCK_SOURCES = 2_048, 256
#: Edge of the smallest squares of the tree, as a power of two.
_LEAF_BITS = 3
_LEAF = 1 << _LEAF_BITS
#: Different terms that a task holds before it passes its counts on.
HELD_TERMS = 500_000

# ASCII characters other than letters separate terms; A-Z become a-z, and all other bytes stay.
_FOLDED = bytes(b if b > 127 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def count_terms(rows: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs) of ``rows`` with lang, source and text, summed per task only."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        docs: Counter = Counter()
        for batch in batches:
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
                found = Counter(text.translate(_FOLDED).split())
                for term, n in found.items():
                    counts[lang, source, term] += n
                    docs[lang, source, term] += 1
                if len(counts) > HELD_TERMS:
                    yield batch_of(counts, docs)
                    counts.clear()
                    docs.clear()
        yield batch_of(counts, docs)

    def batch_of(counts: Counter, docs: Counter) -> pa.RecordBatch:
        langs, sources, terms = zip(*counts) if counts else ((), (), ())
        columns = [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(terms, pa.binary())]
        columns += [pa.array(c.values(), pa.int64()) for c in (counts, docs)]
        return pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])

    texts = rows.select("lang", "source", F.col("text").cast("binary").alias("text"))
    found = texts.mapInArrow(count, "lang string, source string, term binary, count long, docs long")
    return found.withColumn("term", F.col("term").cast("string"))


def _difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    d = p - q
    return d * d // q


class Quadtree:
    """The squares of a sparse matrix that hold a cell, level by level, and the cells of the smallest ones.

    An absent cell of row r has the value ``absent[r]``.
    """

    def __init__(self, row: np.ndarray, col: np.ndarray, value: np.ndarray, absent: np.ndarray):
        self.levels = max(0, int(np.ceil(np.log2(len(absent) / _LEAF))))
        self.edge = _LEAF << self.levels
        self.absent = np.ones(self.edge, np.int64)
        self.absent[: len(absent)] = absent
        self.squares = [np.unique(self._key(row >> _LEAF_BITS + k, col >> _LEAF_BITS + k)) for k in range(self.levels + 1)]
        self.cells = self._plain(self.squares[0] >> 32)
        self.cells[np.searchsorted(self.squares[0], self._key(row >> _LEAF_BITS, col >> _LEAF_BITS)), row % _LEAF, col % _LEAF] = value

    @staticmethod
    def _key(row: np.ndarray, col: np.ndarray) -> np.ndarray:
        return row.astype(np.int64) << 32 | col

    def _plain(self, row: np.ndarray) -> np.ndarray:
        return np.repeat(self.absent.reshape(-1, _LEAF)[row][:, :, None], _LEAF, 2)

    def find(self, level: int, row: np.ndarray, col: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each square among those of its level, and whether it is there."""
        known, key = self.squares[level], self._key(row, col)
        at = np.minimum(np.searchsorted(known, key), max(len(known) - 1, 0))
        return at, known[at] == key if len(known) else np.zeros(len(key), bool)

    def leaf(self, row: np.ndarray, col: np.ndarray) -> np.ndarray:
        """All cells of the smallest squares at the given places."""
        at, there = self.find(0, row, col)
        cells = self._plain(row)
        cells[there] = self.cells[at[there]]
        return cells


def differences(tree: Quadtree, columns: int, at_once: int = 4_096) -> np.ndarray:
    """For every pair of rows (p, q), the sum of floor((p - q)**2 / q) over all columns."""
    roots = -(-columns // tree.edge)
    a, b, col = np.zeros(roots, np.int64), np.zeros(roots, np.int64), np.arange(roots)
    blocks = tree.edge // _LEAF
    empty = np.zeros((blocks, blocks), np.int64)
    half = np.indices((2, 2, 2)).reshape(3, -1)
    for level in range(tree.levels, -1, -1):
        there = tree.find(level, a, col)[1] | tree.find(level, b, col)[1]
        zero = np.zeros((blocks >> level, blocks >> level), np.int64)
        np.add.at(zero, (a[~there], b[~there]), _LEAF << level)
        empty += np.repeat(np.repeat(zero, 1 << level, 0), 1 << level, 1)
        a, b, col = a[there], b[there], col[there]
        if level:
            a, b, col = ((2 * x[:, None] + h).ravel() for x, h in zip((a, b, col), half))
    sums = np.zeros((blocks, blocks, _LEAF, _LEAF), np.int64)
    for i in range(0, len(a), at_once):
        x, y, c = a[i : i + at_once], b[i : i + at_once], col[i : i + at_once]
        np.add.at(sums, (x, y), _difference(tree.leaf(x, c)[:, :, None], tree.leaf(y, c)[:, None]).sum(-1))
    # Columns beyond the last are empty for all rows and were counted once for each pair.
    uniform = np.repeat(np.repeat(empty, _LEAF, 0), _LEAF, 1) - (roots * tree.edge - columns)
    return sums.transpose(0, 2, 1, 3).reshape(tree.edge, tree.edge) + uniform * _difference(tree.absent[:, None], tree.absent)


def _compare_tile(found: pa.Table, block_sources: int) -> pa.Table:
    """Sums of one tile for all pairs of sources from its two blocks; rows without a term hold absent prices."""
    first, second = found["first"][0].as_py(), found["second"][0].as_py()
    absent, cells = found.filter(found["term"].is_null()), found.filter(found["term"].is_valid())
    sources = absent["row"].to_numpy()
    order = np.argsort(sources)
    sources, price = sources[order], absent["price"].to_numpy()[order]
    row = np.searchsorted(sources, cells["row"].to_numpy())
    term = cells["term"].combine_chunks().dictionary_encode() if len(cells) else None
    term, columns = (term.indices.to_numpy(), len(term.dictionary)) if term else (np.zeros(0, np.int64), 0)
    # Terms that start at the same source lie together, so that more squares are empty.
    start = np.full(columns, len(sources))
    np.minimum.at(start, term, row)
    place = np.empty(columns, np.int64)
    place[np.argsort(start, kind="stable")] = np.arange(columns)
    sums = differences(Quadtree(row, place[term], cells["price"].to_numpy(), price), columns)
    p, q = np.nonzero(~np.eye(len(sources), dtype=bool))
    block = sources // block_sources
    wanted = (np.minimum(block[p], block[q]) == first) & (np.maximum(block[p], block[q]) == second)
    p, q = p[wanted], q[wanted]
    return pa.table({"lang": pa.repeat(found["lang"][0], len(p)), "p": sources[p], "q": sources[q], "value": sums[p, q], "columns": np.full(len(p), columns)})


def audit(rows: DataFrame, least_docs: int = 3, top: int = 200, tile_terms: int = TILE_TERMS, block_sources: int = BLOCK_SOURCES) -> DataFrame:
    """Compare the sources of every language by their terms.

    ``rows`` has lang, source and text, in which null counts as empty. A language
    keeps the terms of at least ``least_docs`` of its rows. The result has, for
    every source, all others of its language by falling difference (part
    ``pair``) and the ``top`` terms that it uses more than its language does
    (part ``term``). Sources without terms are compared as well; a source that is
    alone in its language has no pairs. No rows give no result.
    """
    rows = rows.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    of_term = Window.partitionBy("lang", "term")
    # Counts are summed per task before, so one shuffle by term serves both steps.
    cells = count_terms(rows).repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
    cells = cells.withColumn("total", F.sum("count").over(of_term)).withColumn("leads", F.min("source").over(of_term) == F.col("source"))
    cells = tables.stored(cells.withColumn("docs", F.sum("docs").over(of_term)).where(F.col("docs") >= least_docs), "divergence-terms")
    used = cells.groupBy("lang", "source").agg(F.sum("count").alias("words"), F.count_if("leads").alias("terms"))
    of_lang = Window.partitionBy("lang")
    groups = rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").na.fill(0, ["words", "terms"])
    groups = groups.select(
        "lang",
        "source",
        (F.row_number().over(of_lang.orderBy("source")) - 1).cast("long").alias("row"),
        (F.col("words") + F.sum("terms").over(of_lang)).alias("weight"),
        (F.sum("words").over(of_lang) + F.sum("terms").over(of_lang)).alias("lang_weight"),
        F.sum("terms").over(of_lang).alias("lang_terms"),
        F.expr(f"greatest(1, ceil(sum(terms) over (partition by lang) / {tile_terms}))").alias("tiles"),
        F.expr(f"(count(*) over (partition by lang) - 1) div {block_sources}").alias("last_block"),
    )

    def price(count: str, weight: str) -> Column:
        return F.expr(f"1 + cast({count} + 1 as decimal(20)) * {SCALE} div {weight}")

    groups = tables.stored(groups.withColumn("absent", F.when(F.col("weight") > 0, price("0", "weight")).otherwise(1)), "divergence-groups")

    priced = cells.join(joins.small(groups), ["lang", "source"]).withColumn("price", price("count", "weight"))
    shared = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = priced.withColumn("q", price("total", "lang_weight")).where(F.col("price") > F.col("q"))
    terms = terms.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(price - q) * (price - q) div q").alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(shared)).where(F.col("rank") <= top)

    # Every cell, and every source's price of an absent term, goes to all pairs of blocks with its source.
    absent = groups.withColumn("price", F.col("absent")).withColumn("term", F.lit(None).cast("string"))
    absent = absent.withColumn("tile", F.explode(F.expr("sequence(0, tiles - 1)")))
    dealt = priced.withColumn("tile", F.pmod(F.xxhash64("term"), F.col("tiles"))).select(*absent.columns).unionByName(absent)
    block = f"row div {block_sources}"
    pairs = F.explode(F.expr(f"transform(sequence(0, last_block), other -> struct(least(other, {block}) as first, greatest(other, {block}) as second))"))
    dealt = dealt.select("lang", "tile", "row", "term", "price", pairs.alias("pair")).select("lang", "tile", "row", "term", "price", "pair.*")

    def compare(found: pa.Table) -> pa.Table:
        return _compare_tile(found, block_sources)

    sums = dealt.groupBy("lang", "tile", "first", "second").applyInArrow(compare, "lang string, p long, q long, value long, columns long")
    sums = sums.groupBy("lang", "p", "q").agg(F.sum("value").alias("value"), F.sum("columns").alias("columns"))
    own = groups.select("lang", F.col("row").alias("p"), "source", "lang_terms", F.col("absent").alias("_p"))
    other = groups.select("lang", F.col("row").alias("q"), F.col("source").alias("item"), F.col("absent").alias("_q"))
    sums = sums.join(joins.small(own), ["lang", "p"]).join(joins.small(other), ["lang", "q"])
    # Terms of other blocks only never came to this pair: both sources lack them all.
    value = F.expr("value + (lang_terms - columns) * ((_p - _q) * (_p - _q) div _q)").alias("value")
    compared = sums.select("lang", "source", F.lit("pair").alias("part"), "item", value).withColumn("rank", F.row_number().over(shared))
    return compared.unionByName(terms)


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of ``documents`` differ most from the others of their language, and by which terms."""
    return audit(tables.read(spark, folder, "documents"))
