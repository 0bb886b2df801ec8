"""N-gram Jaccard join: documents whose word shingles overlap by at least a given share.

Two sets of similar size that share enough shingles differ in few of them. Sizes
are cut into bands, and every band cuts the hash range into more parts than two
linked sets of the band can differ in, so linked sets agree on a whole part. A
part with its content is a tile: only sets that meet in a tile are compared.
Counting the bits in which two hashed bitmaps differ bounds the overlap from
above; the pairs that pass are decided by intersecting the sorted sets.

First every set is compared with one other of each tile, which joins most groups
of copies. Then each set meets the nearest one of its tile that is still in
another component, as long as that joins any. At last all sets of a tile that are
in different components are compared, so no link between components is missed.
Equal sets are one set throughout, however many documents have it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry.llm import tables, words
from tenantry.operators.graph import connected_components

SHINGLE_WORDS = 4
#: Two sets link when 100 * shared >= PERCENT * union.
PERCENT = 85
#: What counts as a near copy when only one document of each group is kept.
COPY_WORDS, COPY_PERCENT = 5, 80
#: Sizes of one band differ by less than this factor.
BAND = 1.3
#: Bitmaps have at least so many bits, and at least so many for each shingle.
BITMAP_BITS, SHINGLE_BITS = 512, 2
#: Sets of a crowded tile that a task compares with as many others.
BLOCK_SETS = 1_000
#: Sets of tiles that a task compares at a time.
TASK_ROWS = 20_000
#: Documents whose keys a task holds at a time.
PACKED_ROWS = 2_000
_CLASSES = words.byte_classes(words.WHITESPACE)
_NUMBERS = pa.binary()
_DESCRIBED = pa.struct([("whole", pa.int64()), ("size", pa.int64()), ("bitmap", pa.binary())])


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text, after lower-casing A-Z.

    A text of fewer than ``width`` words has one shingle, all its words; a null
    text or one without words has none.
    """
    for first, last, data, borders in words.slices(texts):
        lowered = words.LOWER[data]
        start, end, row = words.split(lowered, borders, _CLASSES)
        word = words.hashes(lowered, start, end)
        cuts = np.searchsorted(row, np.arange(last - first + 1))
        many = max(0, len(word) - width + 1)
        run = reduce(lambda total, k: words.mix(total + word[k : k + many]), range(width), np.zeros(many, np.uint64))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
            if b - a >= width:
                yield np.unique(run[a : b - width + 1])
            elif b > a:
                yield np.array([reduce(lambda total, w: int(words.mix(np.array([total], np.uint64) + w)[0]), word[a:b], b - a)], np.uint64)
            else:
                yield np.zeros(0, np.uint64)


def set_hash(shingles: np.ndarray) -> int:
    """Signed 64-bit hash of a whole set."""
    return int(words.mix(np.array([words.mix(shingles).sum(dtype=np.uint64)]) + np.uint64(len(shingles)))[0].astype(np.int64))


def _band(size: float) -> int:
    return int(np.log(size) / np.log(BAND) + 1e-9)


def tile_keys(shingles: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """Keys of the tiles of a set; linked sets that are not equal have a key in common.

    Linked sets of together s shingles differ in at most s * (100 - percent) /
    (100 + percent). They meet in the band of the larger one, so a set also
    appears in the next band if a larger partner may lie there. A band has more
    parts than differences, and some to spare: each set leaves out as many parts
    as are spare, those with the fewest shingles, which unrelated sets share most
    easily. Of the parts that two linked sets agree on, the fullest is left out
    by neither.
    """
    size, keys = len(shingles), []
    for band in range(_band(size), _band(size * 100 / percent) + 1) if size else ():
        largest = int(np.ceil(BAND ** (band + 1)))
        differences = 2 * largest * (100 - percent) // (100 + percent)
        if not differences:
            continue
        spare = 2 + differences // 4
        parts = differences + 1 + spare
        part = (((shingles >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)).astype(np.int64)
        start = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        content = np.zeros(parts, np.uint64)
        content[part[start]] = np.add.reduceat(words.mix(shingles), start)
        held = np.argsort(np.bincount(part, minlength=parts), kind="stable")[spare:].astype(np.uint64)
        keys.append(words.mix(content[held] + words.mix(held + np.uint64(band << 32))))
    return np.concatenate([np.zeros(0, np.uint64), *keys])


def _bitmap_bytes(size: int) -> int:
    return max(BITMAP_BITS, 1 << (SHINGLE_BITS * size - 1).bit_length()) // 8


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """Signature of a set: each shingle flips one of its bits, so sets differ in at least the bits that differ.

    Its size follows that of the set. The halves of a signature, laid over each
    other, are the one of half the size.
    """
    bits = 8 * _bitmap_bytes(len(shingles))
    flips = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8))


class Bitmaps:
    """Bitmaps of many sets, folded to every size that a smaller one among them has."""

    def __init__(self, bitmaps: list[bytes]):
        self.width = np.array([len(b) // 8 for b in bitmaps])
        self.place, self.rows = {}, {}
        larger = np.zeros((0, 0), np.uint64)
        for width in np.unique(self.width)[::-1].tolist():
            while larger.size and larger.shape[1] > width:
                larger = larger[:, : larger.shape[1] // 2] ^ larger[:, larger.shape[1] // 2 :]
            own = np.flatnonzero(self.width == width)
            rows = np.concatenate([np.flatnonzero(self.width > width), own])
            held = np.frombuffer(b"".join(bitmaps[i] for i in own.tolist()), np.uint64).reshape(-1, width)
            order = np.argsort(rows)
            larger = np.concatenate([larger, held])[order] if larger.size else held
            self.rows[width] = larger
            self.place[width] = np.cumsum(self.width >= width) - 1

    def differ(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Bits in which the bitmaps at places ``a`` and ``b`` differ, at the size of the smaller one."""
        width, out = np.minimum(self.width[a], self.width[b]), np.zeros(len(a), np.int64)
        for w, rows in self.rows.items():
            at = np.flatnonzero(width == w)
            if len(at):
                place = self.place[w]
                out[at] = np.bitwise_count(rows[place[a[at]]] ^ rows[place[b[at]]]).sum(1, dtype=np.int64)
        return out


def _hash_documents(docs: DataFrame, key: str, text: str, tiles: int, percent: int, width: int) -> DataFrame:
    """Packed rows: for tile group 0 and up (keys, sets), for group -1 (document keys, sets, sizes, text hashes, bitmaps)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, PACKED_ROWS) for whole in batches for at in range(0, whole.num_rows, PACKED_ROWS)):
            whole, size, keys, owners, bits = [], [], [], [], []
            seen: set[int] = set()
            for shingles in shingle_sets(batch.column(1), width):
                whole.append(set_hash(shingles) if len(shingles) else 0)
                size.append(len(shingles))
                if len(shingles) and whole[-1] not in seen:
                    seen.add(whole[-1])
                    keys.append(tile_keys(shingles, percent))
                    owners.append(np.full(len(keys[-1]), whole[-1]))
                    bits.append({"whole": whole[-1], "size": size[-1], "bitmap": bitmap(shingles).tobytes()})
            key_, owner = np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int64), *owners])
            group = ((key_ >> np.uint64(40)) % np.uint64(tiles)).astype(np.int32)
            order = np.argsort(group, kind="stable")
            found, start = np.unique(group[order], return_index=True)
            ends = np.append(start[1:], len(order))
            rows = [(-1, batch.column(0).to_numpy().astype("<i8"), np.array(whole, "<i8"), np.array(size, "<i8"), batch.column(2).to_numpy())]
            rows += [(g, key_[order[a:b]], owner[order[a:b]], size[:0], size[:0]) for g, a, b in zip(found.tolist(), start, ends)]
            columns = [pa.array([r[0] for r in rows], pa.int32()), *(pa.array([np.asarray(r[i]).tobytes() for r in rows], _NUMBERS) for i in (1, 2, 3, 4))]
            columns.append(pa.array([bits] + [[]] * (len(rows) - 1), pa.list_(_DESCRIBED)))
            yield pa.RecordBatch.from_arrays(columns, ["tiles", "keys", "sets", "sizes", "versions", "described"])

    rows = docs.select(F.col(key).cast("long"), F.col(text), F.xxhash64(text))
    return rows.mapInArrow(pack, "tiles int, keys binary, sets binary, sizes binary, versions binary, described array<struct<whole: long, size: long, bitmap: binary>>")


def _members(packed: DataFrame) -> DataFrame:
    """(doc_id, whole, size, version) of every document from the packed rows; ``version`` is the hash of its text."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(row[c], "<i8")) for c in packed_columns], ["doc_id", "whole", "size", "version"])

    packed_columns = ["keys", "sets", "sizes", "versions"]
    return packed.where("tiles = -1").select(*packed_columns).mapInArrow(unpack, "doc_id long, whole long, size long, version long")


def _shared_tiles(packed: DataFrame) -> DataFrame:
    """(tile, whole): the sets of every tile that holds at least two; tiles with the same sets are one."""

    def gather(table: pa.Table) -> pa.Table:
        key = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        owner = np.frombuffer(b"".join(table["sets"].to_pylist()), np.int64)
        order = np.lexsort((owner, key))
        key, owner = key[order], owner[order]
        new = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))[: len(key)]
        key, owner = key[new], owner[new]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1])[: len(key)])
        count = np.diff(np.append(start, len(key)))
        named = words.mix(np.add.reduceat(words.mix(owner.view(np.uint64)), start) + count.astype(np.uint64)) if len(start) else key[:0]
        once = np.zeros(len(start), bool)
        once[np.unique(named, return_index=True)[1]] = True
        shared = np.repeat((count > 1) & once, count)
        return pa.table({"tile": np.repeat(named, count)[shared].view(np.int64), "whole": owner[shared]})

    tiles = packed.where("tiles >= 0").select("tiles", "keys", "sets")
    return tiles.groupBy("tiles").applyInArrow(gather, "tile long, whole long").distinct()


def _candidates(tiles: DataFrame, sets: DataFrame, component: DataFrame | None, pick: str, percent: int, groups: int) -> DataFrame:
    """Pairs (src, dst) of sets that meet in a tile, are in different components and pass the bound of their bitmaps.

    ``pick`` says which: those with the ``first`` set of the tile, each set's
    ``nearest``, or ``all``. A crowded tile is cut into blocks, and a task compares
    two of them; for ``first``, each block has its own first set.
    """
    rows = tiles.withColumn("component", F.col("whole")) if component is None else tiles.join(component.withColumnRenamed("id", "whole"), "whole")
    mixed = rows.groupBy("tile").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low < high")
    mixed = mixed.select("tile", F.expr(f"(n - 1) div {BLOCK_SETS}").alias("last"))
    rows = rows.join(mixed, "tile").withColumn("block", F.pmod(F.xxhash64("whole"), F.col("last") + 1))
    others = "array(block)" if pick == "first" else "sequence(0, last)"
    pairs = F.explode(F.expr(f"transform({others}, other -> struct(least(block, other) as low, greatest(block, other) as high))"))
    rows = rows.select("tile", "whole", "component", "block", pairs.alias("blocks")).join(sets, "whole")

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("tile", "low", "high", "whole")])
        tile, low, high, whole, part, size, block = (table[c].to_numpy() for c in ("tile", "low", "high", "whole", "component", "size", "block"))
        bits = Bitmaps(table["bitmap"].to_pylist())
        start = np.flatnonzero(np.append(True, (tile[1:] != tile[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])))
        ends = np.append(start[1:], len(tile))
        src, dst = [start[:0]], [start[:0]]
        best, least = np.full(len(tile), -1), np.full(len(tile), np.iinfo(np.int64).max)

        def meet(a: np.ndarray, b: np.ndarray) -> None:
            # Sets differ at least as much as their sizes do, which spares most counting of bits.
            allowed = (100 - percent) * (size[a] + size[b])
            near = (part[a] != part[b]) & ((low[a] == high[a]) | (block[a] != block[b])) & ((100 + percent) * np.abs(size[a] - size[b]) <= allowed)
            a, b, allowed = a[near], b[near], allowed[near]
            differ = bits.differ(a, b)
            near = (100 + percent) * differ <= allowed
            a, b, differ = a[near], b[near], differ[near]
            if pick == "nearest":
                for one, other in ((a, b), (b, a)):
                    nearer = differ < least[one]
                    best[one[nearer]], least[one[nearer]] = other[nearer], differ[nearer]
            else:
                src.append(a)
                dst.append(b)

        if pick == "first":
            meet(np.repeat(start, ends - start), np.arange(len(tile)))
        else:
            end, here, ahead = np.repeat(ends, ends - start), np.arange(len(tile)), 1
            while len(here := here[here + ahead < end[here]]):
                meet(here, here + ahead)
                ahead += 1
            src.append(np.flatnonzero(best >= 0))
            dst.append(best[best >= 0])
        a, b = whole[np.concatenate(src)], whole[np.concatenate(dst)]
        return pa.table({"src": np.minimum(a, b), "dst": np.maximum(a, b)})

    # Many tiles go to a task together; their number follows the rows.
    groups = max(groups, tiles.count() // TASK_ROWS)
    rows = rows.select("*", "blocks.*").withColumn("task", F.pmod(F.xxhash64("tile", "blocks"), F.lit(groups))).drop("blocks")
    return rows.repartition(groups, "task").groupBy("task").applyInArrow(compare, "src long, dst long").distinct()


def _linked(percent: int) -> Column:
    def decide(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * shared >= percent * (len(x) + len(y) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(decide, "boolean")("shingles", "other_shingles")


def _verified(pairs: DataFrame, texts: DataFrame, owners: DataFrame, percent: int, width: int) -> DataFrame:
    """The pairs that link by exact intersection. Only the texts of sets in a pair are read and cut again."""

    def describe(column: pa.Array) -> pa.Array:
        found = [{"whole": set_hash(s) if len(s) else 0, "shingles": s.tobytes()} for s in shingle_sets(column, width)]
        return pa.array(found, pa.struct([("whole", pa.int64()), ("shingles", pa.binary())]))

    wanted = pairs.select(F.col("src").alias("whole")).unionByName(pairs.select(F.col("dst").alias("whole"))).distinct()
    held = texts.join(owners.join(wanted, "whole").select(F.col("doc_id").alias("key")), "key", "left_semi")
    held = held.select(F.arrow_udf(describe, "struct<whole: long, shingles: binary>")("text").alias("s")).select("s.*").dropDuplicates(["whole"])
    held = tables.stored(held, "jaccard")
    other = held.select(F.col("whole").alias("dst"), F.col("shingles").alias("other_shingles"))
    return pairs.join(held.withColumnRenamed("whole", "src"), "src").join(other, "dst").where(_linked(percent)).select("src", "dst")


def _grouped(docs: DataFrame, key: str, text: str, percent: int, width: int) -> DataFrame:
    """(doc_id, version, size, _group) of every row with a key; the group is null for texts without words."""
    docs = docs.where(F.col(key).isNotNull())
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    groups = max(8, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    packed = tables.stored(_hash_documents(docs, key, text, groups, percent, width), "jaccard")
    members = tables.stored(_members(packed), "jaccard")
    tiles = tables.stored(_shared_tiles(packed), "jaccard")
    ids = tiles.select(F.col("whole").alias("id")).distinct()
    sets = packed.where("tiles = -1").select(F.inline("described")).join(ids.withColumnRenamed("id", "whole"), "whole", "left_semi")
    sets = tables.stored(sets.dropDuplicates(["whole"]), "jaccard")
    owners = members.groupBy("whole").agg(F.min("doc_id").alias("doc_id"))

    found, links, pick = None, None, "first"
    while True:
        pairs = tables.stored(_candidates(tiles, sets, found, pick, percent, groups), "jaccard")
        new = tables.stored(_verified(pairs, texts, owners, percent, width), "jaccard")
        more = new.limit(1).count() > 0
        if more or found is None:
            links = new if links is None else links.unionByName(new)
            found = tables.stored(connected_components(ids, links), "jaccard")
        if pick == "all":
            break
        pick = "nearest" if more else "all"

    group = F.when(F.col("size") > 0, F.coalesce("component", "whole"))
    return members.join(found.withColumnRenamed("id", "whole"), "whole", "left").select("doc_id", "version", "size", group.alias("_group"))


def components(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs``.

    ``component_id`` is the smallest key reachable over links. Texts without
    words link with nothing. Rows that repeat a key appear as often; a null key
    is left out.
    """
    grouped = _grouped(docs, key, text, percent, width)
    smallest = grouped.where("_group is not null").groupBy(F.col("_group").alias("_g")).agg(F.min("doc_id").alias("_smallest"))
    labelled = grouped.join(smallest, F.col("_group") == F.col("_g"), "left")
    return labelled.select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("_smallest", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents: each document with the smallest id of its group."""
    return components(tables.read(spark, folder, "documents"))


def keep_one(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id, with all columns.

    Rows are judged by id and text together, so another text under a repeated id
    is a document of its own; of rows that repeat both, any one stays. Texts
    without words and rows without an id all stay.
    """
    grouped = _grouped(docs, "doc_id", "text", COPY_PERCENT, COPY_WORDS).where("_group is not null")
    row = F.struct("doc_id", "version")
    rows = tables.stored(grouped.groupBy("_group", "doc_id", "version").agg(F.count("*").alias("n")), "jaccard")
    first = rows.groupBy("_group").agg(F.min(row).alias("first"))
    marked = rows.join(first, "_group").where((row != F.col("first")) | (F.col("n") > 1))
    marked = tables.stored(marked.select(F.col("doc_id").alias("_id"), F.col("version").alias("_version"), (row == F.col("first")).alias("_first")), "jaccard")
    repeated = tables.stored(marked.where("_first"), "jaccard")

    def same(other: DataFrame) -> Column:
        return (docs["doc_id"] == other["_id"]) & (F.xxhash64(docs["text"]) == other["_version"])

    once = docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marked, same(marked), "left_anti").unionByName(once)
