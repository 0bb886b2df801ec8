"""Line dedup: drop lines that repeat, or nearly repeat, an earlier line of the corpus.

Two lines within k edits of each other agree on at least one of k + 1 segments,
shifted by at most k places. So every line is listed under its segments, and
looked up by the substrings of its own that could equal a segment of a line of
similar length. The few lines that share a segment with another meet where they
agree in all text but the places of two edits, so that variants of one line make
few pairs. The lines that meet are compared by a banded, bit-parallel edit
distance. Everything is a column expression; lines travel as 128-bit hashes, and
only those with a possible partner are read again as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tenantry.llm import tables

EDITS = 2
#: Shorter lines may differ in fewer edits, in step with their length: from half of it on, in one of two.
SHORTEST = 24
#: Parts, a power of two, into which a line is cut to say where it may differ.
PARTS = 16


def _places(edits: int) -> list[tuple[int, int, int]]:
    """(less, i, shift): segment ``i`` of a line ``less`` characters shorter, moved by ``shift`` in this one.

    These are all segments that an equally long or shorter line within ``edits``
    edits could share: before segment i there are at most i edits if it is the
    first to match, and after it at most ``edits`` - i, which leaves few shifts
    for each segment. Those without less and shift are the line's own segments,
    under which it is listed. Of two equally long lines with up to two edits, one
    sees the other moved to the right, if at all, so moves to the left are left out.
    """
    return [
        (less, i, shift)
        for less in range(edits + 1)
        for i in range(edits + 1)
        for shift in range(max(0 if less == 0 and edits <= 2 else -i, less - (edits - i)), min(i, less + edits - i) + 1)
    ]


def keyed(lines: DataFrame, edits: int) -> DataFrame:
    """``lines`` once per place, with the key of the segment there (its length of line, number and text) and whether it is ``own``.

    Keys are computed after the places are dealt out, which keeps the compiled code short.
    """
    places = [F.struct(F.lit(less).alias("less"), F.lit(i).alias("i"), F.lit(shift).alias("shift")) for less, i, shift in _places(edits)]
    rows = lines.select("*", F.inline(F.array(*places)))
    length = F.col("n") - F.col("less")
    # The last segments are one longer, as far as the remainder goes.
    usual = edits + 1 - length % (edits + 1)
    size = F.floor(length / (edits + 1)).cast("int")
    start = size * F.col("i") + F.greatest(F.lit(0), F.col("i") - usual) + F.col("shift")
    part = F.substring(F.col("line"), start + 1, size + (F.col("i") >= usual).cast("int"))
    return rows.withColumn("key", F.xxhash64(length, "i", part)).withColumn("own", (F.col("less") == 0) & (F.col("shift") == 0))


def _gaps(edits: int) -> list[tuple[int, int, int, int, int]]:
    """(less, parts, first, last, shift): where a line may differ from one ``less`` characters shorter.

    Of two lines cut into ``parts``, all is equal before part ``first`` and after
    part ``last``. Two edits in neighbouring parts leave it at that. Otherwise one
    is in each, and the text between is equal too, moved by ``shift``. Parts are
    as large as they can be with one or two of them between the edits; with two,
    the first one has an even number, or larger parts would do. Of equally long
    lines, the one whose text is moved to the right counts as the longer.
    """
    near = [(less, PARTS, i, i + 1, 0) for less in range(edits + 1) for i in range(PARTS - 1)]
    sizes = [2**power for power in range(2, PARTS.bit_length())] if edits > 1 else []
    moves = [(0, 0), (0, 1), (1, 0), (1, 1), (2, 1)]
    return near + [(less, parts, i, i + gap, shift) for parts in sizes for gap in (2, 3) for i in range(0, parts - gap, gap - 1) for less, shift in moves]


def keyed_by_rest(lines: DataFrame, edits: int) -> DataFrame:
    """(key, half, own, first, last): ``lines`` once per gap, with the key of all text outside it, for one or two ``edits``.

    Lines within the edits share a key under which both ``first`` and ``last``,
    the hashes of the parts with an edit, differ.
    """
    names = ("less", "parts", "i", "j", "shift")
    gaps = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(names, gap)]) for gap in _gaps(edits)])
    # With four bytes for each character, a piece is found without reading all that is before it.
    rows = lines.select("n", "half", F.encode("line", "UTF-32").alias("line")).select("*", F.inline(gaps))
    length = F.col("n") - F.col("less")

    def cut(part: Column) -> Column:
        return F.floor(part * length.cast("long") / F.col("parts")).cast("int")

    rows = rows.select("*", *[cut(F.col(part) + more).alias(f"{part}{more}") for part in "ij" for more in (0, 1)])

    def text(start: str | Column, end: str | Column, shift: Column) -> Column:
        start, end = (F.col(c) if isinstance(c, str) else c for c in (start, end))
        return F.substring(F.col("line"), 4 * (start + shift) + 1, 4 * (end - start))

    less, one_gap = F.col("less"), F.col("j") == F.col("i") + 1
    before, after = text(F.lit(0), "i0", F.lit(0)), text("j1", length, less)
    return rows.select(
        F.xxhash64(length, "parts", "i", "j", before, text("i1", "j0", F.col("shift")), after).alias("key"),
        "half",
        ((less == 0) & (F.col("shift") == 0)).alias("own"),
        F.when(one_gap, F.col("half")).otherwise(F.xxhash64(text("i0", "i1", F.lit(0)))).alias("first"),
        F.when(one_gap, F.col("half")).otherwise(F.xxhash64(text("j0", "j1", less))).alias("last"),
    )


def within(a: Column, b: Column, edits: int) -> Column:
    """Whether two array columns of characters are within ``edits`` edits.

    Bit d of ``state[e]`` says that the first j characters of ``a`` and the
    first j + d - ``edits`` of ``b`` can be matched with at most e edits. One
    step of bit operations per character of ``a`` moves all of the band.
    """
    band, full = 2 * edits + 1, (1 << (2 * edits + 1)) - 1

    def close(states: list[Column]) -> list[Column]:
        # Skipping a character of b moves one place up the band for one edit.
        out = [states[0]]
        for state in states[1:]:
            out.append(state.bitwiseOR(F.shiftleft(out[-1], 1)).bitwiseAND(F.lit(full)))
        return out

    def struct(states: list[Column]) -> Column:
        return F.struct(*[s.cast("int").alias(f"e{e}") for e, s in enumerate(states)])

    def step(state: Column, j: Column) -> Column:
        char = F.get(a, j)
        same = [F.when(F.get(b, j + d - edits) == char, F.lit(1 << d)).otherwise(F.lit(0)) for d in range(band)]
        match = sum(same[1:], same[0])
        moved = [state["e0"].bitwiseAND(match)]
        for e in range(1, edits + 1):
            fewer = state[f"e{e - 1}"]
            moved.append(state[f"e{e}"].bitwiseAND(match).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1)))
        return struct(moved)

    # Places past the end of b never match, and the closing step runs before each character.
    def closed_step(state: Column, j: Column) -> Column:
        return _let(struct(close([state[f"e{e}"] for e in range(edits + 1)])), lambda s: step(s, j))

    start = struct([F.lit(1 << edits)] * (edits + 1))
    places = F.when(F.size(a) > 0, F.sequence(F.lit(0), F.size(a) - 1)).otherwise(F.array().cast("array<int>"))
    end = F.size(b) - F.size(a) + edits
    last = F.aggregate(places, start, closed_step, lambda s: close([s[f"e{e}"] for e in range(edits + 1)])[-1])
    return F.when(end.between(0, 2 * edits), F.getbit(last, end) == 1).otherwise(False)


def without_shared_ends(a: Column, b: Column) -> Column:
    """(x, y): two texts cut down to what lies between their shared start and shared end.

    The edit distance of the rest is that of the whole texts. The shared start is
    found in blocks of halving size. Turning the texts round brings their ends to
    the front; the second time turns them back.
    """
    sizes = F.array(*[F.lit(2**power) for power in range(17, -1, -1)])

    def cut_and_turn(pair: Column) -> Column:
        def grown(same: Column, size: Column) -> Column:
            equal = F.substring(pair["x"], same + 1, size) == F.substring(pair["y"], same + 1, size)
            return same + F.when(equal, size).otherwise(0)

        def rest(same: Column) -> Column:
            return F.struct(*[F.reverse(F.substring(pair[name], same + 1, F.char_length(pair[name]))).alias(name) for name in "xy"])

        return _let(F.aggregate(sizes, F.lit(0), grown), rest)

    return _let(_let(F.struct(a.alias("x"), b.alias("y")), cut_and_turn), cut_and_turn)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def lines_of(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, version, place, line, n) of every line that is not blank; ``version`` tells texts of the same id apart."""
    rows = docs.select(F.col(key).alias("doc_id"), F.xxhash64(text).alias("version"), F.posexplode(F.split(text, "\n")).alias("place", "line"))
    return rows.where(F.col("line").rlike(r"\S")).withColumn("n", F.char_length("line"))


def _named(lines: DataFrame) -> DataFrame:
    return lines.withColumn("id", F.struct(F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line", "n").alias("b")))


def parities(parts: Column) -> Column:
    """64 bits, each the parity of the ``parts`` of a text that hash to it."""
    return F.aggregate(parts, F.lit(0).cast("long"), lambda bits, p: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(p), F.lit(64)))))


def _characters(text: str | Column) -> Column:
    return F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))


def _neighbours(characters: Column) -> Column:
    """Each of an array of characters with the one after it, the last one alone."""
    return F.transform(characters, lambda c, i: F.concat(c, F.coalesce(F.get(characters, i + 1), F.lit(""))))


def near_pairs(lines: DataFrame, edits: int = EDITS, shortest: int = SHORTEST) -> DataFrame:
    """(x, y) ids of all different lines within the edits that their length allows, each pair once.

    The shorter line of a pair allows ``edits`` edits from ``shortest`` characters
    on, and below that the same share of its length, rounded down.
    """
    found = _pairs_within(lines, edits, shortest)
    for fewer in range(edits - 1, 0, -1):
        # The first lengths that allow this many edits, and one more.
        low, high = (-(-shortest * e // edits) for e in (fewer, fewer + 1))
        short = lines.where(F.col("n").between(low, high - 1 + fewer)).select("id", "line", "n").distinct()
        found = found.unionByName(_pairs_within(tables.stored(short, "lines"), fewer, low, high))
    return found


def _pairs_within(lines: DataFrame, edits: int, shortest: int, below: int | None = None) -> DataFrame:
    """(x, y) ids of different lines within ``edits`` edits, the shorter one of ``shortest`` to ``below`` - 1 characters."""
    long = lines.where(F.col("n") >= max(shortest, edits + 1))
    if below is not None:
        long = long.where(F.col("n") < below + edits)
    both, texts = alike_pairs(long, edits)
    for name in "xy":
        both = both.join(texts.select(F.col("id").alias(name), F.col("line").alias(f"line_{name}")), name)

    if below is not None:
        both = both.where(F.least(F.char_length("line_x"), F.char_length("line_y")) < below)

    def close(rest: Column) -> Column:
        characters = F.struct(*[_characters(rest[name]).alias(name) for name in "xy"])
        return _let(characters, lambda c: within(c["x"], c["y"], edits))

    return both.where(_let(without_shared_ends(F.col("line_x"), F.col("line_y")), close)).select("x", "y")


def alike_pairs(long: DataFrame, edits: int) -> tuple[DataFrame, DataFrame]:
    """(x, y) ids of all different lines that may be within ``edits`` edits, and the texts of such lines by id.

    Only lines that share a segment with a different line go on, which few do.
    They meet by the rest of their text, each under the same number of keys
    however many share its segment, so the work grows with the lines. Lines that
    meet are compared inside the join by the parities of their words, characters
    and neighbouring characters, so most that are further apart make no pair.
    """
    # Half of the id is enough to meet; lines that share it are told apart by the whole id below.
    named = long.select("id", "line", "n", F.col("id.a").alias("half"))
    sharing = Window.partitionBy("key")

    def shared(dealt: DataFrame, part: str) -> DataFrame:
        """Rows whose key is a line's own and has different values of ``part``."""
        found = dealt.withColumn("low", F.min(part).over(sharing)).withColumn("high", F.max(part).over(sharing))
        return found.withColumn("listed", F.max("own").over(sharing)).where("low <> high and listed").drop("low", "high", "listed")

    members = shared(keyed(named.drop("id"), edits).select("key", "half", "own"), "half").select("half").distinct()
    texts = named.join(members, "half", "left_semi").dropDuplicates(["id"])
    for name, parts in (("words", F.split("line", " ")), ("characters", _characters("line")), ("neighbours", _let(_characters("line"), _neighbours))):
        texts = texts.withColumn(name, parities(parts))
    texts = tables.stored(texts, "lines")

    if edits <= 2:
        dealt = keyed_by_rest(texts, edits)
    else:
        # More than two edits could be anywhere in the rest of the text.
        dealt = keyed(texts.select("line", "n", "half"), edits).select("key", "half", "own", F.col("half").alias("first"), F.col("half").alias("last"))
    meeting = tables.stored(shared(shared(dealt, "first"), "last"), "lines")

    # An edit changes three words at most (it can split one in two), two characters, and four pairs of neighbours.
    most = {"words": 3, "characters": 2, "neighbours": 4}

    def side(rows: DataFrame, name: str) -> DataFrame:
        found = rows.join(texts.select("half", "id", *most), "half")
        return found.select("key", *[F.col(c).alias(f"{c}_{name}") for c in ("id", "first", "last", *most)])

    x, y = side(meeting.where("own"), "x"), side(meeting, "y")
    alike = (x["key"] == y["key"]) & (F.col("id_x") != F.col("id_y"))
    for name, changes in most.items():
        alike &= F.bit_count(F.col(f"{name}_x").bitwiseXOR(F.col(f"{name}_y"))) <= changes * edits
    apart = (F.col("first_x") != F.col("first_y")) & (F.col("last_x") != F.col("last_y"))
    both = x.join(y, alike & apart).select(F.least("id_x", "id_y").alias("x"), F.greatest("id_x", "id_y").alias("y")).distinct()
    return both, texts


def repeated_lines(docs: DataFrame, edits: int = EDITS, shortest: int = SHORTEST) -> DataFrame:
    """(doc_id, version, place) of every line to drop.

    A line stays only where it is first seen, in order of document and place,
    and only if no earlier line is near it (see :func:`near_pairs`). Rows that
    repeat both id and text count as one row.
    """
    lines = _named(lines_of(docs))
    seen = tables.stored(lines.select("id", "doc_id", "version", "place"), "lines")
    first = seen.groupBy("id").agg(F.min(F.struct("doc_id", "version", "place")).alias("first"), F.count("*").alias("times"))
    first = tables.stored(first, "lines")
    pairs = near_pairs(lines, edits, shortest)
    dated = pairs.join(first.select(F.col("id").alias("x"), F.col("first").alias("fx")), "x").join(
        first.select(F.col("id").alias("y"), F.col("first").alias("fy")), "y"
    )
    late = tables.stored(dated.select(F.when(F.col("fx") < F.col("fy"), F.col("y")).otherwise(F.col("x")).alias("id")).distinct(), "lines")
    known = first.join(late.withColumn("near", F.lit(True)), "id", "left").where("times > 1 or near")
    marked = seen.join(known, "id").where(F.col("near").isNotNull() | (F.struct("doc_id", "version", "place") != F.col("first")))
    return marked.select("doc_id", "version", "place")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line, exactly or with few edits.

    Blank lines stay. A null text stays null and has no lines. Rows that repeat
    an id with another text are documents of their own; rows that repeat both
    are treated alike.
    """
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    gone = repeated_lines(docs).groupBy(F.col("doc_id").alias("_id"), F.col("version").alias("_version")).agg(F.collect_set("place").alias("gone"))
    same = (docs["doc_id"] == gone["_id"]) & (F.xxhash64(docs["text"]) == gone["_version"])
    marked = docs.join(gone, same, "left").withColumn("gone", F.coalesce("gone", F.array().cast("array<int>")))
    lines = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("gone"))
    kept = _let(F.struct(lines.alias("lines"), left.alias("left")), lambda s: F.transform(s["left"], lambda place: F.get(s["lines"], place)))
    text = F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(kept, "\n"))
    return marked.select("doc_id", F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"), F.size("gone").alias("n_dropped"), text.alias("text"))
