"""Personal data: exact patterns, and a character tagger that finds further forms of them.

The tagger (:mod:`tenantry.llm.tagger`) learns from spans that the patterns
mark, and from rewritten forms of them (``name (at) host``, a phone number
without its plus sign). Every kind of data looked for has a digit, an ``@`` or
the word *at* in its place, so the tagger reads the stretches of text around
those clues. Overlapping spans are then reconciled: the surest win, and patterns
always stay.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry.llm import tables
from tenantry.llm.tagger import Tagger, fit

Span = tuple[int, int, int, float]

KINDS = ("email", "ip", "card", "phone")
WINDOW = 64
#: Longer parts of a text are read in pieces. An address has at most 254 characters, and some more if written out.
LONGEST, OVERLAP = 1024, 320
#: The tagger is fitted on at most so many windows, cut from at most so many texts.
TRAINING_ROWS = 1_000
TRAINING_WINDOWS = 25_000
#: How often the tagger sees each text with personal data in rewritten form.
REWRITTEN = 4
#: A span is added only if the tagger is at least this sure of each of its characters.
SURE = 0.9

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: An @ with its blanks, also written out: in brackets, or as a word of its own.
_AT = r"(?i:\x20?(?:@|[(\[]\x20?at\x20?[)\]])\x20?|[\x09-\x0D\x20]at[\x09-\x0D\x20])"
_ANY_AT = re.compile(_AT)
_CLUE = re.compile(f"[0-9]|{_AT}")
_NAME = re.compile(r"[A-Za-z0-9._%+-]*")
_SIGNS = "@.+-()_%=\":/,' \n"
_REWRITES = {0: (("@", " (at) "), ("@", " [at] "), ("@", "(at)"), ("@", " at "), ("@", " @ ")), 1: ((".", "[.]"), (".", " . ")), 2: (("", ""),), 3: (("+", ""), ("+", "00"))}


def _luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def possible(kind: int, span: str) -> bool:
    """Whether the numbers of a span can be of its kind: parts of an IP address, digits of a card or phone number."""
    digits = re.sub("[^0-9]", "", span)
    if KINDS[kind] == "ip":
        parts = re.findall("[0-9]+", span)
        return len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in parts)
    if KINDS[kind] == "card":
        return 14 <= len(digits) <= 19 and _luhn(digits)
    return KINDS[kind] == "email" or 10 <= len(digits) <= 15


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all pattern matches, in order.

    Per kind, matches are leftmost and do not overlap; a match with impossible
    numbers is dropped as a whole.
    """
    found, free = [], 0
    for at in re.finditer("@", text):
        start = at.start()
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        if start < at.start() and (host := _DOMAIN.match(text, at.end())):
            found.append((start, 0, host.end()))
            free = host.end()
        else:
            free = max(free, at.end())
    for kind, pattern in enumerate((_IP, _CARD, _PHONE), 1):
        found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if possible(kind, m.group())]
    return sorted(found)


def _symbols(text: str) -> np.ndarray:
    """Each character's class: digit, small or capital ASCII letter, other letter, one of a few signs, or part of an @ in any form."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    classes = np.full(128, 4)
    classes[48:58], classes[65:91], classes[97:123] = 1, 2, 3
    classes[[ord(c) for c in _SIGNS]] = np.arange(5, 5 + len(_SIGNS))
    symbols = np.where(points < 128, classes[np.minimum(points, 127)], 3)
    for at in _ANY_AT.finditer(text):
        symbols[at.start() : at.end()] = N_SYMBOLS - 1
    return symbols


N_SYMBOLS = 6 + len(_SIGNS)


def _windows(text: str) -> list[int]:
    """Starts of windows that overlap by half and together hold every clue with its surroundings."""
    half = WINDOW // 2
    steps = {m.start() // half for m in _CLUE.finditer(text)}
    return sorted({max(0, s + d) * half for s in steps for d in (-1, 0)})


def _stretches(text: str) -> list[tuple[int, int]]:
    """(start, length) of the parts of a text to read at once: its windows, joined where they meet.

    They also hold all of the names and hosts next to a clue, however long these
    are. Only a part of more than ``LONGEST`` characters is cut, with an overlap
    that holds the longest address.
    """
    half, turned, reach, steps = WINDOW // 2, text[::-1], 0, set()
    for clue in _CLUE.finditer(text):
        start = len(text) - _NAME.match(turned, len(text) - clue.start()).end() if clue.start() >= reach else clue.start()
        reach = _NAME.match(text, clue.end()).end() if clue.end() >= reach else reach
        steps.update(range(max(0, start // half - 1), reach // half + 2))
    known = np.array(sorted(steps), np.int64)
    out = []
    for run in np.split(known, np.flatnonzero(np.diff(known) > 1) + 1) if len(known) else ():
        start, end = int(run[0]) * half, int(run[-1] + 1) * half
        while end - start > LONGEST:
            out.append((start, LONGEST))
            start += LONGEST - OVERLAP
        out.append((start, end - start))
    return out


def _cut(symbols: np.ndarray, start: int, length: int = WINDOW) -> np.ndarray:
    part = symbols[start : start + length]
    return np.pad(part, (0, length - len(part)))


def _rewritten(span: str, kind: int, words: list[str], draw: np.random.Generator) -> str:
    """Another way to write the data of a span; most addresses also get a name and a host of other words of the text."""
    old, new = _REWRITES[kind][draw.integers(len(_REWRITES[kind]))]
    if kind == 0 and words and draw.integers(4):
        name, host = (".".join(draw.choice(words, draw.integers(1, 4))) for _ in range(2))
        span = f"{name}@{host}.{span.rsplit('.', 1)[1]}"
    return span.replace(old, new) if old else span


def training_windows(texts: list[str], seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Windows of symbols and tags from pattern spans; texts with spans also appear with them rewritten."""
    draw = np.random.default_rng(seed)
    symbols, tags = [np.zeros((0, WINDOW), np.uint8)], [np.zeros((0, WINDOW), np.uint8)]
    for text, changed in ((t, c) for t in texts for c in ([False] + [True] * REWRITTEN if exact_spans(t) else [False])):
        parts, marks, last = [], [], 0
        words = re.findall("[A-Za-z]+", text) if changed else []
        for start, kind, end in exact_spans(text):
            if start < last:
                continue
            span = _rewritten(text[start:end], kind, words, draw) if changed else text[start:end]
            parts += [text[last:start], span]
            marks += [np.zeros(start - last, np.int64), np.append(1 + 2 * kind, np.full(len(span) - 1, 2 + 2 * kind))]
            last = end
        whole = "".join([*parts, text[last:]])
        mark = np.concatenate([*marks, np.zeros(len(text) - last, np.int64)])
        known, mark = _symbols(whole).astype(np.uint8), mark.astype(np.uint8)
        for start in _windows(whole):
            if not changed or mark[start : start + WINDOW].any():
                symbols.append(_cut(known, start)[None])
                tags.append(_cut(mark, start)[None])
    return np.concatenate(symbols), np.concatenate(tags)


def train(docs: DataFrame, **settings: float) -> Tagger:
    """Fit on windows of the ``text`` of a bounded number of ``docs``, those with the smallest hashes of their ``doc_id``.

    The windows are cut where the texts are, and a bounded number of them is fetched.
    """

    def cut(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            symbols, tags = training_windows([text], zlib.crc32(text.encode()))
            out.append([row.tobytes() for row in np.concatenate([symbols, tags], 1)])
        return pa.array(out, pa.list_(pa.binary()))

    telling = docs.where(F.col("text").rlike("[0-9@]"))
    chosen = telling.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = telling.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi")
    windows = texts.select("doc_id", F.posexplode(F.arrow_udf(cut, "array<binary>")("text")).alias("place", "window"))
    order = F.xxhash64("doc_id", "place")
    got = windows.orderBy(order, "doc_id", "place", "window").limit(TRAINING_WINDOWS).select("window").toArrow()
    rows = np.frombuffer(b"".join(got["window"].to_pylist()), np.uint8).reshape(-1, 2 * WINDOW)
    return fit(rows[:, :WINDOW], rows[:, WINDOW:], N_SYMBOLS, 1 + 2 * len(KINDS), **settings)


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """(start, kind, end, sureness) of the spans that the tagger sees in each text, reconciled over its stretches.

    A span cut by the border of a stretch is left to the neighbour that holds it
    whole. Of overlapping spans the surest stays, the longer one in a tie.
    """
    places: dict[int, list[tuple[int, int]]] = {}
    for k, text in enumerate(texts):
        for start, length in _stretches(text):
            places.setdefault(length, []).append((k, start))
    known = {k: _symbols(texts[k]) for k in sorted({k for same in places.values() for k, _ in same})}
    seen: list[dict[tuple[int, int, int], float]] = [{} for _ in texts]
    for length, same in places.items():
        many = max(1, 1024 * WINDOW // length)
        for block in (same[at : at + many] for at in range(0, len(same), many)):
            paths, sure = tagger.decode(np.stack([_cut(known[k], start, length) for k, start in block]))
            for i in np.flatnonzero((paths > 0).any(1)).tolist():
                (k, offset), path = block[i], paths[i]
                edge = np.flatnonzero(np.append(True, (path[1:] + 1) // 2 != (path[:-1] + 1) // 2) | (path % 2 == 1))
                for a, b in zip(edge.tolist(), [*edge[1:].tolist(), length]):
                    whole = (a > 0 or offset == 0) and (b < length or offset + b >= len(texts[k])) and offset + b <= len(texts[k])
                    if path[a] and whole:
                        span = (offset + a, (int(path[a]) - 1) // 2, offset + b)
                        seen[k][span] = max(seen[k].get(span, 0.0), float(sure[i, a:b].min()))
    out = []
    for spans in seen:
        kept: list[Span] = []
        for (start, kind, end), p in sorted(spans.items(), key=lambda s: (-s[1], s[0][0] - s[0][2], s[0])):
            if all(end <= a or start >= b for a, _, b, _ in kept):
                kept.append((start, kind, end, p))
        out.append(sorted(kept))
    return out


_FOUND = "array<struct<kind: string, start: int, end: int, exact: boolean>>"
_FOUND_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())]))


def find(text: Column, tagger: Tagger) -> Column:
    """All spans of personal data of a text, by start and kind; none for null. Places count code points."""

    def spans(texts: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        rows = np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, _CLUE.pattern), False).to_numpy(zero_copy_only=False))
        for at in range(0, len(rows), 200):
            block = rows[at : at + 200]
            values = texts.take(pa.array(block)).to_pylist()
            for row, value, seen in zip(block.tolist(), values, tagged_spans(values, tagger)):
                exact = exact_spans(value)
                more = [(a, k, b) for a, k, b, p in seen if p >= SURE and _CLUE.search(value, a, b) and possible(k, value[a:b]) and all(b <= x or a >= y for x, _, y in exact)]
                marked = sorted([(*s, True) for s in exact] + [(*s, False) for s in more])
                out[row] = [{"kind": KINDS[k], "start": a, "end": b, "exact": e} for a, k, b, e in marked]
        return pa.array(out, _FOUND_ARROW)

    return F.arrow_udf(spans, _FOUND)(text)


def _digest(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and digest of the exact matches, and all spans.

    A null text has none. What the tagger adds obeys the same rules for numbers
    as the exact matches.
    """
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", find(F.col("text"), train(docs)).alias("found"))
    exact = F.filter("found", lambda s: s["exact"])
    kinds = F.transform(exact, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_digest(exact), 256).alias("base_sha256"), _digest(F.col("found")).alias("spans"))
