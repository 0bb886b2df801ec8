"""Restoring disguised words: a noisy channel over characters, decoded with Viterbi.

Writers hide words by swapping letters for look-alikes (``1d10t``), spacing them
out (``i.d.i.o.t``, ``i d i o t``) or repeating letters (``idiooot``). Each
character of such a token is a column of a lattice: the letters it may stand
for, nothing at all, or a real word border. A trigram model of the corpus's own
letters and the price of each disguise decide which path was meant.
"""

from __future__ import annotations

import hashlib
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantry.llm import words

#: Letters that a look-alike character may stand for.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
#: Prices in natural-log units of reading a character as a look-alike, as filler, as a repetition or as a word border.
SWAPPED, FILLER, REPEATED, BORDER = 1.5, 1.0, 1.5, 3.0

SYMBOLS = 64
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % 37
_WORDS = words.byte_classes(words.WHITESPACE)
_LETTER = _SYMBOL > 0
_MARK = np.zeros(256, bool)
_MARK[list((string.digits + string.punctuation).encode())] = True
_LOOK_ALIKE = np.zeros(256, bool)
_LOOK_ALIKE[list("".join(LOOK_ALIKES).encode())] = True
#: Punctuation around a token; marks that may replace a letter stay.
_AROUND = "".join(c for c in string.punctuation if c not in LOOK_ALIKES).encode()


def letter_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each letter follows each two in all texts; every task sends one row per triple at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for _, _, data, borders in words.slices(batch.column(0)):
                symbol = _SYMBOL[words.LOWER[data]]
                symbol[borders[1:-1]] = 0
                total += np.bincount((symbol[:-2] * SYMBOLS + symbol[1:-1]) * SYMBOLS + symbol[2:], minlength=SYMBOLS**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["triple", "n"])

    found = docs.select(F.col(text).cast("string")).mapInArrow(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SYMBOLS**3)
    counts[found["triple"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def language_model(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a letter after two others, smoothed by its probability after one."""
    pair = counts.sum(axis=0) + 0.1
    pair /= pair.sum(axis=1, keepdims=True)
    return np.log((counts + 5.0 * pair) / (counts.sum(axis=2, keepdims=True) + 5.0)).astype(np.float32)


def _readings(char: str, before: str) -> list[tuple[str, float]]:
    """What a character may stand for, with prices; an empty string is nothing, a space a word border."""
    found = [(letter, SWAPPED) for letter in LOOK_ALIKES.get(char, "")]
    if char.isalpha():
        found.append((char, 0.0))
        if char == before:
            found.append(("", REPEATED))
    else:
        found += [("", BORDER if found else FILLER), (" ", BORDER)]
    return found


def restore(token: str, model: np.ndarray) -> str:
    """The likeliest clean reading of a lower-case token, as words between spaces."""
    best: dict[tuple[int, int], tuple[float, str]] = {(0, 0): (0.0, "")}
    before = ""
    for char in [*token, None]:
        following: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (price, said) in best.items():
            for letter, extra in [(" ", 0.0)] if char is None else _readings(char, before):
                x, y, total = a, b, price + extra
                for byte in letter.encode():
                    symbol = int(_SYMBOL[byte])
                    total -= float(model[x, y, symbol])
                    x, y = y, symbol
                if (x, y) not in following or total < following[x, y][0]:
                    following[x, y] = (total, said + letter)
        best, before = following, char
    return min(best.values())[1].strip()


def suspicious(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which tokens have more than one path in the lattice: marks between letters, a look-alike beside a letter, or a letter three times in a row."""
    letter, mark, alike = _LETTER[data], _MARK[data], _LOOK_ALIKE[data]
    inner = np.zeros(len(data), np.int64)
    inner[1:] = (mark[1:] & letter[:-1]) | (letter[1:] & mark[:-1])
    # More than the two changes that punctuation around a word makes.
    inner[1:] += 3 * ((alike[1:] & letter[:-1]) | (letter[1:] & alike[:-1]))
    inner[2:] += 2 * (letter[2:] & (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]))
    total = np.append(0, np.cumsum(inner))
    # One change between letter and mark is a word with punctuation before or after it.
    first, last = mark[start], mark[end - 1]
    return total[end] - np.where(start > 0, total[np.minimum(start + 1, end)], total[start]) > first.astype(int) + last


def clean_words(data: np.ndarray, borders: np.ndarray, model: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bytes, start, end, row) of all words, those of suspicious tokens restored.

    Single letters and look-alikes that follow each other are read as one
    spaced-out token, unless none of them is a letter.
    """
    lowered = words.LOWER[data]
    start, end, row = words.split(lowered, borders, _WORDS)
    if not len(start):
        return lowered, start, end, row
    odd = suspicious(lowered, start, end)
    letter = _LETTER[lowered[start]]
    single = (end - start == 1) & (letter | _LOOK_ALIKE[lowered[start]])
    near = single[1:] & single[:-1] & (row[1:] == row[:-1])
    run = np.flatnonzero(np.diff(np.concatenate([[False], near, [False]]).astype(np.int8))).reshape(-1, 2)
    spaced = [(a, b + 1) for a, b in run.tolist() if b - a >= 2 and letter[a : b + 1].any()]
    raw, restored, rows, seen = lowered.tobytes(), [], [], _readings_of(model)
    for a, b in [*((k, k + 1) for k in np.flatnonzero(odd).tolist()), *spaced]:
        token = raw[start[a] : end[b - 1]].strip(_AROUND)
        for word in _remembered(token, model, seen).split():
            restored.append(word.encode())
            rows.append(row[a])
        odd[a:b] = True
    lengths = np.array([len(w) for w in restored], np.int64)
    added = len(lowered) + np.cumsum(lengths) - lengths
    kept = ~odd
    # Punctuation before and after plain words is not part of them.
    first = start[kept] + _MARK[lowered[start[kept]]]
    last = end[kept]
    for _ in range(3):
        last = last - ((last > first) & _MARK[lowered[last - 1]])
    flat = np.concatenate([lowered, np.frombuffer(b"".join(restored), np.uint8)])
    return flat, np.append(first, added), np.append(np.maximum(first, last), added + lengths), np.append(row[kept], rows).astype(np.int64)


#: Readings of tokens by the letter model last used, under a hash of that model.
_SEEN: dict[bytes, dict[bytes, str]] = {}


def _readings_of(model: np.ndarray) -> dict[bytes, str]:
    """What the worker remembers of this model's readings."""
    name = hashlib.blake2b(np.ascontiguousarray(model)).digest()
    if name not in _SEEN:
        _SEEN.clear()
        _SEEN[name] = {}
    return _SEEN[name]


def _remembered(token: bytes, model: np.ndarray, seen: dict[bytes, str]) -> str:
    """``restore`` of a token, kept in ``seen`` for the next time it occurs."""
    if token not in seen:
        if len(seen) > 200_000:
            seen.clear()
        seen[token] = restore(token.decode(errors="ignore"), model)
    return seen[token]
