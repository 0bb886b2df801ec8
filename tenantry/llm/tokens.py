"""Encoding Arrow text columns with a ``tokenizers`` file, each distinct word once per worker."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tenantry.llm import words

#: Distinct words a worker remembers; beyond that it starts over with the latest ones.
REMEMBERED = 2_000_000
_SLICE = 1 << 20
_BLOCK = 2_000
#: Bytes that begin white space: a space before one of them does not start a word for certain.
_NOT_A_START = np.zeros(256, bool)
_NOT_A_START[[*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3]] = True


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers start[0], start[0]+1, ... of every range (start, length), one after the other."""
    ends = np.cumsum(length)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(start - (ends - length), length)


class Encoder:
    """Encodes texts as one array of ids and a count per text, equal to encoding every text whole.

    Byte-level vocabularies split a text before every space that a word
    follows, so such pieces can be encoded apart. Each distinct piece, known by
    its 64-bit hash, goes through the tokenizer once. With other vocabularies
    every text is encoded whole.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            settings = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        before = settings.get("pre_tokenizer") or {}
        self.by_piece = not settings.get("normalizer") and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.bytes_of[number] = len(token)
        self.dtype = np.dtype("<u2" if len(self.bytes_of) <= 1 << 16 else "<u4")
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start, self.length = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.pool = np.zeros(0, self.dtype)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, self.dtype) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in turn, number of ids of each text); null is an empty text."""
        if not self.by_piece:
            found = self._ids([t or "" for t in texts.to_pylist()])
            return np.concatenate([np.zeros(0, self.dtype), *found]), np.array([len(x) for x in found], np.int64)
        ids, counts = [np.zeros(0, self.dtype)], [np.zeros(0, np.int64)]
        for first, last, data, borders in words.slices(texts, _SLICE):
            begins = np.zeros(len(data), bool)
            begins[:-1] = (data[:-1] == 32) & ~_NOT_A_START[data[1:]]
            begins[borders[:-1][borders[1:] > borders[:-1]]] = True
            start = np.flatnonzero(begins)
            end = np.append(start[1:], len(data)) if len(start) else start
            distinct, where, piece = np.unique(words.hashes(data, start, end), return_index=True, return_inverse=True)
            at = self._places(distinct, data, start[where], end[where])[piece]
            length = self.length[at]
            ids.append(self.pool[ragged(self.start[at], length)])
            row = np.searchsorted(borders, start, "right") - 1
            counts.append(np.bincount(row, length, last - first).astype(np.int64))
        return np.concatenate(ids), np.concatenate(counts)

    def _places(self, distinct: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where the distinct pieces are remembered; encodes those that are not yet."""
        if len(self.known) > REMEMBERED:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.append(self.known, np.uint64(0))[at] != distinct if len(self.known) else np.ones(len(distinct), bool)
        new |= at == len(self.known)
        if new.any():
            self._learn(distinct[new], data, start[new], end[new])
            at = np.searchsorted(self.known, distinct)
        return at

    def _learn(self, hashes: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        # Pieces that start with a space stay apart when written one after another, so a
        # block of them is encoded at once and cut by the bytes that each id stands for.
        joined = data[start] == 32
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        hashes, start, end = hashes[order], start[order], end[order]
        n = int(joined.sum())
        cuts = [*range(0, n, _BLOCK), *range(n, len(order) + 1)]
        flat = data[ragged(start, end - start)].tobytes()
        ends = np.cumsum(end - start)
        at = np.append(0, ends)[cuts].tolist()
        ids = np.concatenate(self._ids([flat[a:b].decode() for a, b in zip(at[:-1], at[1:])]))
        length = np.diff(np.searchsorted(np.cumsum(self.bytes_of[ids]), ends) + 1, prepend=0)
        known = np.concatenate([self.known, hashes])
        by_hash = np.argsort(known, kind="stable")
        self.known = known[by_hash]
        self.start = np.concatenate([self.start, len(self.pool) + np.cumsum(length) - length])[by_hash]
        self.length = np.concatenate([self.length, length])[by_hash]
        self.pool = np.concatenate([self.pool, ids])


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(path)
