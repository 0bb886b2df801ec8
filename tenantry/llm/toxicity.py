"""Toxicity: restore disguised words, then score the restored text.

The restored words (:mod:`tenantry.llm.deobfuscation`) count by their first
letters, so inflected forms of a word are one feature. A few of them make a text
toxic however long it is, so a feature counts once per text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry.llm import deobfuscation, ftrl, quality, tables, words

BITS = 20
PREFIXES = (4, 5, 6)
#: At most so many labelled texts are fetched to fit the model, and features of fewer of them are ignored.
TRAINING_ROWS = 8_000
LEAST_TEXTS = 3
TOXIC_FROM = 0.5


def _features(data: np.ndarray, borders: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature number) of the first letters of every restored word."""
    flat, start, end, row = deobfuscation.clean_words(data, borders, letters)
    found = [words.hashes(flat, start, np.minimum(end, start + n)) + np.uint64(n) for n in PREFIXES]
    return np.tile(row, len(PREFIXES)), (words.mix(np.concatenate(found)) >> np.uint64(64 - BITS)).astype(np.int64)


def _feature_column(text: Column, letters: np.ndarray) -> Column:
    """The distinct features of each text, computed where the text is."""

    def found(texts: pa.Array) -> pa.Array:
        rows = []
        for first, last, data, borders in words.slices(texts):
            row, feature = _features(data, borders, letters)
            pair = np.unique(row << BITS | feature)
            rows += np.split((pair & ((1 << BITS) - 1)).astype(np.int32), np.searchsorted(pair >> BITS, np.arange(1, last - first)))
        cuts = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
        return pa.ListArray.from_arrays(cuts, pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))

    return F.arrow_udf(found, "array<int>")(text)


def train(labelled: DataFrame, letters: np.ndarray) -> ftrl.LinearModel:
    """Fit on the (doc_id, text, label) rows, given the model of letters that restores their words.

    Only the features of a text reach the driver.
    """
    got = labelled.select("doc_id", _feature_column(F.col("text"), letters).alias("x"), "label").orderBy("doc_id").toArrow()
    labels, rows = got["label"].to_pylist(), [x.values.to_numpy() for x in got["x"]]
    texts_of = np.bincount(np.concatenate([np.zeros(0, np.int64), *rows]), minlength=1 << BITS)
    kept = [r[texts_of[r] >= LEAST_TEXTS] for r in rows]
    return ftrl.fit([(r, np.ones(len(r))) for r in kept], labels, 1 << BITS, epochs=6, rate=1.0, l1=4.0, l2=0.01)


def scores(texts: pa.Array, model: ftrl.LinearModel, letters: np.ndarray) -> np.ndarray:
    """Score of every text between 0 and 1."""
    out = np.empty(len(texts))
    for first, last, data, borders in words.slices(texts):
        row, feature = _features(data, borders, letters)
        telling = model.weights[feature] != 0
        pair = np.unique(row[telling] << BITS | feature[telling])
        total = np.bincount(pair >> BITS, model.weights[pair & ((1 << BITS) - 1)], last - first)
        out[first:last] = ftrl.sigmoid(model.bias + total)
    return out


def score(text: Column, model: ftrl.LinearModel, letters: np.ndarray) -> Column:
    """Score column of a text column. Null and empty texts get the score of the bias alone."""
    return F.arrow_udf(lambda texts: pa.array(scores(texts, model, letters)), "double")(text)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, by a model that learned from four fifths of the labels.

    The model of letters is counted over all documents. ``held_out`` marks the
    documents whose labels the model never saw. A null text is scored as an
    empty one.
    """
    docs = tables.read(spark, folder, "documents")
    held_out = tables.fold("doc_id", 5) == 0
    letters = deobfuscation.language_model(deobfuscation.letter_counts(docs))
    model = train(quality.labelled_documents(docs, tables.read(spark, folder, "labels"), "toxic", ~held_out, TRAINING_ROWS), letters)
    scored = docs.select("doc_id", held_out.alias("held_out"), score(F.col("text"), model, letters).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
