"""Quality classifier: hashed word n-grams, logistic regression, sparse dot products.

A text is a stream of words and of symbol runs (``!!``, ``|``). A token
equal to one of the two before it is replaced by a marker, so that stuttering
text looks alike whatever it repeats. Single tokens and pairs of neighbours are hashed into
a fixed weight vector; a text's score is the mean weight of its n-grams.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantry.llm import ftrl, tables, words

BITS = 18
#: A text's n-gram shares are scaled by this, so that usual gradients are near one.
SCALE = 20.0
#: At most so many labelled texts are fetched to fit the model.
TRAINING_ROWS = 8_000
KEEP_FROM = 0.7

_CLASSES = words.byte_classes(words.WHITESPACE, string.punctuation.encode())
_REPEATED = np.uint64(0x5851F42D4C957F2D)


def _ngrams(data: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature number) of every word, symbol run and neighbouring pair."""
    start, end, row = words.split(data, borders, _CLASSES)
    token = words.hashes(data, start, end)
    joined = row[1:] == row[:-1]
    same = np.zeros(len(token), bool)
    same[1:] = (token[1:] == token[:-1]) & joined
    same[2:] |= (token[2:] == token[:-2]) & (row[2:] == row[:-2])
    token[same] = _REPEATED
    pair = words.mix(token[:-1] * np.uint64(3) + token[1:])[joined]
    shift = np.uint64(64 - BITS)
    return np.concatenate([row, row[1:][joined]]), (np.concatenate([token, pair]) >> shift).astype(np.int64)


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text as (distinct feature numbers, their scaled shares of its n-grams)."""
    found = []
    for first, last, data, borders in words.slices(texts):
        row, feature = _ngrams(data, borders)
        order = np.argsort(row, kind="stable")
        cuts = np.searchsorted(row[order], np.arange(1, last - first))
        for own in np.split(feature[order], cuts):
            at, count = np.unique(own, return_counts=True)
            found.append((at.astype(np.int32), (count * (SCALE / max(1, len(own)))).astype(np.float32)))
    return found


def scores(texts: pa.Array, model: ftrl.LinearModel) -> np.ndarray:
    """Score of every text between 0 and 1, one sparse dot product each."""
    out = np.empty(len(texts))
    for first, last, data, borders in words.slices(texts):
        row, feature = _ngrams(data, borders)
        total = np.bincount(row, model.weights[feature], last - first)
        count = np.maximum(1, np.bincount(row, minlength=last - first))
        out[first:last] = ftrl.sigmoid(model.bias + SCALE * total / count)
    return out


def _feature_column(text: Column) -> Column:
    """The features of each text, computed where the text is."""

    def found(texts: pa.Array) -> pa.Array:
        rows = features(texts)
        borders = pa.array(np.cumsum([0, *(len(at) for at, _ in rows)]), pa.int32())
        at = np.concatenate([np.zeros(0, np.int32), *(a for a, _ in rows)])
        share = np.concatenate([np.zeros(0, np.float32), *(s for _, s in rows)])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(borders, pa.array(x)) for x in (at, share)], ["at", "share"])

    return F.arrow_udf(found, "struct<at: array<int>, share: array<float>>")(text)


def _views(column: pa.ChunkedArray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The rows of a feature column, without copying them."""
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for part in column.chunks:
        lists = [part.field(name) for name in ("at", "share")]
        flat = [x.values.to_numpy() for x in lists]
        cuts = [x.offsets.to_numpy().tolist() for x in lists]
        rows += [(flat[0][a:b], flat[1][c:d]) for a, b, c, d in zip(cuts[0], cuts[0][1:], cuts[1], cuts[1][1:])]
    return rows


def train(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id", rows: int = TRAINING_ROWS) -> ftrl.LinearModel:
    """Fit on at most ``rows`` labelled texts, those with the smallest hashes of their keys.

    Only features reach the driver, never texts. Rows without a label are
    ignored; a null text counts as empty.
    """
    chosen = labelled.where(F.col(label).isNotNull()).select(F.xxhash64(key).alias("h"), F.col(key).alias("k"), _feature_column(F.col(text)).alias("x"), F.col(label).alias("y"))
    got = chosen.orderBy("h", "k").limit(rows).select("x", "y").toArrow()
    return ftrl.fit(_views(got["x"]), got["y"].to_pylist(), 1 << BITS)


def score(text: Column, model: ftrl.LinearModel) -> Column:
    """Score column of a text column. Null and empty texts get the score of the bias alone."""
    return F.arrow_udf(lambda texts: pa.array(scores(texts, model)), "double")(text)


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str, learn: Column, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled keys, chosen by key hash before any text is read."""
    known = labels.where(F.col(label).isNotNull() & learn).groupBy("doc_id").agg(F.min(label).alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")


def _held_out() -> Column:
    return tables.fold("doc_id", 4) == 2


def _model(spark: SparkSession, folder: str, documents: DataFrame) -> ftrl.LinearModel:
    labels = tables.read(spark, folder, "labels")
    return train(labelled_documents(documents, labels, "quality", ~_held_out(), TRAINING_ROWS))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a model that learned from three quarters of the labels.

    ``held_out`` marks the documents whose labels the model never saw, for
    measuring it. A null text is scored as an empty one; with no usable labels
    every score is 0.5.
    """
    documents = tables.read(spark, folder, "documents")
    scored = documents.select("doc_id", _held_out().alias("held_out"), score(F.col("text"), _model(spark, folder, documents)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the quality model accepts, with all their columns."""
    model = _model(spark, folder, tables.read(spark, folder, "documents"))
    return docs.where(score(docs["text"], model) >= KEEP_FROM)
