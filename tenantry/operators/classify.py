"""Product category from product name: a multinomial naive Bayes in DataFrame operations.

Product names are a product type followed by one free name word, so the
features are the lower-cased words of the type part (every word but the last
when there are two or more) and its pairs of neighbouring words; the free word
would only add noise. Training is two grouped counts (feature per category, products per
category); prediction joins each product's features to the learned weights and
takes the best of the nine categories. Everything is a join or an aggregation,
so training and scoring scale with the catalogue; the learned table holds one
row per (feature, category) seen in training.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantry import model
from tenantry.functions import draws

SMOOTHING = 1.0


def features(name: Column) -> Column:
    """Words of a name's type part and their neighbouring pairs, lower-cased."""
    all_words = F.filter(F.split(F.lower(name), r"[^\p{L}\p{N}&]+"), lambda w: w != "")
    words = F.when(F.size(all_words) > 1, F.slice(all_words, 1, F.size(all_words) - 1)).otherwise(all_words)
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
        lambda i: F.when(F.size(words) > 1, F.concat_ws(" ", F.element_at(words, i), F.element_at(words, i + 1))),
    )
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


@dataclass
class Model:
    weights: DataFrame  # feature, category, logp
    classes: DataFrame  # category, prior, unseen


def fit(labelled: DataFrame) -> Model:
    """Learn from (id, name, category) rows."""
    f = labelled.select("id", "category", F.explode(features(F.col("name"))).alias("feature"))
    fc = f.groupBy("feature", "category").agg(F.count("*").alias("n"))
    vocab = f.select("feature").distinct().count()
    per_class = fc.groupBy("category").agg(F.sum("n").alias("total"))
    docs = labelled.groupBy("category").agg(F.count("*").alias("docs"))
    n_docs = labelled.count()
    classes = docs.join(per_class, "category", "left").select(
        "category",
        F.log(F.col("docs") / F.lit(n_docs)).alias("prior"),
        F.log(F.lit(SMOOTHING) / (F.coalesce("total", F.lit(0)) + F.lit(SMOOTHING * vocab))).alias("unseen"),
    )
    weights = fc.join(classes.select("category", "unseen"), "category").join(
        per_class, "category"
    ).select(
        "feature", "category",
        (F.log((F.col("n") + F.lit(SMOOTHING)) / (F.col("total") + F.lit(SMOOTHING * vocab))) - F.col("unseen")).alias("gain"),
    )
    return Model(weights, classes)


def predict(m: Model, products: DataFrame) -> DataFrame:
    """(id, predicted_category) for (id, name) rows; every prediction is one of the learned categories."""
    f = products.select("id", F.explode(features(F.col("name"))).alias("feature"))
    n_f = products.select("id", F.size(features(F.col("name"))).alias("_nf"))
    gains = f.join(m.weights, "feature").groupBy("id", "category").agg(F.sum("gain").alias("_g"))
    cats = [r.category for r in m.classes.select("category").collect()]
    grid = n_f.select("id", "_nf", F.explode(F.array(*[F.lit(c) for c in cats])).alias("category"))
    scored = grid.join(m.classes, "category").join(gains, ["id", "category"], "left").select(
        "id", "category", (F.col("prior") + F.col("_nf") * F.col("unseen") + F.coalesce("_g", F.lit(0.0))).alias("score")
    )
    return scored.groupBy("id").agg(F.max_by("category", F.struct("score", F.col("category"))).alias("predicted_category"))


def labelled_products(products: DataFrame) -> DataFrame:
    return products.where(F.col("category").isin(model.CATEGORIES) & F.col("name").isNotNull()).select("id", "name", "category")


def target_products(products: DataFrame) -> DataFrame:
    ok = F.col("category").isNotNull() & F.col("category").isin(model.CATEGORIES)
    return products.where(F.col("name").isNotNull() & ~F.coalesce(ok, F.lit(False))).select("id", "name")


def held_out_accuracy(products: DataFrame, seed: int = 17, train_share: float = 0.8) -> float | None:
    """Share of a random held-out 20% of labelled products whose category is predicted right.

    Products of a type (the name without its last word) that no training product
    has are left out: nothing could be learned about them.
    """
    lab = labelled_products(products).withColumn("_u", draws.uniform(seed, "holdout", "id"))
    train, test = lab.where(F.col("_u") < train_share), lab.where(F.col("_u") >= train_share)
    kind = F.regexp_replace(F.trim("name"), r"\s*\S+$", "").alias("_type")
    test = test.withColumn("_type", kind).join(train.select(kind).distinct(), "_type", "left_semi")
    pred = predict(fit(train), test.select("id", "name"))
    row = test.join(pred, "id").agg(F.avg((F.col("category") == F.col("predicted_category")).cast("double"))).first()
    return row[0]


def fill_categories(products: DataFrame) -> DataFrame:
    """Predicted categories for products whose category is missing or outside the list."""
    return predict(fit(labelled_products(products)), target_products(products))
