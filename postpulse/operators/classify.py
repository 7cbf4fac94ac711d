"""Supervised sentiment: a text classifier trained on human ratings.

Features are the post text's lexicon scores (polarity, subjectivity and the
four intensity scores), assembled into a dense vector; the model is
multinomial logistic regression from Spark ML.  With a few thousand rated
posts these dense features generalise better than hashed word counts.  Rated posts are scored by models that did not see
them (k folds by a hash of the post id); all other posts by a model fitted on
every rated post, which is saved together with the feature stages.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import checkpointed

LABELS = (-1, 0, 1)


def majority_label(ratings: DataFrame) -> DataFrame:
    """``(post_id, target)``: each post's most frequent label, 0 on a tie."""
    counts = ratings.groupBy("post_id", "label").agg(F.count(F.lit(1)).alias("n"))
    # At most one entry per label value, so each list holds at most three.
    per_post = counts.groupBy("post_id").agg(F.collect_list(F.struct("n", "label")).alias("votes"))
    top = F.array_max(F.transform("votes", lambda v: v["n"]))
    winners = F.filter("votes", lambda v: v["n"] == top)
    return per_post.select(
        "post_id", F.when(F.size(winners) == 1, winners[0]["label"]).otherwise(F.lit(0)).cast("int").alias("target")
    )


def _features(numeric: list[str]) -> Pipeline:
    return Pipeline(stages=[VectorAssembler(inputCols=numeric, outputCol="features", handleInvalid="keep")])


def _classifier() -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features", labelCol="_y", family="multinomial", maxIter=50, regParam=0.02, elasticNetParam=0.0
    )


def _predict(model, df: DataFrame) -> DataFrame:
    scored = model.transform(df)
    probs = vector_to_array("probability")
    return scored.select(
        "id",
        (F.col("prediction").cast("int") - 1).alias("label"),
        F.array_max(probs).alias("confidence"),
    )


def train_and_predict(
    posts: DataFrame, targets: DataFrame, numeric: list[str], folds: int, model_path: str | None
) -> DataFrame:
    """``(id, label, confidence)`` for every post; rated posts get out-of-fold predictions.

    ``posts`` has one row per ``id`` with the ``numeric`` feature columns;
    ``targets`` has ``post_id`` and ``target`` in (-1, 0, 1).  The features are
    checkpointed once and every fold's model trains on them.
    """
    data = posts.join(targets, posts["id"] == targets["post_id"], "left").withColumn(
        "_fold", F.pmod(F.xxhash64("id"), F.lit(folds))
    )
    featurizer = _features(numeric).fit(data)
    feats = checkpointed(featurizer.transform(data).select("id", "_fold", "target", "features"))
    rated = feats.where(F.col("target").isNotNull()).withColumn("_y", (F.col("target") + 1).cast("double"))
    unrated = feats.where(F.col("target").isNull())
    learned = {row["_fold"]: row["count"] for row in rated.groupBy("_fold").count().collect()}
    if not learned:
        # Nothing to learn from: every post is neutral.
        return unrated.select("id", F.lit(0).alias("label"), F.lit(0.0).alias("confidence"))
    if len(learned) == 1:
        folds = 0  # All rated posts are in one fold, and the model of all predicts them too.
        unrated = feats
    parts = []
    for f in learned if folds else ():
        model = _classifier().fit(rated.where(F.col("_fold") != f))
        parts.append(_predict(model, rated.where(F.col("_fold") == f)))
    final = _classifier().fit(rated)
    if model_path:
        PipelineModel(stages=[*featurizer.stages, final]).write().overwrite().save(model_path)
    parts.append(_predict(final, unrated))
    out = parts.pop(0)
    for p in parts:
        out = out.unionByName(p)
    return out
