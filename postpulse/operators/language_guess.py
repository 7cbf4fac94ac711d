"""Guess the language of posts from their words.

A multinomial logistic regression learns from the posts that declare a language.
Posts are dealt to folds by post id, so that no repeated delivery of a post is
learned from when the post itself is predicted.  Posts that declare none are
predicted by a model of all others, which can be saved.
"""

from __future__ import annotations

from collections import Counter

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text, lexicon_tokens
from postpulse.session import checkpointed

#: A post's ``lang`` that declares no language; no language is known when none is declared at all.
UNDETERMINED = "und"
FEATURES = 1 << 15


def declared_language(lang: str = "lang"):
    """The language a post declares, null if it declares none."""
    return F.when(~F.col(lang).isin("", UNDETERMINED), F.col(lang))


def _predicted(df: DataFrame, learned: DataFrame, languages: list[str], present: Counter) -> tuple[DataFrame, list]:
    """``df`` with guesses of a model of ``learned``, and the model; ``present`` counts its languages."""
    if len(present) < 2:
        only = next(iter(present), languages[0])
        return df.select("msg_seq", "declared", F.lit(only).alias("guess"), F.lit(1.0).alias("confidence")), []
    model = LogisticRegression(labelCol="language", family="multinomial", maxIter=20, regParam=1e-4).fit(learned)
    chances = vector_to_array("probability")
    # Languages that were not learned from have no chance here.
    guess = F.get(F.array(*map(F.lit, languages)), F.col("prediction").cast("int"))
    guessed = model.transform(df).select("msg_seq", "declared", guess.alias("guess"), F.array_max(chances).alias("confidence"))
    return guessed, [model]


def guess_languages(posts: DataFrame, folds: int = 3, model_path: str | None = None) -> DataFrame:
    """``msg_seq``, ``declared``, ``guess`` and ``confidence`` of every post.

    ``posts`` has ``msg_seq``, ``id``, ``lang`` and ``post_text``.  With ``model_path``, the
    model of all posts that declare a language is saved there.
    """
    words = F.transform(lexicon_tokens(clean_text("post_text")), lambda word: F.lower(word))
    fold = F.pmod(F.xxhash64(F.coalesce("id", "msg_seq")), F.lit(folds)).alias("fold")
    data = posts.select("msg_seq", declared_language().alias("declared"), fold, words.alias("words"))
    hashing = HashingTF(inputCol="words", outputCol="features", numFeatures=FEATURES, binary=True)
    data = checkpointed(hashing.transform(data).drop("words"))
    counts = data.where("declared IS NOT NULL").groupBy("fold", "declared").count().collect()
    total: Counter = Counter()
    for row in counts:
        total[row.declared] += row["count"]
    languages = sorted(total, key=lambda lang: (-total[lang], lang)) or [UNDETERMINED]
    indexer = StringIndexerModel.from_labels(languages, inputCol="declared", outputCol="language")
    learned = indexer.transform(data.where("declared IS NOT NULL"))
    guesses, stages = _predicted(data.where("declared IS NULL"), learned, languages, total)
    if model_path:
        PipelineModel([hashing, indexer, *stages]).write().overwrite().save(model_path)
    for k in range(folds):
        rest = Counter({row.declared: row["count"] for row in counts if row.fold != k})
        held_out = data.where((F.col("fold") == k) & F.col("declared").isNotNull())
        guesses = guesses.unionByName(_predicted(held_out, learned.where(F.col("fold") != k), languages, rest)[0])
    return guesses
