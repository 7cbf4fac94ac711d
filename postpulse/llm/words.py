"""What a word is to every operator here, and tables stored between steps."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.session import remove_dir, run_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

#: Folders that ``stored`` made during the innermost ``stored_alone``; None outside of one.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 when it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def labelled_sample(texts: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """``(key, text, label)`` for at most ``size`` labels, those with the smallest hash of their key.

    ``texts`` has ``(key, text)``, ``labels`` ``(key, label)``; null labels are left out.
    The sampled labels go to the texts, which are read once and not shuffled.
    """
    sample = labels.where("label IS NOT NULL").select("key", "label").orderBy(F.xxhash64("key"), "key", "label").limit(size)
    return texts.select("key", "text").join(F.broadcast(sample), "key")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then read the rows instead of computing them again, and a lost
    executor costs no more than a new read.  Shuffle files of the write go with it.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    made = _made.get()
    if made is not None:
        made.append(path)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, steps: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``steps`` returns, stored, without the tables that ``steps`` stored on the way: those are removed."""
    made: list[str] = []
    try:
        outer = _made.set(made)
        try:
            result = steps()
        finally:
            _made.reset(outer)
        return stored(result, name)
    finally:
        for path in made:
            remove_dir(spark, path)
