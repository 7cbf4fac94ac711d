"""Streaming sources: the feed and the tagged lines, from Parquet files or text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.schemas import FEED_LINES, FEED_MESSAGES


def table_glob(root: str, name: str) -> str:
    """A path pattern matching ``<root>/<name>.parquet`` whether it is one file or a folder of files."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def parquet_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None, partitions: int | None = None
) -> DataFrame:
    """Rows of Parquet files arriving under ``path``; a micro-batch takes all files that are there.

    ``partitions`` redistributes each micro-batch round-robin before any work,
    for micro-batches of a few large-row-group files that would otherwise be
    parsed by a few tasks.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(path)
    return df.repartition(partitions) if partitions else df


def feed_stream(
    spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None, partitions: int | None = None
) -> DataFrame:
    """Feed messages (``msg_seq, received_at, track, value``) arriving as Parquet files under the path ``source``.

    A streaming DataFrame is taken as it is, so that jobs run on any source that has the columns they read.
    """
    if isinstance(source, DataFrame):
        return source
    return parquet_stream(spark, source, FEED_MESSAGES, max_files_per_trigger, partitions)


def line_stream(
    spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None, partitions: int | None = None
) -> DataFrame:
    """Tagged lines (``line_seq, received_at, value``) arriving as Parquet files under the path ``source``, or any stream."""
    if isinstance(source, DataFrame):
        return source
    return parquet_stream(spark, source, FEED_LINES, max_files_per_trigger, partitions)


def text_line_stream(spark: SparkSession, fmt: str = "text", **options) -> DataFrame:
    """Raw lines (``value``) from text files (``path=...``) or any line source such as ``socket``.

    With JSON Lines files it is a feed: each line is a message.  Text files are split on line feeds only, so carriage returns stay in the text.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "text":
        reader = reader.option("lineSep", "\n")
    for k, v in options.items():
        if k != "path":
            reader = reader.option(k, v)
    return reader.load(options["path"]) if "path" in options else reader.load()
