"""Exactly-once sinks for streaming results and readers of their final state.

``versioned_sink`` writes every micro-batch to its own ``batch_id=N`` folder,
replacing that folder if the batch is retried after a failure or restart, so
no batch is ever written twice.  Readers take only batches that were written
to the end:

* ``all_batches``: every row (append-style outputs);
* ``latest_per_key``: the newest version of each key (update-mode outputs);
* ``latest_batch``: the last batch (complete-mode outputs).

Update-mode outputs hold a row for each change.  A sink that is given the keys
merges them after every ``MERGE_EVERY`` batches into a table with one row per
key, beside the batches.  Readers start from the last such table, so their work
follows the number of keys and not the time the stream has run.  Batches up to
that table are not read again and may be removed by the storage's own rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = "batch_id"
MERGE_EVERY = 20
#: Rows of each file of a batch that is printed, which is as many as printing holds at a time.
PRINTED_ROWS = 20_000


def completed(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the batches under ``path`` that were written to the end, in order."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{VERSION}=*/_SUCCESS")
    found = marks.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(marks) or []
    return sorted(int(mark.getPath().getParent().getName().removeprefix(f"{VERSION}=")) for mark in found)


def _read(spark: SparkSession, path: str, batches: Sequence[int]) -> DataFrame:
    return spark.read.option("basePath", path).parquet(*(f"{path}/{VERSION}={n}" for n in batches))


def write_version(df: DataFrame, path: str, batch_id: int, rows_per_file: int = 0) -> None:
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(f"{path}/{VERSION}={batch_id}")


def print_batch(spark: SparkSession, path: str, batch_id: int) -> None:
    """Print every row of a written batch, file by file, so that a batch of any size can be printed."""
    written = _read(spark, path, [batch_id]).drop(VERSION)
    print(f"Batch: {batch_id}")
    print(*written.columns, sep=" | ")
    for file in sorted(written.inputFiles()):
        for row in spark.read.schema(written.schema).parquet(unquote(file)).toLocalIterator():
            print(*("NULL" if x is None else str(x).replace("\n", "\\n") for x in row), sep=" | ")


def versioned_sink(
    path: str,
    show: bool = False,
    of_batch: Callable[[DataFrame], DataFrame] | None = None,
    keys: Sequence[str] = (),
    merge_every: int = MERGE_EVERY,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``path/batch_id=N`` (and printing it whole when asked).

    ``of_batch`` turns a batch into what is written.  With ``keys``, versions are merged
    after every ``merge_every`` batches.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_version(of_batch(batch) if of_batch else batch, path, batch_id, PRINTED_ROWS if show else 0)
        if show:
            print_batch(spark, path, batch_id)
        if keys and (batch_id + 1) % merge_every == 0:
            write_version(latest_per_key(spark, path, keys), merged_path(path), batch_id)

    return sink


def merged_path(path: str) -> str:
    return f"{path}-merged"


def all_batches(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, completed(spark, path)).drop(VERSION)


def latest_per_key(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    batches, merged = completed(spark, path), completed(spark, merged_path(path))
    changes = [n for n in batches if not merged or n > merged[-1]]
    parts = [_read(spark, merged_path(path), merged[-1:])] if merged else []
    parts += [_read(spark, path, changes)] if changes else []
    df = parts[0].unionByName(parts[-1]) if len(parts) > 1 else parts[0]
    rest = [c for c in df.columns if c not in keys and c != VERSION]
    newest = F.max_by(F.struct(*rest), F.col(VERSION))
    return df.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col("_v")[c].alias(c) for c in rest])


def latest_batch(spark: SparkSession, path: str) -> DataFrame:
    return _read(spark, path, completed(spark, path)[-1:]).drop(VERSION)


def start_console(df: DataFrame, mode: str = "append", trigger: dict | None = None, rows: int = 20, checkpoint: str | None = None):
    """Print each micro-batch of ``df`` with Spark's console sink (a monitoring view, not for storage)."""
    writer = df.writeStream.format("console").outputMode(mode).option("numRows", rows).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
