"""Saved country summaries as CSV: parse stored CSV lines and write new files.

A saved summary is a CSV file whose header is
``,country,tweets_by_country,<mean>,std_polarity,avg_subjectivity,std_subjectivity``:
the first, unnamed column is an index, and the mean column is spelled either
``avg_polarity`` or the legacy ``avg(CAST(polarity AS DOUBLE))``.  Columns are
found by header name, so their order does not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LEGACY_MEAN = "avg(CAST(polarity AS DOUBLE))"
MEAN_NAMES = ("avg_polarity", LEGACY_MEAN)
MAX_FIELDS = 16
_FIELDS_DDL = ", ".join(f"f{i} string" for i in range(MAX_FIELDS))


def _fields(line: Column) -> Column:
    parsed = F.from_csv(line, _FIELDS_DDL, {"mode": "PERMISSIVE"})
    return F.array(*[parsed[f"f{i}"] for i in range(MAX_FIELDS)])


def _to_long(c: Column) -> Column:
    return F.coalesce(c.try_cast("bigint"), c.try_cast("double").cast("bigint"))


def parse_summary_lines(lines: DataFrame) -> DataFrame:
    """Typed summary rows from CSV lines (``snapshot, line_no, line``; header at ``line_no`` 0)."""
    headers = lines.where(F.col("line_no") == 0).select(
        F.col("snapshot").alias("_h_snapshot"), _fields(F.col("line")).alias("_names")
    )
    data = lines.where((F.col("line_no") > 0) & (F.trim(F.col("line")) != "")).select(
        "snapshot", "line_no", _fields(F.col("line")).alias("_values")
    )
    joined = data.join(headers, data.snapshot == headers._h_snapshot)

    def field(*names: str) -> Column:
        found = [F.get(F.col("_values"), F.array_position(F.col("_names"), n).cast("int") - 1) for n in names]
        return F.coalesce(*found) if len(found) > 1 else found[0]

    return joined.select(
        "snapshot",
        field("country").alias("country"),
        _to_long(field("tweets_by_country")).alias("tweets_by_country"),
        field(*MEAN_NAMES).try_cast("double").alias("avg_polarity"),
        field("std_polarity").try_cast("double").alias("std_polarity"),
        field("avg_subjectivity").try_cast("double").alias("avg_subjectivity"),
        field("std_subjectivity").try_cast("double").alias("std_subjectivity"),
    )


def read_summary_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read saved summary CSV files (a file or a folder of them) into typed summary rows."""
    text = spark.read.option("lineSep", "\n").text(path)
    # Each file is one snapshot; its header is the line naming the count column.
    line = F.regexp_replace(F.col("value"), "\r$", "")
    is_header = F.array_contains(_fields(line), "tweets_by_country")
    lines = text.select(
        F.input_file_name().alias("snapshot"),
        F.when(is_header, F.lit(0)).otherwise(F.lit(1)).alias("line_no"),
        line.alias("line"),
    )
    return parse_summary_lines(lines)


def write_summary_csv(summary: DataFrame, path: str) -> None:
    """Write a country summary as one CSV file with an index column and the legacy mean header.

    The summary has one row per country, so it is written by a single task.
    """
    (
        summary.select(
            F.col("idx").alias(""),
            "country",
            "tweets_by_country",
            F.col("avg_polarity").alias(LEGACY_MEAN),
            "std_polarity",
            "avg_subjectivity",
            "std_subjectivity",
        )
        .coalesce(1)
        .write.mode("errorifexists")
        .option("header", "true")
        .option("emptyValue", "")
        .csv(path)
    )
