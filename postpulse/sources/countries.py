"""The country dimension as a CSV file.

Header: ``Country,Alpha-2code,Alpha-3code,Numericcode,Latitude,Longitude``.
Codes are read as text, so Namibia's ``NA`` stays a code rather than a
missing value.  File order matters (the first row per code wins), so the file
is read whole by one task and numbered in order; a country dimension has a few
hundred rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_SCHEMA = (
    "country_name string, alpha2 string, alpha3 string, numeric_code int, latitude double, longitude double"
)


def read_countries_csv(spark: SparkSession, path: str) -> DataFrame:
    """The dimension with ``row_no`` (1-based file order) and the columns of ``CSV_SCHEMA``."""
    df = (
        spark.read.schema(CSV_SCHEMA)
        .option("header", "true")
        .option("multiLine", "true")
        .option("nullValue", "")
        .csv(path)
        .coalesce(1)
    )
    return df.select((F.monotonically_increasing_id() + 1).alias("row_no"), *df.columns)
