"""Country geography: the dimension, the lookup and map markers.

The dimension may list a code several times; the row with the smallest
``row_no`` (file order) wins, so a lookup never duplicates rows.  Posts with no
country (``??``) get 'No info', 'ATA' and (0, 0); codes missing from the
dimension keep their row with null geography.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.text import UNKNOWN_COUNTRY
from postpulse.operators.joins import broadcast_if_small

DIMENSION_COLUMNS = ["alpha2", "row_no", "country_name", "alpha3", "numeric_code", "latitude", "longitude"]
UNKNOWN_GEOGRAPHY = {"country_name": "No info", "alpha3": "ATA", "latitude": 0.0, "longitude": 0.0}


def country_dimension(countries: DataFrame) -> DataFrame:
    """One row per alpha-2 code: the whole row with the smallest ``row_no``."""
    rest = [c for c in DIMENSION_COLUMNS if c != "alpha2"]
    first = F.min_by(F.struct(*rest), F.col("row_no"))
    return (
        countries.where(F.col("alpha2").isNotNull())
        .groupBy("alpha2")
        .agg(first.alias("_first"))
        .select("alpha2", *[F.col("_first")[c].alias(c) for c in rest])
    )


def country_coordinates(countries: DataFrame) -> DataFrame:
    """The dimension narrowed to code and coordinates, repeated codes kept."""
    return countries.select("row_no", "alpha2", "latitude", "longitude")


def with_geography(df: DataFrame, dimension: DataFrame, country: str = "country") -> DataFrame:
    """Add ``country_name``, ``alpha3``, ``latitude`` and ``longitude`` by exact code match."""
    dim = broadcast_if_small(
        dimension.select(
            F.col("alpha2").alias("_geo_code"),
            F.col("country_name").alias("_geo_name"),
            F.col("alpha3").alias("_geo_alpha3"),
            F.col("latitude").alias("_geo_lat"),
            F.col("longitude").alias("_geo_lon"),
        )
    )
    unknown = F.col(country) == F.lit(UNKNOWN_COUNTRY)

    def pick(field: str, default) -> F.Column:
        return F.when(unknown, F.lit(default)).otherwise(F.col(field))

    return (
        df.join(dim, F.col(country) == F.col("_geo_code"), "left")
        .withColumn("country_name", pick("_geo_name", UNKNOWN_GEOGRAPHY["country_name"]))
        .withColumn("alpha3", pick("_geo_alpha3", UNKNOWN_GEOGRAPHY["alpha3"]))
        .withColumn("latitude", pick("_geo_lat", UNKNOWN_GEOGRAPHY["latitude"]).cast("double"))
        .withColumn("longitude", pick("_geo_lon", UNKNOWN_GEOGRAPHY["longitude"]).cast("double"))
        .drop("_geo_code", "_geo_name", "_geo_alpha3", "_geo_lat", "_geo_lon")
    )


def map_markers(report: DataFrame) -> DataFrame:
    """Marker data: location (alpha-3), colour (mean polarity in [-1, 1]), size, count label."""
    return report.select(
        "country",
        F.col("alpha3").alias("location"),
        F.col("country_name").alias("name"),
        F.least(F.greatest(F.col("avg_polarity"), F.lit(-1.0)), F.lit(1.0)).alias("colour"),
        F.col("avg_subjectivity").alias("size"),
        F.col("tweets_by_country").alias("label"),
        "latitude",
        "longitude",
    )
