"""Schemas shared by the batch and streaming jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The fields of a feed post that the jobs read.  Unknown fields are skipped by
# the parser, so large optional fields (such as user descriptions) cost little.
POST_SCHEMA = T.StructType(
    [
        T.StructField("created_at", T.StringType()),
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("extended_tweet", T.StructType([T.StructField("full_text", T.StringType())])),
        T.StructField(
            "user",
            T.StructType([T.StructField("id", T.LongType()), T.StructField("screen_name", T.StringType())]),
        ),
        T.StructField("place", T.StructType([T.StructField("country_code", T.StringType())])),
        T.StructField(
            "entities",
            T.StructType(
                [T.StructField("hashtags", T.ArrayType(T.StructType([T.StructField("text", T.StringType())])))]
            ),
        ),
        T.StructField("lang", T.StringType()),
        # Of a notice that another post was deleted.
        T.StructField("delete", T.StructType([T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))])),
    ]
)

FEED_MESSAGES = "msg_seq bigint, received_at timestamp_ntz, track string, value string"
FEED_LINES = "line_seq bigint, received_at timestamp_ntz, value string"
