"""The JSON feed: parse raw messages into typed posts and set bad ones aside.

A message is a *post* when its value parses as one JSON object whose
extended text or short text is non-null.  Other messages are *unparsable*
(anything but one JSON object: cut off, junk, arrays, several objects) or have *no text* (notices such as
``{"limit": ...}`` and posts with null text).  Parsing never fails a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.functions.text import effective_text, post_country
from postpulse.functions.timeparse import parse_post_time
from postpulse.operators.once import with_column_once
from postpulse.schemas import POST_SCHEMA

POST = "post"
UNPARSABLE = "unparsable"
NO_TEXT = "no_text"


def with_object(df: DataFrame, name: str, value: str, schema: T.StructType) -> DataFrame:
    """Add ``name``: the column ``value`` as a struct of ``schema``, or null unless it is exactly one JSON object.

    The parser stops at the end of the first object and ignores what follows, so the value is
    read as a field of an outer object whose second field must be found too.  It flags objects
    in which a field has another type than expected, and goes on after some errors.  Only
    flagged values are parsed again, to tell the two apart.
    """
    fields = [("message", schema), ("complete", T.BooleanType()), ("flagged", T.StringType())]
    outer = T.StructType([T.StructField(field, kind) for field, kind in fields])
    text = F.concat(F.lit('{"message":'), F.col(value), F.lit(',"complete":true}'))
    parsed = F.from_json(text, outer, {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "flagged"})
    whole = F.col("_outer.complete") & (F.col("_outer.flagged").isNull() | F.try_parse_json(F.col(value)).isNotNull())
    return with_column_once(with_column_once(df, "_outer", parsed), name, F.when(whole, F.col("_outer.message"))).drop("_outer")


def parse_feed(messages: DataFrame, value: str = "value") -> DataFrame:
    """Add the parsed post fields and a ``status`` column to every message.

    Added columns: ``status`` (post, unparsable or no_text), ``id``,
    ``created_at_text``, ``created_at``, ``user_id``, ``screen_name``,
    ``lang``, ``text``, ``full_text``, ``country_code``, ``hashtags``
    (tag texts in order, null when absent), ``post_text`` (extended text,
    else short text), ``country`` (code, or ``??``) and ``deleted_id`` (the post
    that a delete notice names).  Only the column ``value`` is read.
    """
    p = F.col("_post")
    full_text = p["extended_tweet"]["full_text"]
    text = p["text"]
    return (
        with_object(messages, "_post", value, POST_SCHEMA)
        .select(
            "*",
            F.when(p.isNull(), F.lit(UNPARSABLE))
            .when(effective_text(full_text, text).isNull(), F.lit(NO_TEXT))
            .otherwise(F.lit(POST))
            .alias("status"),
            p["id"].alias("id"),
            p["created_at"].alias("created_at_text"),
            parse_post_time(p["created_at"]).alias("created_at"),
            p["user"]["id"].alias("user_id"),
            p["user"]["screen_name"].alias("screen_name"),
            p["lang"].alias("lang"),
            text.alias("text"),
            full_text.alias("full_text"),
            p["place"]["country_code"].alias("country_code"),
            p["entities"]["hashtags"]["text"].alias("hashtags"),
            effective_text(full_text, text).alias("post_text"),
            post_country(p["place"]["country_code"]).alias("country"),
            p["delete"]["status"]["id"].alias("deleted_id"),
        )
        .drop("_post")
    )


def feed_posts(messages: DataFrame) -> DataFrame:
    """The usable posts of a feed; repeated deliveries stay separate rows."""
    return parse_feed(messages).where(F.col("status") == POST)


def typed_posts(messages: DataFrame) -> DataFrame:
    """Posts with the fixed typed schema used by the post table."""
    return feed_posts(messages).select(
        "msg_seq", "id", "created_at", "user_id", "lang", "text", "full_text", "country_code", "hashtags"
    )


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages that are not posts, with the reason (unparsable or no_text)."""
    return (
        parse_feed(messages)
        .where(F.col("status") != POST)
        .select("msg_seq", F.col("status").alias("reason"), "value")
    )
