"""Timestamp helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.functions.text import col_

# Post times look like "Sun Mar 01 01:16:58 +0000 2026".  Spark cannot parse
# day-of-week names, so the first four characters are dropped before parsing.
POST_TIME_FORMAT = "MMM dd HH:mm:ss Z yyyy"


def parse_post_time(c: Column | str) -> Column:
    """Parse a post's ``created_at`` text to a timestamp; null when unreadable."""
    return F.try_to_timestamp(F.substring(col_(c), 5, 1 << 20), F.lit(POST_TIME_FORMAT))


def utc_instant(c: Column | str) -> Column:
    """Read a wall-clock ``timestamp_ntz`` as UTC and return the instant (``timestamp``).

    Independent of the session time zone.
    """
    return F.expr("timestamp_seconds(0)") + (col_(c) - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def hour_start(ts: Column | str) -> Column:
    """Start of the one-hour window holding ``ts``."""
    return F.window(col_(ts), "1 hour").start


def second_start(ts: Column | str) -> Column:
    """Start of the one-second window holding ``ts``."""
    return F.window(col_(ts), "1 second").start
