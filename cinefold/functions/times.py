"""Conversions between epoch seconds and UTC ``TIMESTAMP_NTZ``, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# The limit for tools that use nanosecond timestamps. Epoch milliseconds fall outside this range.
MAX_EPOCH_SECONDS = 9_223_372_036


def epoch_timestamp(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC ``TIMESTAMP_NTZ``, or null outside +/- ``MAX_EPOCH_SECONDS``."""
    timestamp = (
        F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        + F.expr("INTERVAL '1' SECOND") * seconds
    )
    return F.when(seconds.between(-MAX_EPOCH_SECONDS, MAX_EPOCH_SECONDS), timestamp)


def epoch_to_date(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def timestamp_to_epoch(timestamp: Column) -> Column:
    """Convert a UTC ``TIMESTAMP_NTZ`` to epoch seconds, dropping fractional seconds."""
    days = F.unix_date(timestamp.cast("date")).cast("bigint")
    return (
        days * SECONDS_PER_DAY
        + F.hour(timestamp) * 3600
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )
