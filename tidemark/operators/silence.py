"""Silences of series, from when they were heard rather than from every message.

Time is cut into slots as long as the longest silence allowed. Within a slot no silence can begin and
end, so the first and last message of a series in it say all. These rows merge by minimum and
maximum: messages may arrive in any order and pieces, and a busy device adds one row per slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SERIES = ["device_id", "metric"]


def hour_of(millis: Column, slot_ms: int) -> Column:
    """The UTC hour in which the slot of a time begins, such as '2026-03-10 05'."""
    start = F.timestamp_millis(millis - F.pmod(millis, F.lit(slot_ms)))
    return F.substring(F.to_utc_timestamp(start, F.current_timezone()).cast("string"), 1, 13)


def heard(messages: DataFrame, max_silence_ms: int) -> DataFrame:
    """First and last ``timestamp`` per series and slot, with the ``hour`` of the slot.

    Messages that belong to no series (null ``device_id``) count as one, so that they move time on.
    """
    millis = F.unix_millis("timestamp")
    slots = messages.select(
        *SERIES, "timestamp", hour_of(millis, max_silence_ms).alias("hour"),
        F.floor(millis / max_silence_ms).alias("slot"),
    )
    return slots.groupBy("hour", "slot", *SERIES).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )


def merged(slots: DataFrame) -> DataFrame:
    return slots.groupBy("hour", "slot", *SERIES).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silences(slots: DataFrame, max_silence_ms: int, now: Column) -> DataFrame:
    """Times over ``max_silence_ms`` in which a series was not heard: ``silent_since`` and
    ``heard_again``, which is null if the series is still silent at ``now``."""
    following = F.lead("first").over(Window.partitionBy(*SERIES).orderBy("slot"))
    pairs = slots.where("device_id IS NOT NULL").select(
        *SERIES, F.col("last").alias("silent_since"), following.alias("heard_again")
    )
    length = F.unix_millis(F.coalesce("heard_again", now)) - F.unix_millis("silent_since")
    return pairs.where(length > max_silence_ms)
