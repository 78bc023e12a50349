"""Messages that a device sent before, with exactly the same bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timefn import day_key
from tidemark.operators.sequence import prior_running_max
from tidemark.operators.silence import hour_of as slot_hour

REPEATS = (
    "partition int, offset long, original_offset long, delay_ms long, device_id string, reading_id string, day string"
)


def hour_of(time: Column) -> Column:
    """The UTC hour of a time, such as '2026-03-10 05'."""
    return slot_hour(F.unix_millis(time), 3_600_000)


def find(fresh: DataFrame, known: DataFrame | None, memory_ms: int) -> DataFrame:
    """The ``fresh`` messages whose ``content`` was sent at most ``memory_ms`` before.

    ``known`` has earlier messages. The original is the nearest one at a lower offset; a content that
    is sent very often is searched in blocks of offsets.
    """
    about = F.struct("offset", "timestamp", "partition", "device_id", "reading_id", "fresh")
    rows = fresh.withColumn("fresh", F.lit(True))
    if known is not None:
        rows = rows.unionByName(known.withColumn("fresh", F.lit(False)))
    ordered = prior_running_max(rows.select("content", "offset", about.alias("message")), "content", "offset", "message")
    delay = F.unix_millis("message.timestamp") - F.unix_millis("prior_max.timestamp")
    return ordered.where(F.col("message.fresh") & (delay <= memory_ms)).select(
        "message.partition", "message.offset", F.col("prior_max.offset").alias("original_offset"), delay.alias("delay_ms"),
        "message.device_id", "message.reading_id", day_key(F.col("message.timestamp")).alias("day"),
    )
