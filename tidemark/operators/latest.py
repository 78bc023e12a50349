"""The newest reading of every series, kept as rows that can be merged in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What makes a reading newer: its event time, then when and where it came in.
ORDER = ["event_time", "timestamp", "partition", "offset"]
READING = ["reading_id", "value", "unit"]
# Parts of the state table; each is rewritten only when one of its series has a new reading.
BUCKETS = 16


def newest(readings: DataFrame) -> DataFrame:
    """One row per ``bucket``, ``device_id`` and ``metric``: the reading that is last in ``ORDER``.

    The newest of the newest readings of several pieces is the newest of all, however they are cut.
    """
    last = F.max(F.struct(*ORDER, *READING)).alias("last")
    return readings.groupBy("bucket", "device_id", "metric").agg(last).select("bucket", "device_id", "metric", "last.*")


def in_buckets(readings: DataFrame) -> DataFrame:
    return readings.withColumn("bucket", F.pmod(F.xxhash64("device_id"), F.lit(BUCKETS)).cast("int"))
