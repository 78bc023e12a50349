"""Event-time disorder in the log: late messages and reopened day partitions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.timefn import day_key, unix_day
from tidemark.operators.sequence import prior_running_max
from tidemark.sources.tables import small

WATERMARK_DELAY_MS = 30_000


def late_row_flags(decoded: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Flag decodable messages more than ``delay_ms`` behind the greatest earlier event time of
    their log partition, in offset order.

    This is the batch view of a ``delay_ms`` watermark per partition; the running maximum is
    computed in offset blocks, so a large partition is not sorted by one task.
    """
    good = decoded.where("decoded").select(
        "partition", "offset", F.unix_millis("event_time").alias("_ms")
    )
    scanned = prior_running_max(good, "partition", "offset", "_ms")
    behind = F.greatest(F.coalesce(F.col("prior_max") - F.col("_ms"), F.lit(0)), F.lit(0))
    return scanned.select(
        "partition",
        "offset",
        F.timestamp_millis("_ms").alias("event_time"),
        behind.cast("long").alias("behind_ms"),
        (behind > delay_ms).alias("is_late"),
    )


def reopened_days(decoded: DataFrame) -> DataFrame:
    """Per event day: decodable messages, those sent on a later UTC day, and their largest delay.

    ``decoded`` must carry the message ``timestamp`` (send time) beside the decoded fields.
    """
    good = decoded.where("decoded")
    late = unix_day(F.col("timestamp")) > unix_day(F.col("event_time"))
    delay = F.unix_millis("timestamp") - F.unix_millis("event_time")
    return good.groupBy(day_key(F.col("event_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(late).alias("late_arrivals"),
        F.max(F.when(late, delay)).alias("max_delay_ms"),
    )


def clock_errors(decoded: DataFrame, slot_ms: int = 4_096) -> DataFrame:
    """Per device the median of event time minus send time over its messages, in milliseconds.

    Of an even number of messages the lower middle value counts. The exact median is found in two
    steps, first the slot of ``slot_ms`` that holds it and then its place there, so that no task gets
    all messages of a busy device. ``decoded`` must carry the message ``timestamp``.
    """
    error = F.unix_millis("event_time") - F.unix_millis("timestamp")
    counts = decoded.where("decoded").groupBy("device_id", error.alias("clock_error_ms")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("slot", F.floor(F.col("clock_error_ms") / slot_ms))

    def holding_middle(parts: DataFrame, by: str, middle: Column) -> DataFrame:
        """The row of each device, in the order ``by``, in which the messages reach place ``middle``."""
        ordered = Window.partitionBy("device_id").orderBy(by).rowsBetween(Window.unboundedPreceding, 0)
        counted = parts.withColumn("upto", F.sum("n").over(ordered)).withColumn("middle", middle)
        return counted.where((F.col("upto") > F.col("middle")) & (F.col("upto") - F.col("n") <= F.col("middle")))

    slots = counts.groupBy("device_id", "slot").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("device_id"))
    slots = holding_middle(slots, "slot", F.floor((total - 1) / 2))
    place = slots.select("device_id", "slot", (F.col("middle") - F.col("upto") + F.col("n")).alias("place"))
    return holding_middle(counts.join(place, ["device_id", "slot"]), "clock_error_ms", F.col("place")).select(
        "device_id", "clock_error_ms"
    )


def correct_clocks(readings: DataFrame, errors: DataFrame, tolerance_ms: int = 60_000) -> DataFrame:
    """Move the event times of devices whose clocks are more than ``tolerance_ms`` off by their error."""
    wrong = F.abs("clock_error_ms") > tolerance_ms
    corrected = F.timestamp_millis(F.unix_millis("event_time") - F.col("clock_error_ms"))
    return readings.join(small(errors), "device_id").withColumn(
        "event_time", F.when(wrong, corrected).otherwise(F.col("event_time"))
    )


def clock_skew_report(decoded: DataFrame, ahead_ms: int = 60_000, behind_ms: int = 1_800_000) -> DataFrame:
    """Per device: how its event times sit against the log's send times.

    ``ahead`` counts readings stamped more than ``ahead_ms`` after they were sent (a clock
    running fast, which pushes an event-time watermark forward and makes a stream drop other
    devices' rows); ``behind`` counts readings sent more than ``behind_ms`` after their event
    time (a slow clock, or a buffer flushed after an outage). ``decoded`` must carry the
    message ``timestamp``; undecodable messages are ignored.
    """
    good = decoded.where("decoded")
    skew = F.unix_millis("event_time") - F.unix_millis("timestamp")
    return good.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(skew > ahead_ms).alias("ahead"),
        F.max(F.when(skew > ahead_ms, skew)).alias("max_ahead_ms"),
        F.count_if(-skew > behind_ms).alias("behind"),
        F.max(F.when(-skew > behind_ms, -skew)).alias("max_behind_ms"),
    )


def late_drop_estimate(classified: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per event day: accepted readings, and those a one-minute rollup stream would drop.

    A reading is dropped if its minute had ended by the watermark: the greatest event time of all
    messages sent strictly earlier, less ``delay_ms``. ``classified`` must carry ``timestamp``;
    messages without one move no watermark and are never dropped.
    """
    minute = F.floor(F.unix_millis("event_time") / 60_000) * 60_000
    sent = classified.where("decoded").groupBy(
        F.lit(0).alias("log"), F.unix_micros("timestamp").alias("sent"), minute.alias("minute")
    ).agg(F.max(F.unix_millis("event_time")).alias("newest"), F.count_if(F.col("reason").isNull()).alias("readings"))
    newest = sent.groupBy("log", "sent").agg(F.max("newest").alias("newest"))
    marks = prior_running_max(newest, "log", "sent", "newest", block_size=60_000_000)
    late = F.col("minute") + 60_000 <= F.col("prior_max") - delay_ms
    counted = sent.where("readings > 0").join(marks.select("sent", "prior_max"), "sent", "left")
    return counted.groupBy(day_key(F.timestamp_millis("minute")).alias("day")).agg(
        F.sum("readings").alias("readings"), F.sum(F.when(late, F.col("readings")).otherwise(0)).alias("dropped")
    )
