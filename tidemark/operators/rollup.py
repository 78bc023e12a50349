"""One-minute event-time aggregates per series."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLLUP_KEYS = ("device_id", "metric")


def minute_rollup(readings: DataFrame, width: str = "1 minute", keys=ROLLUP_KEYS) -> DataFrame:
    """Aggregate readings into epoch-aligned [start, start + width) windows per series.

    ``reading_count`` counts every row (repeats and null values included), ``value_count``
    the non-null values; min, max and mean are over the non-null values and null when there
    are none. The aggregation combines map-side first, so a busy device adds little shuffle.
    """
    grouped = readings.groupBy(*keys, F.window("event_time", width).alias("w"))
    out = grouped.agg(
        F.count(F.lit(1)).alias("reading_count"),
        F.count("value").alias("value_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
    )
    return out.select(
        *keys,
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "reading_count",
        "value_count",
        "min_value",
        "max_value",
        "avg_value",
    )


METRICS = ("TEMPERATURE", "HUMIDITY", "VIBRATION", "BATTERY")


def minute_states(readings: DataFrame, minutes: int = 5) -> DataFrame:
    """What was last known of each of ``METRICS``, one row per device and minute with a reading.

    A value is used until ``minutes`` minutes after the start of the minute that it was measured in. Of
    readings at the same time the greatest value counts. The newest reading per minute is handed on to the
    following minutes, so no series is sorted.
    """
    micros = F.unix_micros("event_time")
    newest = readings.groupBy(
        "device_id", "metric", ((micros - F.pmod(micros, F.lit(60_000_000))) / 60_000_000).cast("long").alias("at")
    ).agg(F.max(F.struct("event_time", "value")).alias("newest"))
    handed_on = newest.select("device_id", "metric", "newest", "at", F.explode(F.sequence("at", F.col("at") + minutes - 1)).alias("minute"))
    values = [F.max(F.when(F.col("metric") == name, F.col("newest")))["value"].alias(name.lower()) for name in METRICS]
    states = handed_on.groupBy("device_id", "minute").agg(*values, F.max("at").alias("last"))
    return states.where("last = minute").select(
        "device_id", F.timestamp_seconds(F.col("minute") * 60).alias("minute"), *[name.lower() for name in METRICS]
    )


# Reference SQL (DuckDB): the newest valid value of each metric up to each device's minutes.
MINUTE_STATES_SQL = """
WITH v AS (SELECT r.device_id, r.metric, r.value, r.event_time, floor(epoch_us(r.event_time) / 60000000.0)::bigint AS m
           FROM readings_raw r JOIN metric_limits l ON r.metric = l.metric
           WHERE r.value IS NOT NULL AND NOT isnan(r.value) AND r.value BETWEEN l.lo AND l.hi),
d AS (SELECT DISTINCT device_id, m FROM v)
SELECT d.device_id, to_timestamp(d.m * 60) AS minute,
       (max({'t': v.event_time, 'v': v.value}) FILTER (v.metric = 'TEMPERATURE')).v AS temperature,
       (max({'t': v.event_time, 'v': v.value}) FILTER (v.metric = 'HUMIDITY')).v AS humidity,
       (max({'t': v.event_time, 'v': v.value}) FILTER (v.metric = 'VIBRATION')).v AS vibration,
       (max({'t': v.event_time, 'v': v.value}) FILTER (v.metric = 'BATTERY')).v AS battery
FROM d JOIN v ON v.device_id = d.device_id AND v.m BETWEEN d.m - 4 AND d.m
GROUP BY d.device_id, d.m
"""

# Reference SQL (DuckDB): one-minute aggregates of the raw table's accepted readings.
MINUTE_ROLLUP_SQL = """
SELECT r.device_id, r.metric,
       to_timestamp(floor(epoch_ms(r.event_time) / 60000.0) * 60) AS window_start,
       to_timestamp(floor(epoch_ms(r.event_time) / 60000.0) * 60 + 60) AS window_end,
       count(*) AS reading_count, count(r.value) AS value_count,
       min(r.value) AS min_value, max(r.value) AS max_value, avg(r.value) AS avg_value
FROM readings_raw r JOIN metric_limits l ON r.metric = l.metric
WHERE r.value IS NULL OR (NOT isnan(r.value) AND r.value >= l.lo AND r.value <= l.hi)
GROUP BY ALL
"""
