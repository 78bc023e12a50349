"""Seeded test feeds: clean readings, injected faults, repeated sends, encoded messages.

All randomness comes from hashes of (seed, purpose, row identity), so a feed is the same on
every run, at any partitioning, and after any task retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions import avro, draws
from tidemark.functions.timefn import day_key
from tidemark.schema import RAW_COLUMNS, TOPIC
from tidemark.sources.tables import small

# Groups of identical rows with more copies than this are numbered in parallel chunks.
_CHUNK = 1 << 16


def synthesize_readings(
    spark: SparkSession,
    limits: DataFrame,
    ticks: int,
    start_ms: int,
    devices: int = 5,
    step_ms: int = 2_000,
    seed: int = 42,
) -> DataFrame:
    """One in-range reading per tick, device and metric of the catalogue.

    Rows are laid out as ``spark.range`` ids (tick-major) and joined with the numbered catalogue,
    so the grid is generated in parallel. Values are whole hundredths drawn uniformly in [lo, hi].
    """
    n_metrics = limits.count()
    per_tick = devices * n_metrics
    catalogue = small(limits.select(
        (F.row_number().over(Window.orderBy("metric")) - 1).alias("_slot"), "metric", "unit",
        # Values are whole hundredths, so the first and last ones within the limits.
        F.ceil(F.round(F.col("lo") * 100, 6)).cast("int").alias("_lo"),
        F.floor(F.round(F.col("hi") * 100, 6)).cast("int").alias("_hi"),
    ))
    ids = spark.range(ticks * per_tick)
    grid = ids.select(
        F.expr(f"id div {max(per_tick, 1)}").alias("_tick"),
        F.expr(f"id div {max(n_metrics, 1)} % {devices} + 1").cast("int").alias("_device"),
        (F.col("id") % max(n_metrics, 1)).cast("int").alias("_slot"),
    ).join(catalogue, "_slot")
    key = [F.col("_tick"), F.col("_device"), F.col("metric")]
    cents = draws.integer(seed, "value", F.col("_lo"), F.col("_hi"), *key)
    return grid.select(
        draws.uuid4(seed, "reading_id", *key).alias("reading_id"),
        F.format_string("device-%03d", F.col("_device")).alias("device_id"),
        "metric",
        (cents.cast("double") / 100).alias("value"),
        "unit",
        F.timestamp_millis(F.lit(start_ms) + F.col("_tick") * step_ms).alias("timestamp"),
    )


def as_raw(readings: DataFrame) -> DataFrame:
    """Readings with a ``timestamp`` column in the raw table's layout."""
    return readings.withColumnRenamed("timestamp", "event_time").withColumn(
        "day", day_key(F.col("event_time"))
    ).select(*RAW_COLUMNS)


def _numbered_copies(rows: DataFrame, distinct_rows: bool) -> DataFrame:
    """``rows`` with ``_row`` (hash of the whole row) and ``_copy`` (0, 1, ... among identical
    rows), independent of partitioning.

    Identical rows are counted map-side first. A group with up to 65,536 copies is numbered in
    place; a larger one is cut into chunks that are spread over tasks before being numbered, so
    no single task expands a huge group.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in RAW_COLUMNS])
    if distinct_rows:
        return rows.withColumn("_row", row_hash).withColumn("_copy", F.lit(0).cast("long"))
    counted = rows.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_n")).withColumn("_row", row_hash)
    few = counted.where(F.col("_n") <= _CHUNK).withColumn(
        "_copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1))
    )
    many = counted.where(F.col("_n") > _CHUNK).withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / _CHUNK)))
    )
    many = many.repartition("_row", "_chunk").withColumn(
        "_copy",
        F.explode(
            F.sequence(
                F.col("_chunk") * _CHUNK,
                F.least(F.col("_n"), (F.col("_chunk") + 1) * _CHUNK) - 1,
            )
        ),
    ).drop("_chunk")
    return few.unionByName(many).drop("_n")


def inject_faults(
    rows: DataFrame,
    limits: DataFrame,
    p_null: float = 0.02,
    p_spike: float = 0.02,
    p_late: float = 0.02,
    seed: int = 42,
    distinct_rows: bool = False,
) -> DataFrame:
    """Give each row at most one fault, chosen by one draw in the order null, spike, late.

    'null_value' nulls the value; 'out_of_range_spike' sets it to hi x U(3, 8), two decimals;
    'late_event' moves the event time back 5 to 30 whole minutes and the day with it. Rows of a
    metric missing from the catalogue (exact text) pass unchanged. Adds ``anomaly``.
    Pass ``distinct_rows=True`` when no two rows are identical to skip numbering copies.
    """
    numbered = _numbered_copies(rows.select(*RAW_COLUMNS), distinct_rows)
    catalogue = small(limits.select(F.col("metric").alias("_m"), F.col("hi").alias("_hi")))
    joined = numbered.join(catalogue, numbered["metric"] == catalogue["_m"], "left").drop("_m")
    key = [F.col("_row"), F.col("_copy")]
    u = draws.uniform(seed, "fault", *key)
    anomaly = (
        F.when(F.col("_hi").isNull(), F.lit(None).cast("string"))
        .when(u < p_null, F.lit("null_value"))
        .when(u < p_null + p_spike, F.lit("out_of_range_spike"))
        .when(u < p_null + p_spike + p_late, F.lit("late_event"))
    )
    staged = joined.withColumn("anomaly", anomaly)
    factor = F.lit(3.0) + F.lit(5.0) * draws.uniform(seed, "spike", *key)
    minutes = draws.integer(seed, "late", 5, 30, *key)
    value = (
        F.when(F.col("anomaly") == "null_value", F.lit(None).cast("double"))
        .when(F.col("anomaly") == "out_of_range_spike", F.round(F.col("_hi") * factor, 2))
        .otherwise(F.col("value"))
    )
    late = F.col("anomaly") == "late_event"
    event_time = F.when(
        late, F.col("event_time") - F.make_dt_interval(mins=minutes.cast("int"))
    ).otherwise(F.col("event_time"))
    out = staged.withColumn("value", value).withColumn("event_time", event_time)
    out = out.withColumn("day", F.when(late, day_key(F.col("event_time"))).otherwise(F.col("day")))
    return out.select(*RAW_COLUMNS, "anomaly")


def inject_duplicates(
    rows: DataFrame, p_duplicate: float = 0.01, seed: int = 42, distinct_rows: bool = False
) -> DataFrame:
    """Every row once, plus one identical copy of each row a seeded draw picks."""
    numbered = _numbered_copies(rows.select(*RAW_COLUMNS), distinct_rows)
    picked = draws.uniform(seed, "duplicate", F.col("_row"), F.col("_copy")) < p_duplicate
    copies = F.when(picked, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    return numbered.withColumn("_send", F.explode(copies)).select(*RAW_COLUMNS)


def publish(readings: DataFrame, topic: str = TOPIC) -> DataFrame:
    """Messages for the log: key = UTF-8 device id, value = framed Avro, topic. ``day`` and
    any other columns (such as a fault label) are not sent."""
    fields = readings.select("reading_id", "device_id", "metric", "value", "unit", "event_time")
    encoded = avro.encode(fields, out="_frame", keep=["device_id"])
    return encoded.select(
        F.col("device_id").cast("binary").alias("key"),
        F.col("_frame").alias("value"),
        F.lit(topic).alias("topic"),
    )
