"""Streams that keep a table up to date: latest readings, silences and daily quality figures.

The table is the state. Every micro-batch is reduced to a few rows, which are merged with the
partitions that they belong to. The merges give the same table however the log is cut into batches
and in whatever order messages arrive, so nothing has to be dropped as late. A repeated batch changes
nothing, and other jobs can read the table at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import fs, session
from tidemark.functions.timefn import day_key
from tidemark.operators import history, ingest, latest, repeats, routing, silence
from tidemark.schema import RAW
from tidemark.sources import changes, tables
from tidemark.sources import log as logsrc
from tidemark.streaming.jobs import COMMIT_INTERVAL, guard_sink, start_changes, start_raw_ingest

MAX_SILENCE_MS = 300_000
MEMORY_MS = 7_200_000

LATEST = "bucket int, device_id string, metric string, event_time timestamp, timestamp timestamp, partition int, offset long, reading_id string, value double, unit string"
HEARD = "hour string, slot long, device_id string, metric string, first timestamp, last timestamp"
FIGURES = "day string, metric string, rows long, null_values long, out_of_range long, ids binary, values binary"


def _stream(spark: SparkSession, log_path: str, table: str, checkpoint: str, source: dict) -> DataFrame:
    session.configure(spark)
    guard_sink(spark, table, checkpoint)
    return logsrc.stream_log(spark, log_path, **source)


# --- latest readings --------------------------------------------------------------------------


def start_latest_readings(
    spark: SparkSession, log_path: str, limits: DataFrame, table: str, checkpoint: str, *,
    trigger: str = COMMIT_INTERVAL, available_now: bool = False, **source,
) -> StreamingQuery:
    """Keep the newest valid reading of every device and metric in ``table``.

    Valid readings have a metric of ``limits`` and a value within its range. A late reading never
    replaces a newer one. ``source`` holds further options of ``sources.log.stream_log``.
    """
    log = _stream(spark, log_path, table, checkpoint, source)
    decoded = ingest.decode_log(log, keep=["timestamp"])
    valid = latest.in_buckets(routing.accepted(routing.classify(decoded, limits)).where("value IS NOT NULL"))

    def update(readings: DataFrame, name: str) -> None:
        changes.merge(latest.newest(readings), table, name, "bucket", latest.newest)

    return start_changes(valid, update, checkpoint, trigger=trigger, available_now=available_now)


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    changes.settle(spark, table)
    rows = spark.read.schema(LATEST).parquet(table)
    return rows.select("device_id", "metric", "reading_id", "value", "unit", "event_time")


def latest_readings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the whole log into the table of latest readings and read it back."""
    base = out or session.run_dir(spark, "latest_readings")
    limits = tables.read_limits(spark, tables.table_path(tables_dir, "metric_limits"))
    start_latest_readings(
        spark, tables.table_path(tables_dir, "reading_log"), limits, f"{base}/latest", f"{base}/_checkpoint", available_now=True
    ).awaitTermination()
    return read_latest(spark, f"{base}/latest")


# --- silence ----------------------------------------------------------------------------------


def start_silence_alarms(
    spark: SparkSession, log_path: str, table: str, checkpoint: str, *, max_silence_ms: int = MAX_SILENCE_MS,
    trigger: str = COMMIT_INTERVAL, available_now: bool = False, **source,
) -> StreamingQuery:
    """Watch every series of the log and raise an alarm once it has been silent for too long.

    A series is heard when a message of it is sent, whatever its device's clock says. ``table``
    keeps when that was; time moves on with the log's newest message. ``{table}_alarms`` gets a row
    for each series that fell silent since the last batch and still is. ``read_silences`` lists
    all silences with their ends.
    """
    log = _stream(spark, log_path, table, checkpoint, source)
    messages = ingest.decode_log(log, keep=["timestamp"], fields=["device_id", "metric"])

    def update(rows: DataFrame, name: str) -> None:
        before = _newest_hour_end(spark, table)
        changes.merge(
            silence.heard(rows, max_silence_ms), table, name, "hour", silence.merged, note={"before": before}
        )
        # A repeated batch finds the time before it in the note.
        _raise_alarms(spark, table, name, changes.note(spark, table, name)["before"], max_silence_ms)

    return start_changes(messages, update, checkpoint, trigger=trigger, available_now=available_now)


def _newest_hour_end(spark: SparkSession, table: str) -> int | None:
    """When the newest message so far was sent, in epoch milliseconds; reads one partition."""
    hours = [part for part in fs.Files(spark, table).names(table) if part.startswith("hour=")]
    if not hours:
        return None
    return spark.read.parquet(f"{table}/{hours[-1]}").agg(F.unix_millis(F.max("last"))).first()[0]


def _raise_alarms(spark: SparkSession, table: str, name: str, before: int | None, max_silence_ms: int) -> None:
    now = _newest_hour_end(spark, table)
    if now is None:
        return
    rows = spark.read.schema(HEARD).parquet(table).where("device_id IS NOT NULL")
    if before is not None:
        # Who was silent before has an alarm already; all others were heard in these hours.
        rows = rows.where(F.col("hour") >= silence.hour_of(F.lit(before - max_silence_ms), max_silence_ms))
    last = rows.groupBy(*silence.SERIES).agg(F.max("last").alias("silent_since"))
    fallen = F.unix_millis("silent_since") < now - max_silence_ms
    if before is not None:
        fallen &= F.unix_millis("silent_since") >= before - max_silence_ms
    alarms = last.where(fallen).select(
        *silence.SERIES, "silent_since", F.timestamp_millis(F.lit(now)).alias("raised_at"),
        day_key(F.col("silent_since")).alias("day"),
    )
    changes.append(alarms.hint("rebalance", "day"), f"{table}_alarms", name)


def read_silences(spark: SparkSession, table: str, max_silence_ms: int = MAX_SILENCE_MS) -> DataFrame:
    """All silences so far, from the table that ``start_silence_alarms`` keeps."""
    changes.settle(spark, table)
    now = F.timestamp_millis(F.lit(_newest_hour_end(spark, table)))
    return silence.silences(spark.read.schema(HEARD).parquet(table), max_silence_ms, now)


def silence_alarm_stream(
    spark: SparkSession, tables_dir: str, max_silence_ms: int = MAX_SILENCE_MS, out: str | None = None
) -> DataFrame:
    """Watch the whole log and return every silence of a series, ended or not."""
    base = out or session.run_dir(spark, "silence_alarm_stream")
    start_silence_alarms(
        spark, tables.table_path(tables_dir, "reading_log"), f"{base}/heard", f"{base}/_checkpoint",
        max_silence_ms=max_silence_ms, available_now=True,
    ).awaitTermination()
    return read_silences(spark, f"{base}/heard", max_silence_ms)


# --- quality history --------------------------------------------------------------------------


def add_to_history(readings: DataFrame, limits: DataFrame, table: str, load: str) -> None:
    """Add one load of readings to the daily figures; a ``load`` that they have is not counted again."""
    changes.merge(history.figures(readings, limits), table, load, "day", history.merged)


def start_quality_history(
    spark: SparkSession, log_path: str, limits: DataFrame, table: str, checkpoint: str, *,
    trigger: str = COMMIT_INTERVAL, available_now: bool = False, **source,
) -> StreamingQuery:
    """Add the log's readings to the daily figures in ``table`` as they come in."""
    rows = ingest.raw_rows(_stream(spark, log_path, table, checkpoint, source))
    return start_changes(
        rows, lambda readings, name: add_to_history(readings, limits, table, name), checkpoint,
        trigger=trigger, available_now=available_now,
    )


def read_history(spark: SparkSession, table: str, days: list[str] | None = None) -> DataFrame:
    """Quality figures per day and metric; reads only the stored figures, of ``days`` if given."""
    changes.settle(spark, table)
    stored = spark.read.schema(FIGURES).parquet(table)
    return history.report(stored if days is None else stored.where(F.col("day").isin(days)))


def quality_history(spark: SparkSession, tables_dir: str, loads: int = 4, out: str | None = None) -> DataFrame:
    """Start the daily figures from the raw table, then add the log in ``loads`` steps."""
    session.configure(spark)
    base = out or session.run_dir(spark, "quality_history")
    limits = tables.read_limits(spark, tables.table_path(tables_dir, "metric_limits"))
    raw = tables.read_readings(spark, tables.table_path(tables_dir, "readings_raw")).select(*RAW.fieldNames())
    add_to_history(raw, limits, f"{base}/figures", "load/raw")
    if not fs.has_hidden_entries(spark, f"{base}/log"):
        messages = logsrc.read_log(spark, tables.table_path(tables_dir, "reading_log"))
        logsrc.write_in_send_order(messages, f"{base}/log", loads)
    start_quality_history(
        spark, f"{base}/log", limits, f"{base}/figures", f"{base}/_checkpoint", available_now=True,
        max_files_per_trigger=logsrc.files_per_step(spark, f"{base}/log", loads),
    ).awaitTermination()
    return read_history(spark, f"{base}/figures")


# --- repeated sends ---------------------------------------------------------------------------


def start_repeat_report(
    spark: SparkSession, log_path: str, table: str, checkpoint: str, *, memory_ms: int = MEMORY_MS,
    trigger: str = COMMIT_INTERVAL, available_now: bool = False, **source,
) -> StreamingQuery:
    """Report readings that were sent before, with the same bytes on the same log partition.

    ``table`` gets a row per repeat. ``{table}_recent`` remembers the messages of the last
    ``memory_ms``, by hour; older hours leave it. Batches must follow the order of the log.
    """
    log = _stream(spark, log_path, table, checkpoint, source)
    messages = ingest.decode_log(log, keep=["timestamp"], keep_bytes_as="message", fields=["device_id", "reading_id"])
    messages = messages.where("decoded").select(
        repeats.hour_of(F.col("timestamp")).alias("hour"), F.concat_ws(":", "partition", F.md5("message")).alias("content"),
        "partition", "offset", "timestamp", "device_id", "reading_id",
    )

    def update(rows: DataFrame, name: str) -> None:
        recent = f"{table}_recent"
        changes.settle(spark, recent)
        rows = rows.persist()
        first, last = rows.agg(F.min("timestamp"), F.max("timestamp")).first()
        if first is not None:
            needed = F.timestamp_millis(F.unix_millis(F.lit(first)) - memory_ms)
            hours = spark.range(1).select(
                repeats.hour_of(needed), repeats.hour_of(F.timestamp_millis(F.unix_millis(F.lit(last)) - memory_ms))
            ).first()
            held = [part for part in fs.Files(spark, recent).names(recent) if part.startswith("hour=")]
            known = None
            if held:
                known = spark.read.schema(rows.schema).parquet(recent).where(F.col("hour") >= hours[0])
            changes.append(repeats.find(rows, known, memory_ms).hint("rebalance", "day"), table, name)
            old = [part for part in held if part < f"hour={hours[1]}"]
            changes.append(rows.hint("rebalance", "hour"), recent, name, by="hour", drop=old)
        rows.unpersist()

    return start_changes(messages, update, checkpoint, trigger=trigger, available_now=available_now)


def read_repeats(spark: SparkSession, table: str) -> DataFrame:
    changes.settle(spark, table)
    return spark.read.schema(repeats.REPEATS).parquet(table).drop("day")


def repeated_send_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Report every repeated send of the log, while the raw table still gets every message."""
    base = out or session.run_dir(spark, "repeated_send_stream")
    log_path = tables.table_path(tables_dir, "reading_log")
    raw = start_raw_ingest(spark, log_path, f"{base}/raw", f"{base}/_raw_checkpoint", available_now=True)
    start_repeat_report(spark, log_path, f"{base}/repeats", f"{base}/_checkpoint", available_now=True).awaitTermination()
    raw.awaitTermination()
    return read_repeats(spark, f"{base}/repeats")
