"""Batch jobs over a folder of input tables, one function per job.

Each job takes ``(spark, tables_dir)`` plus keyword parameters and returns a DataFrame. Jobs that
write a table (raw table, aggregate table, dead-letter output, report, log) write it in a new
folder below the shared folder named by ``spark.checkpoint.dir`` (or the ``out`` argument) and
return what they wrote, read back.
"""

from __future__ import annotations

import math
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark import session
from tidemark.functions.timefn import day_key
from tidemark.operators import ingest, lateness, offsets, quality, rollup, routing, synth
from tidemark.schema import DEAD_LETTER, INGEST_GROUP, OFFSETS, QUALITY_REPORT, RAW, RAW_COLUMNS, TOPIC
from tidemark.sources import changes, raw_table, rollup_table, tables
from tidemark.sources import log as logsrc

# Start of the synthesized feed: 2026-03-10 00:00:00 UTC in epoch milliseconds.
FEED_START_MS = 1_773_100_800_000

# Every routed message: dead letters have their bytes and reason, accepted ones their reading.
READING = StructType([field for field in RAW.fields if field.name in ("device_id", "metric", "value", "event_time")])
ROUTED = StructType([*DEAD_LETTER.fields, StructField("reading", READING), StructField("outcome", StringType())])


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logsrc.read_log(spark, tables.table_path(tables_dir, "reading_log"))


def _raw(spark: SparkSession, tables_dir: str, days: list[str] | None = None) -> DataFrame:
    rows = tables.read_readings(spark, tables.table_path(tables_dir, "readings_raw"))
    return raw_table.only_days(rows, days)


def _limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_limits(spark, tables.table_path(tables_dir, "metric_limits"))


def _offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_offsets(spark, tables.table_path(tables_dir, "group_offsets"))


def _out(spark: SparkSession, job: str, out: str | None) -> str:
    return out or session.run_dir(spark, job)


def _run_out(spark: SparkSession, job: str, out: str | None) -> str:
    """A new folder for this run, below ``out`` if given: a rerun never adds to an earlier result."""
    return f"{out}/run={uuid.uuid4().hex}" if out else session.run_dir(spark, job)


# --- ingest -----------------------------------------------------------------------------------


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log message with its decoded fields, or ``decoded = false`` and the reason."""
    session.configure(spark)
    return ingest.decoded_messages(_log(spark, tables_dir))


def raw_backfill_batch(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Backfill the day-partitioned raw table from one bounded read of the whole log."""
    session.configure(spark)
    path = _out(spark, "raw_backfill_batch", out)
    raw_table.create_raw_table(spark, path)
    raw_table.append_raw(ingest.raw_rows(_log(spark, tables_dir)), path)
    return raw_table.read_raw(spark, path)


def raw_history_load(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Append existing raw readings, unchanged, to a day-partitioned raw table and read it back."""
    session.configure(spark)
    path = _out(spark, "raw_history_load", out)
    raw_table.create_raw_table(spark, path)
    raw_table.append_raw(_raw(spark, tables_dir), path)
    return raw_table.read_raw(spark, path)


def raw_ingest_resume(
    spark: SparkSession, tables_dir: str, out: str | None = None, group: str = INGEST_GROUP
) -> DataFrame:
    """Restart the raw ingest from ``group``'s committed offsets and append what follows.

    The raw table publishes its new position together with the rows, so however a run ends, the
    next one neither repeats nor misses a message. That position counts like a commit of the group.
    Returns the rows that this run appended, read back from the table.
    """
    session.configure(spark)
    table = f"{_out(spark, 'raw_ingest_resume', out)}/raw"
    raw_table.create_raw_table(spark, table)
    changes.settle(spark, table)
    positions = [
        (group, TOPIC, int(partition), offset, datetime.fromisoformat(note["at"]), "")
        for note in changes.notes(spark, table, "restart") if note["group"] == group
        for partition, offset in note["next"].items()
    ]
    known = _offsets(spark, tables_dir).unionByName(spark.createDataFrame(positions, OFFSETS))
    unread = offsets.messages_after(_log(spark, tables_dir), offsets.group_commits(known, group))
    ends = {row.partition: row.committed_offset for row in offsets.next_commits(unread, group).collect()}
    note = {"group": group, "next": ends, "at": datetime.now(timezone.utc).isoformat()}
    rows = raw_table.by_day(ingest.raw_rows(unread).select(*RAW_COLUMNS))
    return changes.added(spark, table, changes.append(rows, table, f"restart/{uuid.uuid4().hex}", note=note), RAW)


def touched_days_since_commit(spark: SparkSession, tables_dir: str, group: str = INGEST_GROUP) -> DataFrame:
    """Day partitions a restart from ``group``'s commits would append to, with row and series
    counts."""
    session.configure(spark)
    commits = offsets.group_commits(_offsets(spark, tables_dir), group)
    after = offsets.messages_after(_log(spark, tables_dir), commits)
    decoded = ingest.decode_log(after, fields=["device_id", "metric", "event_time"]).where("decoded")
    per_series = decoded.groupBy(day_key(F.col("event_time")).alias("day"), "device_id", "metric").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return per_series.groupBy("day").agg(
        F.sum("_n").cast("long").alias("rows"), F.count(F.lit(1)).alias("series")
    )


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per consumer group and log partition: committed position and lag behind the log end."""
    session.configure(spark)
    return offsets.consumer_lag(_log(spark, tables_dir), _offsets(spark, tables_dir), TOPIC)


def late_row_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable messages with how far they are behind their partition's event-time high mark."""
    session.configure(spark)
    return lateness.late_row_flags(ingest.decode_log(_log(spark, tables_dir), fields=["event_time"]))


def reopened_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, decodable messages and those that arrived after the day had ended."""
    session.configure(spark)
    decoded = ingest.decode_log(_log(spark, tables_dir), keep=["timestamp"], fields=["event_time"])
    return lateness.reopened_days(decoded)


def clock_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, readings stamped well ahead of or behind their send time."""
    session.configure(spark)
    decoded = ingest.decode_log(_log(spark, tables_dir), keep=["timestamp"], fields=["device_id", "event_time"])
    return lateness.clock_skew_report(decoded)


def late_drop_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per event day, accepted readings that the streamed rollup would drop as late: how much
    a repair has to bring back."""
    session.configure(spark)
    fields = ["metric", "value", "event_time"]
    decoded = ingest.decode_log(_log(spark, tables_dir), keep=["timestamp"], fields=fields)
    return lateness.late_drop_estimate(routing.classify(decoded, _limits(spark, tables_dir)))


def clock_corrected_readings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every decodable message with its event time corrected for its device's clock error, in a table
    of their own by corrected day. Clocks at most a minute off count as right. A rerun replaces the rows."""
    session.configure(spark)
    log = _log(spark, tables_dir)
    errors = lateness.clock_errors(ingest.decode_log(log, keep=["timestamp"], fields=["device_id", "event_time"]))
    rows = lateness.correct_clocks(ingest.decode_log(log).where("decoded"), errors)
    columns = ["partition", "offset", *RAW_COLUMNS[:5], "clock_error_ms", "event_time"]
    rows = rows.select(*columns, day_key(F.col("event_time")).alias("day"))
    path = _out(spark, "clock_corrected_readings", out)
    changes.replace(raw_table.by_day(rows), path, whole=True)
    return spark.read.schema(rows.schema).parquet(path)


# --- dead-letter routing ----------------------------------------------------------------------


def _classified(spark: SparkSession, tables_dir: str, with_bytes: bool = False) -> DataFrame:
    log = _log(spark, tables_dir)
    if with_bytes:
        fields = ["device_id", "metric", "value", "event_time"]
        decoded = ingest.decode_log(log, keep=["key"], keep_bytes_as="message", fields=fields)
    else:
        decoded = ingest.decode_log(log, fields=["metric", "value", "event_time"])
    return routing.classify(decoded, _limits(spark, tables_dir))


def dead_letter_routing(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Classify every message in one pass and store every outcome, partitioned by ``outcome``.

    The ``outcome=rejected`` partition is the dead-letter output: rejects with their reason,
    source position and original key and value bytes. Accepted messages keep their position and
    reading, from which the one-minute aggregates in ``_rollup`` beside them are made. A rerun
    replaces both. Returns ``partition, offset, reason`` for every message, read back.
    """
    session.configure(spark)
    path = _out(spark, "dead_letter_routing", out)
    classified = _classified(spark, tables_dir, with_bytes=True)
    rejected = F.col("reason").isNotNull()
    outcomes = classified.select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.when(rejected, F.col("key")).alias("key"),
        F.when(rejected, F.col("message")).alias("value"),
        "reason",
        F.when(~rejected, F.struct("device_id", "metric", "value", "event_time")).alias("reading"),
        F.when(rejected, F.lit("rejected")).otherwise(F.lit("accepted")).alias("outcome"),
    )
    changes.replace(outcomes, path, by="outcome", whole=True)
    rollup_table.write(rollup.minute_rollup(read_accepted(spark, path)), f"{path}/_rollup")
    return spark.read.schema(ROUTED).parquet(path).select(
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), "reason"
    )


def dead_letter_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected messages per event day and reason (malformed ones have no day)."""
    session.configure(spark)
    rejected = routing.rejected(_classified(spark, tables_dir))
    return rejected.groupBy(day_key(F.col("event_time")).alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def read_accepted(spark: SparkSession, path: str) -> DataFrame:
    """The readings that routing into ``path`` accepted."""
    changes.settle(spark, path)
    return spark.read.schema(ROUTED).parquet(path).where("outcome = 'accepted'").select("reading.*")


def read_routed_rollup(spark: SparkSession, path: str) -> DataFrame:
    """The one-minute aggregates of the readings that routing into ``path`` accepted."""
    return rollup_table.read(spark, f"{path}/_rollup")


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    """The dead letters of routing into ``path``."""
    changes.settle(spark, path)
    return spark.read.schema(ROUTED).parquet(path).where("outcome = 'rejected'").select(*DEAD_LETTER.fieldNames())


def clean_readings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each valid reading of the raw table once, as a day-partitioned table for analysts.

    Rows that are equal in every column came from repeated sends or restarts; one of them stays. A
    rerun replaces the table's rows.
    """
    session.configure(spark)
    valid = routing.accepted_readings(_raw(spark, tables_dir), _limits(spark, tables_dir))
    path = _out(spark, "clean_readings", out)
    changes.replace(raw_table.by_day(valid.select(*RAW_COLUMNS).distinct()), path, whole=True)
    return raw_table.read_raw(spark, path)


def ingest_audit(spark: SparkSession, tables_dir: str, group: str = INGEST_GROUP) -> DataFrame:
    """Per event day, readings of the log that the raw table lacks or holds too often.

    The raw table counts as it stands after a restart from ``group``'s commits: the rows it has,
    plus one for each message that the restart reads again.
    """
    session.configure(spark)
    reading = [name for name in RAW_COLUMNS if name != "day"]
    commits = offsets.group_commits(_offsets(spark, tables_dir), group)
    log = ingest.decode_log(_log(spark, tables_dir), fields=reading).where("decoded")
    again = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    sent = log.join(tables.small(commits), "partition", "left").select(
        *reading, F.lit(1).alias("sent"), again.cast("int").alias("stored")
    )
    held = _raw(spark, tables_dir).select(*reading, F.lit(0).alias("sent"), F.lit(1).alias("stored"))
    counts = sent.unionAll(held).groupBy(*reading).agg(F.sum("sent").alias("sent"), F.sum("stored").alias("stored"))
    over = F.col("stored") - F.col("sent")
    return counts.where("sent > 0").groupBy(day_key(F.col("event_time")).alias("day")).agg(
        F.sum("sent").alias("sent"), F.sum("stored").alias("stored"),
        F.sum(F.greatest(-over, F.lit(0))).alias("missing"), F.sum(F.greatest(over, F.lit(0))).alias("surplus"),
    )


# --- rollups ----------------------------------------------------------------------------------


def minute_rollup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One-minute aggregates of the raw table's accepted readings, written to the aggregate
    table and read back."""
    session.configure(spark)
    kept = routing.accepted_readings(_raw(spark, tables_dir), _limits(spark, tables_dir))
    return rollup_table.write(rollup.minute_rollup(kept), _out(spark, "minute_rollup", out))


def log_rollup(log: DataFrame, limits: DataFrame) -> DataFrame:
    """One-minute aggregates of the readings of a log that routing accepts."""
    decoded = ingest.decode_log(log, fields=["device_id", "metric", "value", "event_time"])
    return rollup.minute_rollup(routing.accepted(routing.classify(decoded, limits)))


def accepted_minute_rollup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The rollup branch in batch: decode the log, keep what routing accepts, aggregate."""
    session.configure(spark)
    rows = log_rollup(_log(spark, tables_dir), _limits(spark, tables_dir))
    return rollup_table.write(rows, _out(spark, "accepted_minute_rollup", out))


def device_minute_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last known value of every metric, side by side per device and minute."""
    session.configure(spark)
    valid = routing.accepted_readings(_raw(spark, tables_dir), _limits(spark, tables_dir)).where("value IS NOT NULL")
    return rollup.minute_states(valid)


# --- quality ----------------------------------------------------------------------------------


def null_rate_check(spark: SparkSession, tables_dir: str, max_rate: float = 0.05) -> DataFrame:
    session.configure(spark)
    return quality.null_rate_check(_raw(spark, tables_dir), max_rate)


def range_check(spark: SparkSession, tables_dir: str, max_rate: float = 0.03) -> DataFrame:
    session.configure(spark)
    return quality.range_check(_raw(spark, tables_dir), _limits(spark, tables_dir), max_rate)


def freshness_check(
    spark: SparkSession, tables_dir: str, as_of: str, max_age_ms: int = 300_000
) -> DataFrame:
    session.configure(spark)
    return quality.freshness_check(_raw(spark, tables_dir), as_of, max_age_ms)


def gap_check(spark: SparkSession, tables_dir: str, max_gap_ms: int = 60_000) -> DataFrame:
    session.configure(spark)
    return quality.gap_check(_raw(spark, tables_dir), max_gap_ms)


def duplicate_key_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return quality.duplicate_key_check(_raw(spark, tables_dir))


def unit_mismatch_check(spark: SparkSession, tables_dir: str, max_rate: float = 0.0) -> DataFrame:
    session.configure(spark)
    return quality.unit_mismatch_check(_raw(spark, tables_dir), _limits(spark, tables_dir), max_rate)


def approx_distinct_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return quality.approx_distinct_readings(_raw(spark, tables_dir))


def series_quality_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    session.configure(spark)
    return quality.series_quality_scorecard(_raw(spark, tables_dir), _limits(spark, tables_dir))


def quality_report(
    spark: SparkSession,
    tables_dir: str,
    as_of: str,
    days: list[str] | None = None,
    out: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Run the five checks over the chosen days of a raw table and store the report as JSON.

    ``table`` is a day-partitioned raw table (default: the input ``readings_raw``); the day
    filter prunes its partitions before any file is read.
    """
    session.configure(spark)
    raw = raw_table.read_raw(spark, table, days) if table else _raw(spark, tables_dir, days)
    report = quality.quality_report(raw, _limits(spark, tables_dir), as_of)
    path = _run_out(spark, "quality_report", out)
    report.coalesce(1).write.mode("append").json(path)
    return spark.read.schema(QUALITY_REPORT).json(path)


# --- test feeds -------------------------------------------------------------------------------


def feed_ticks(spark: SparkSession, tables_dir: str, devices: int = 5) -> int:
    """Ticks that give a synthesized feed about as many readings as the log has messages."""
    metrics = _limits(spark, tables_dir).count()
    messages = _log(spark, tables_dir).count()
    return max(1, math.ceil(messages / max(1, devices * metrics)))


def synthesize_readings(
    spark: SparkSession,
    tables_dir: str,
    ticks: int | None = None,
    devices: int = 5,
    start_ms: int = FEED_START_MS,
    step_ms: int = 2_000,
    seed: int = 42,
) -> DataFrame:
    """Clean readings for a grid of ticks x devices x catalogue metrics (ticks default to the
    log's size)."""
    session.configure(spark)
    ticks = feed_ticks(spark, tables_dir, devices) if ticks is None else ticks
    return synth.synthesize_readings(
        spark, _limits(spark, tables_dir), ticks, start_ms, devices, step_ms, seed
    )


def inject_faults(spark: SparkSession, tables_dir: str, seed: int = 42, **rates) -> DataFrame:
    """The raw table with at most one labelled fault per row."""
    session.configure(spark)
    return synth.inject_faults(_raw(spark, tables_dir), _limits(spark, tables_dir), seed=seed, **rates)


def inject_duplicates(spark: SparkSession, tables_dir: str, p_duplicate: float = 0.01, seed: int = 42) -> DataFrame:
    """The raw table with a seeded share of rows sent twice."""
    session.configure(spark)
    return synth.inject_duplicates(_raw(spark, tables_dir), p_duplicate, seed)


def _publish_to(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    logsrc.write_log(messages, path)
    return spark.read.parquet(path).select("key", "value", "topic")


def publish_readings(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Encode the raw table's readings as log messages and write them to the log."""
    session.configure(spark)
    messages = synth.publish(_raw(spark, tables_dir))
    return _publish_to(spark, messages, _out(spark, "publish_readings", out))


def fault_test_feed(
    spark: SparkSession,
    tables_dir: str,
    ticks: int | None = None,
    devices: int = 5,
    start_ms: int = FEED_START_MS,
    step_ms: int = 2_000,
    seed: int = 42,
    p_null: float = 0.02,
    p_spike: float = 0.02,
    p_late: float = 0.02,
    p_duplicate: float = 0.01,
    out: str | None = None,
) -> DataFrame:
    """A seeded dirty feed: synthesize, inject faults, repeat sends, encode, write to the log."""
    session.configure(spark)
    ticks = feed_ticks(spark, tables_dir, devices) if ticks is None else ticks
    limits = _limits(spark, tables_dir)
    clean = synth.as_raw(synth.synthesize_readings(spark, limits, ticks, start_ms, devices, step_ms, seed))
    faulty = synth.inject_faults(clean, limits, p_null, p_spike, p_late, seed, distinct_rows=True)
    sent = synth.inject_duplicates(faulty, p_duplicate, seed, distinct_rows=True)
    return _publish_to(spark, synth.publish(sent), _out(spark, "fault_test_feed", out))
