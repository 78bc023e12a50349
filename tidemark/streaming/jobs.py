"""Structured Streaming jobs over the message log.

Three sinks read the same log, each as its own query with its own checkpoint, because sinks do
not commit together: the raw passthrough, the dead-letter output, and the one-minute rollup
under a 30-second watermark. Each query commits every ``trigger`` (30 seconds by default), and
a restart from its checkpoint resumes where it stopped without writing any row twice.
``available_now=True`` processes what is there and stops, for backfills and tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark import fs, session
from tidemark.functions.timefn import day_key
from tidemark.operators import ingest, rollup, routing
from tidemark.plans import batch
from tidemark.schema import DEAD_LETTER, DEAD_LETTER_TOPIC
from tidemark.sources import changes, raw_table, rollup_table, tables
from tidemark.sources import log as logsrc

COMMIT_INTERVAL = "30 seconds"
WATERMARK_DELAY = "30 seconds"
# Window state lives in RocksDB on executor disk rather than on the JVM heap, so a large number
# of open windows (many devices, late data) does not exhaust executor memory. The provider is
# fixed at a query's first start and recorded in its checkpoint.
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Begins the names of the changes that streams make to tables.
STREAM = "stream-"


class CheckpointMismatch(RuntimeError):
    """A sink already written by another checkpoint would silently skip new batches."""


def guard_sink(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse to start a new checkpoint on a sink that a stream has written before.

    Spark's file sink trusts batch ids in its own log, so a fresh checkpoint (batch ids from 0)
    would see its batches as already committed and drop them. That holds for the folders of
    Parquet catalog tables (``table:`` sinks) too; other table formats keep their own commits. A
    table that streams change in place would get the whole log a second time.
    """
    if sink.startswith("table:"):
        name = sink[len("table:"):]
        if not spark.catalog.tableExists(name):
            return
        about = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE FORMATTED {name}").collect()}
        if about.get("Provider", "").lower() != "parquet":
            return
        sink = about["Location"]
        if not fs.has_hidden_entries(spark, f"{sink}/_spark_metadata") and spark.table(name).limit(1).count():
            raise CheckpointMismatch(f"a stream into {name} would hide the rows that it already has")
    sink_has_log = fs.has_hidden_entries(spark, f"{sink}/_spark_metadata") or any(
        kind.startswith(STREAM) for kind in changes.kinds(spark, sink)
    )
    checkpoint_started = fs.has_hidden_entries(spark, f"{checkpoint}/commits") or fs.has_hidden_entries(
        spark, f"{checkpoint}/offsets"
    )
    if sink_has_log and not checkpoint_started:
        raise CheckpointMismatch(
            f"sink {sink} was written under another checkpoint; reuse that checkpoint"
        )


def start_changes(frame: DataFrame, change: Callable[[DataFrame, str], None], checkpoint: str, *,
                  trigger: str = COMMIT_INTERVAL, available_now: bool = False) -> StreamingQuery:
    """Run ``change(rows, name)`` on every micro-batch of ``frame``.

    ``name`` is the same whenever a batch is repeated after a stop, and no other batch has it, so
    tables that record the names of their changes take each batch once.
    """
    def run(rows: DataFrame, batch_id: int) -> None:
        query = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        change(rows, f"{STREAM}{query}/{batch_id}")

    writer = frame.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()


def _start(frame: DataFrame, sink: str, checkpoint: str, *, mode: str = "append",
           partition_by: list[str] | None = None, trigger: str = COMMIT_INTERVAL,
           available_now: bool = False, name: str | None = None) -> StreamingQuery:
    writer = frame.writeStream.format("parquet").outputMode(mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    if sink.startswith("table:"):
        # A catalog table, such as the Iceberg raw table; created on first start if absent.
        return writer.toTable(sink[len("table:"):])
    return writer.start(sink)


def start_raw_ingest(spark: SparkSession, log_path: str, table: str, checkpoint: str, *,
                     fmt: str = "parquet", options: dict | None = None, trigger: str = COMMIT_INTERVAL,
                     available_now: bool = False, max_files_per_trigger: int | None = None,
                     schemas: dict[int, str] | None = None) -> StreamingQuery:
    """Stream every decodable message into the day-partitioned raw table.

    ``table`` is a folder, or ``table:<name>`` for a catalog table (Iceberg in deployment).
    ``schemas`` has the Avro schemas of the log's writers by registry id, if not only schema 1.

    Nothing is filtered or de-duplicated; undecodable messages are skipped here and left to the
    dead-letter query. The watermark is declared as the source declares it; the passthrough has
    no event-time operator, so it drops nothing.
    """
    session.configure(spark)
    guard_sink(spark, table, checkpoint)
    stream = logsrc.stream_log(spark, log_path, fmt, options, max_files_per_trigger)
    rows = ingest.raw_rows(stream, schemas).withWatermark("event_time", WATERMARK_DELAY)
    if table.startswith("table:"):
        return _start(rows, table, checkpoint, partition_by=["day"], trigger=trigger, available_now=available_now)
    raw_table.create_raw_table(spark, table)
    return start_changes(rows, lambda batch_rows, name: raw_table.append_raw(batch_rows, table, change=name),
                         checkpoint, trigger=trigger, available_now=available_now)


def start_dead_letters(spark: SparkSession, log_path: str, limits: DataFrame, sink: str,
                       checkpoint: str, *, fmt: str = "parquet", options: dict | None = None,
                       trigger: str = COMMIT_INTERVAL, available_now: bool = False,
                       max_files_per_trigger: int | None = None,
                       sink_options: dict | None = None,
                       schemas: dict[int, str] | None = None) -> StreamingQuery:
    """Stream rejected messages, bytes unchanged, with reason and source position.

    ``sink`` is a folder for a Parquet dead-letter output, or ``kafka:<topic>`` to publish the
    rejects as records with their reason and position in headers (``sink_options`` then carry
    the Kafka connection; the connector is not bundled here). The Kafka sink is at-least-once,
    so consumers de-duplicate on the source position headers.
    """
    session.configure(spark)
    stream = logsrc.stream_log(spark, log_path, fmt, options, max_files_per_trigger)
    decoded = ingest.decode_log(
        stream, keep=["key"], keep_bytes_as="message", fields=["metric", "value"], schemas=schemas
    )
    rejects = routing.dead_letters(routing.classify(decoded, limits))
    if sink.startswith("kafka:"):
        records = routing.as_kafka_records(rejects, sink[len("kafka:"):] or DEAD_LETTER_TOPIC)
        writer = records.writeStream.format("kafka").options(**(sink_options or {}))
        writer = writer.option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
        return writer.start()
    guard_sink(spark, sink, checkpoint)
    return _start(rejects, sink, checkpoint, trigger=trigger, available_now=available_now)


def start_minute_rollup(spark: SparkSession, log_path: str, limits: DataFrame, sink: str,
                        checkpoint: str, *, fmt: str = "parquet", options: dict | None = None,
                        watermark: str = WATERMARK_DELAY, trigger: str = COMMIT_INTERVAL,
                        available_now: bool = False, max_files_per_trigger: int | None = None,
                        max_clock_lead: str | None = None,
                        schemas: dict[int, str] | None = None) -> StreamingQuery:
    """Stream accepted readings into one-minute windows per series; closed windows are
    appended once the watermark passes their end, and later rows for them are dropped.

    The watermark follows the greatest event time seen, so one device whose clock runs hours
    ahead moves it for everyone and the stream then drops other devices' on-time rows. With
    ``max_clock_lead`` (such as "5 minutes"), readings stamped further than that after their
    send time are kept out of this rollup; they still reach the raw table.
    """
    session.configure(spark)
    guard_sink(spark, sink, checkpoint)
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    stream = logsrc.stream_log(spark, log_path, fmt, options, max_files_per_trigger)
    decoded = ingest.decode_log(
        stream, keep=["timestamp"], fields=["device_id", "metric", "value", "event_time"], schemas=schemas
    )
    if max_clock_lead:
        decoded = decoded.where(
            F.col("event_time") <= F.col("timestamp") + F.expr(f"INTERVAL {max_clock_lead}")
        )
    kept = routing.accepted(routing.classify(decoded, limits)).withWatermark("event_time", watermark)
    return start_changes(rollup.minute_rollup(kept), lambda rows, name: rollup_table.append(rows, sink, name),
                         checkpoint, trigger=trigger, available_now=available_now)


def start_all_sinks(spark: SparkSession, log_path: str, limits: DataFrame, base: str, *,
                    fmt: str = "parquet", options: dict | None = None, trigger: str = COMMIT_INTERVAL,
                    available_now: bool = False, max_files_per_trigger: int | None = None,
                    max_clock_lead: str | None = None, table: str | None = None,
                    schemas: dict[int, str] | None = None) -> dict[str, StreamingQuery]:
    """The full streaming job: raw passthrough, dead letters and rollup, each with its own
    checkpoint below ``base/_checkpoints``. ``max_clock_lead`` guards the rollup's watermark
    (see ``start_minute_rollup``). Raw rows go to the catalog table ``table`` if given, else to a
    folder below ``base``."""
    raw = f"table:{table}" if table else f"{base}/raw"
    kw = dict(fmt=fmt, options=options, trigger=trigger, available_now=available_now,
              max_files_per_trigger=max_files_per_trigger, schemas=schemas)
    cp = f"{base}/_checkpoints"
    return {
        "raw": start_raw_ingest(spark, log_path, raw, f"{cp}/raw", **kw),
        "dead_letter": start_dead_letters(spark, log_path, limits, f"{base}/dead_letter", f"{cp}/dead_letter", **kw),
        "rollup": start_minute_rollup(
            spark, log_path, limits, f"{base}/rollup", f"{cp}/rollup", max_clock_lead=max_clock_lead, **kw
        ),
    }


# --- bounded runs over a folder of tables -----------------------------------------------------


def _paths(tables_dir: str) -> tuple[str, str]:
    return tables.table_path(tables_dir, "reading_log"), tables.table_path(tables_dir, "metric_limits")


def raw_ingest_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run the raw ingest stream over the whole log (until caught up) and read the table back."""
    base = out or session.run_dir(spark, "raw_ingest_stream")
    log_path, _ = _paths(tables_dir)
    start_raw_ingest(spark, log_path, f"{base}/raw", f"{base}/_checkpoint", available_now=True).awaitTermination()
    return raw_table.read_raw(spark, f"{base}/raw")


def dead_letter_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream rejects to the dead-letter output, and every decodable message to the raw table."""
    base = out or session.run_dir(spark, "dead_letter_stream")
    log_path, limits_path = _paths(tables_dir)
    limits = tables.read_limits(spark, limits_path)
    rejects = start_dead_letters(spark, log_path, limits, f"{base}/dead_letter", f"{base}/_checkpoint",
                                 available_now=True)
    start_raw_ingest(spark, log_path, f"{base}/raw", f"{base}/_raw_checkpoint", available_now=True).awaitTermination()
    rejects.awaitTermination()
    return spark.read.schema(DEAD_LETTER).parquet(f"{base}/dead_letter")


def minute_rollup_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    base = out or session.run_dir(spark, "minute_rollup_stream")
    log_path, limits_path = _paths(tables_dir)
    limits = tables.read_limits(spark, limits_path)
    start_minute_rollup(spark, log_path, limits, f"{base}/rollup", f"{base}/_checkpoint",
                        available_now=True).awaitTermination()
    return rollup_table.read(spark, f"{base}/rollup")


def minute_rollup_repair(spark: SparkSession, tables_dir: str, out: str | None = None, batches: int = 8) -> DataFrame:
    """Stream the rollup, then complete it from a batch over the log; returns the repaired table.

    The stream gets the log in send order in ``batches`` steps, as it would have come in.
    """
    session.configure(spark)
    base = out or session.run_dir(spark, "minute_rollup_repair")
    log_path, limits_path = _paths(tables_dir)
    messages, limits = logsrc.read_log(spark, log_path), tables.read_limits(spark, limits_path)
    if not fs.has_hidden_entries(spark, f"{base}/log"):
        logsrc.write_in_send_order(messages, f"{base}/log", batches)
    start_minute_rollup(spark, f"{base}/log", limits, f"{base}/rollup", f"{base}/_checkpoint",
                        available_now=True,
                        max_files_per_trigger=logsrc.files_per_step(spark, f"{base}/log", batches)).awaitTermination()
    rollup_table.correct(spark, f"{base}/rollup", batch.log_rollup(messages, limits))
    return rollup_table.read(spark, f"{base}/rollup")


def dead_letter_replay(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Judge dead letters again with mended metric names, and add the recovered readings to the
    one-minute aggregates.

    Works on the dead letters stored below ``out`` (routed from the log on the first run). The
    days of recovered readings are aggregated anew from all their readings, so another replay adds
    no reading twice. The letters are kept with their remaining reason.
    """
    session.configure(spark)
    base = out or session.run_dir(spark, "dead_letter_replay")
    routed = f"{base}/routed"
    if not changes.kinds(spark, routed):
        batch.dead_letter_routing(spark, tables_dir, out=routed)
    limits = tables.read_limits(spark, _paths(tables_dir)[1])
    fields = ["device_id", "metric", "value", "event_time"]
    letters = batch.read_dead_letters(spark, routed).withColumnsRenamed(
        {"source_partition": "partition", "source_offset": "offset"}
    )
    judged = routing.mend_metrics(routing.classify(ingest.decode_log(letters, fields=fields), limits), limits)
    replayed = judged.select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
        "reason", *fields, "remaining_reason",
    )
    changes.replace(replayed, f"{base}/replayed", by="reason", whole=True)
    replayed = spark.read.schema(replayed.schema).parquet(f"{base}/replayed").select(*replayed.columns)
    recovered = replayed.where("remaining_reason IS NULL").select(*fields)
    day = day_key(F.col("event_time"))
    days = [row.day for row in recovered.select(day.alias("day")).distinct().collect()]
    readings = batch.read_accepted(spark, routed).select(*fields).unionAll(recovered).where(day.isin(days))
    rollup_table.correct(spark, f"{routed}/_rollup", rollup.minute_rollup(readings), days)
    return replayed


def all_sinks_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Run all three sinks until caught up; returns each sink's row count."""
    base = out or session.run_dir(spark, "all_sinks_stream")
    log_path, limits_path = _paths(tables_dir)
    limits = tables.read_limits(spark, limits_path)
    for query in start_all_sinks(spark, log_path, limits, base, available_now=True).values():
        query.awaitTermination()
    written = {
        "raw": raw_table.read_raw(spark, f"{base}/raw"),
        "dead_letter": spark.read.schema(DEAD_LETTER).parquet(f"{base}/dead_letter"),
        "rollup": rollup_table.read(spark, f"{base}/rollup"),
    }
    counts = [
        rows.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("sink"), "rows")
        for name, rows in written.items()
    ]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])
