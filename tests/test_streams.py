"""Streaming sinks: equal to the batch result, restart-safe, and watermark behaviour."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tidemark.plans import batch
from tidemark.schema import DEAD_LETTER, RAW_COLUMNS, ROLLUP
from tidemark.sources import raw_table
from tidemark.sources.tables import read_limits, table_path
from tidemark.streaming import jobs


def test_stream_equals_backfill_and_restart_adds_nothing(spark, scratch):
    tables = data_dir("odd")
    log_path = table_path(tables, "reading_log")
    table, cp = f"{scratch}/raw", f"{scratch}/cp"
    jobs.start_raw_ingest(spark, log_path, table, cp, available_now=True).awaitTermination()
    streamed = raw_table.read_raw(spark, table)
    backfill = batch.raw_backfill_batch(spark, tables, out=f"{scratch}/batch")
    assert streamed.exceptAll(backfill).count() == 0 and backfill.exceptAll(streamed).count() == 0
    n = streamed.count()
    jobs.start_raw_ingest(spark, log_path, table, cp, available_now=True).awaitTermination()
    assert raw_table.read_raw(spark, table).count() == n


def test_new_checkpoint_on_written_sink_is_refused(spark, scratch):
    log_path = table_path(data_dir("sf0.001"), "reading_log")
    table = f"{scratch}/raw"
    jobs.start_raw_ingest(spark, log_path, table, f"{scratch}/cp1", available_now=True).awaitTermination()
    with pytest.raises(jobs.CheckpointMismatch):
        jobs.start_raw_ingest(spark, log_path, table, f"{scratch}/cp2", available_now=True)


def test_dead_letter_stream_keeps_bytes_and_position(spark, scratch):
    tables = data_dir("odd")
    out = jobs.dead_letter_stream(spark, tables, out=scratch)
    routed = batch.dead_letter_routing(spark, tables, out=f"{scratch}/dlq_batch").where("reason IS NOT NULL")
    assert sorted((r.source_partition, r.source_offset, r.reason) for r in out.collect()) == sorted(
        (r.partition, r.offset, r.reason) for r in routed.collect()
    )
    log = spark.read.parquet(table_path(tables, "reading_log"))
    joined = out.join(
        log, (out["source_partition"] == log["partition"]) & (out["source_offset"] == log["offset"])
    )
    same = joined.where(out["value"].eqNullSafe(log["value"]) & out["key"].eqNullSafe(log["key"]))
    assert same.count() == out.count()


def _write_batches(folder, batches, sent_seconds=None):
    """One Parquet file per micro-batch, with rising modification times.

    Every message is sent at 23:58:00 plus ``sent_seconds`` (default 0)."""
    os.makedirs(folder)

    base_ms = 1704153480000  # 2024-01-01 23:58:00 UTC
    offset = 0
    for i, rows in enumerate(batches):
        import struct

        def frame(rid, ms):
            def s(x):
                b = x.encode()
                return bytes([len(b) * 2]) + b

            zz = (ms << 1) ^ (ms >> 63)
            out = bytearray()
            while True:
                byte = zz & 0x7F
                zz >>= 7
                out.append(byte | (0x80 if zz else 0))
                if not zz:
                    break
            return (b"\x00\x00\x00\x00\x01" + s(rid) + s("device-001") + s("TEMPERATURE")
                    + b"\x02" + struct.pack("<d", 20.0) + s("celsius") + bytes(out))

        keys, values, offsets = [], [], []
        for rid, seconds in rows:
            keys.append(b"device-001")
            values.append(frame(rid, base_ms + seconds * 1000))
            offsets.append(offset)
            offset += 1
        table = pa.table({
            "key": pa.array(keys, pa.binary()),
            "value": pa.array(values, pa.binary()),
            "topic": pa.array(["sensor-readings"] * len(rows)),
            "partition": pa.array([0] * len(rows), pa.int32()),
            "offset": pa.array(offsets, pa.int64()),
            "timestamp": pa.array(
                [(base_ms + (sent_seconds or 0) * 1000) * 1000] * len(rows), pa.timestamp("us", tz="UTC")
            ),
        })
        path = f"{folder}/batch-{i}.parquet"
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))


def test_rollup_stream_drops_only_rows_behind_the_watermark(spark, scratch):
    batches = [
        [("a", 0), ("b", 10), ("b", 10), ("c", 130)],
        [("late1", -300), ("d", 140)],
        [("late2", -600), ("d", 140), ("inwin", 100), ("e", 200)],
        [("behind_open", 125), ("f", 205)],
        [("z", 3600)],
    ]
    log = f"{scratch}/log"
    _write_batches(log, batches)
    limits = spark.createDataFrame(
        [("TEMPERATURE", "celsius", 15.0, 30.0)], "metric string, unit string, lo double, hi double"
    )
    sink = f"{scratch}/rollup"
    jobs.start_minute_rollup(
        spark, log, limits, sink, f"{scratch}/cp", available_now=True, max_files_per_trigger=1
    ).awaitTermination()
    got = {
        r.window_start.strftime("%H:%M"): r.reading_count
        for r in spark.read.schema(ROLLUP).parquet(sink).collect()
    }
    assert got == {"23:53": 1, "23:58": 3, "23:59": 1, "00:00": 4, "00:01": 2}
    raw_sink = f"{scratch}/raw"
    jobs.start_raw_ingest(spark, log, raw_sink, f"{scratch}/cp_raw", available_now=True,
                          max_files_per_trigger=1).awaitTermination()
    assert raw_table.read_raw(spark, raw_sink).count() == 13


def test_all_sinks_have_their_own_checkpoints(spark, scratch):
    out = jobs.all_sinks_stream(spark, data_dir("sf0.001"), out=scratch)
    counts = {r.sink: r.rows for r in out.collect()}
    assert set(counts) == {"raw", "dead_letter", "rollup"}
    assert {os.path.basename(p) for p in os.listdir(f"{scratch}/_checkpoints")} == {"raw", "dead_letter", "rollup"}
    log_rows = spark.read.parquet(table_path(data_dir("sf0.001"), "reading_log")).count()
    # Every message lands in exactly one of: the raw table (decodable) or, when it does not
    # decode, the dead-letter output; decodable rejects are in both.
    decoded = batch.decode_readings(spark, data_dir("sf0.001"))
    assert counts["raw"] == decoded.where("decoded").count()
    assert counts["dead_letter"] >= log_rows - counts["raw"]


def test_all_sinks_survive_a_restart(spark, scratch):
    tables = data_dir("sf0.001")
    log_path = table_path(tables, "reading_log")
    limits = read_limits(spark, table_path(tables, "metric_limits"))

    def counts():
        return {"raw": raw_table.read_raw(spark, f"{scratch}/raw").count()} | {
            name: spark.read.schema(schema).parquet(f"{scratch}/{name}").count()
            for name, schema in (("dead_letter", DEAD_LETTER), ("rollup", ROLLUP))
        }

    for q in jobs.start_all_sinks(spark, log_path, limits, scratch, available_now=True).values():
        q.awaitTermination()
    first = counts()
    for q in jobs.start_all_sinks(spark, log_path, limits, scratch, available_now=True).values():
        q.awaitTermination()
    assert counts() == first
    assert first["raw"] > 0 and first["dead_letter"] > 0 and first["rollup"] > 0


def test_clock_lead_guard_keeps_the_watermark_honest(spark, scratch):
    # Message "ahead" is stamped two hours after it was sent, as from a fast device clock.
    # All messages are sent at 00:03; z, 25 minutes after that, closes the earlier windows.
    batches = [[("a", 0)], [("ahead", 7200)], [("b", 60)], [("c", 120)], [("z", 1800)]]
    limits = spark.createDataFrame(
        [("TEMPERATURE", "celsius", 15.0, 30.0)], "metric string, unit string, lo double, hi double"
    )
    results = {}
    for guard in (None, "30 minutes"):
        base = f"{scratch}/{'guarded' if guard else 'plain'}"
        _write_batches(f"{base}/log", batches, sent_seconds=300)
        jobs.start_minute_rollup(
            spark, f"{base}/log", limits, f"{base}/rollup", f"{base}/cp", available_now=True,
            max_files_per_trigger=1, max_clock_lead=guard,
        ).awaitTermination()
        rows = spark.read.schema(ROLLUP).parquet(f"{base}/rollup").collect()
        results[guard] = {r.window_start.strftime("%H:%M"): r.reading_count for r in rows}
    # Without the guard the fast clock moves the watermark and the on-time c (00:00) is dropped
    # (Spark filters late rows with the previous batch's watermark, so b still gets in).
    assert "00:00" not in results[None]
    assert results["30 minutes"] == {"23:58": 1, "23:59": 1, "00:00": 1}


def test_stream_into_catalog_table(spark, scratch):
    tables = data_dir("sf0.001")
    log_path = table_path(tables, "reading_log")
    jobs.start_raw_ingest(spark, log_path, "table:raw_stream_catalog", f"{scratch}/cp", available_now=True).awaitTermination()
    streamed = spark.table("raw_stream_catalog")
    backfill = batch.raw_backfill_batch(spark, tables, out=f"{scratch}/batch")
    assert streamed.select(*RAW_COLUMNS).exceptAll(backfill).count() == 0
    assert streamed.count() == backfill.count()
