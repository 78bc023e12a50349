"""Physical plan shapes that keep the jobs distributed at scale."""

import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.operators import ingest, lateness, offsets, quality, routing
from tidemark.plans import batch, upkeep
from tidemark.sources import changes, raw_table
from tidemark.sources.log import read_log
from tidemark.sources.tables import read_limits, table_path


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _window_partitions(plan: str) -> list[str]:
    return re.findall(r"Window \[.*?\], \[([^\]]*)\]", plan)


def test_ordered_passes_never_window_a_whole_series_or_partition(spark):
    tables = data_dir("sf0.01")
    raw = raw_table.read_raw(spark, table_path(tables, "readings_raw"))
    gap_windows = _window_partitions(_plan(quality.gap_check(raw)))
    assert any("_b" in w for w in gap_windows)
    # The only window without the bucket runs over the bucket-edge table.
    log = read_log(spark, table_path(tables, "reading_log"))
    late_windows = _window_partitions(_plan(lateness.late_row_flags(ingest.decode_log(log, fields=["event_time"]))))
    assert any("_blk" in w for w in late_windows)


def test_catalogue_join_is_broadcast_and_log_scan_is_pruned(spark):
    tables = data_dir("sf0.01")
    log = read_log(spark, table_path(tables, "reading_log"))
    classified = routing.classify(ingest.decode_log(log, fields=["metric", "value"]), read_limits(spark, table_path(tables, "metric_limits")))
    plan = _plan(classified)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    scan = [line for line in plan.splitlines() if "reading_log" in line][0]
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", scan).group(1)
    assert "topic" not in schema and "timestamp" not in schema


def test_raw_write_keeps_a_small_day_in_one_file(spark, scratch):
    rows = raw_table.read_raw(spark, table_path(data_dir("sf0.01"), "readings_raw"))
    raw_table.append_raw(rows.repartition(8), scratch)
    files = spark.read.parquet(scratch).select("day", F.input_file_name().alias("file")).distinct()
    assert files.groupBy("day").count().agg(F.max("count")).first()[0] == 1


def test_restoring_shuffles_readings_once(spark, scratch, monkeypatch):
    """From the log and the table to the mended days, readings are dealt among tasks a single time."""
    log = read_log(spark, table_path(data_dir("sf0.001"), "reading_log"))
    for _ in range(2):
        raw_table.append_raw(ingest.raw_rows(log), scratch)
    plans, replace = [], changes.replace

    def recorded(rows, table, *args, **kw):
        plans.append(_plan(rows).split("== Initial Plan ==")[0])
        return replace(rows, table, *args, **kw)

    monkeypatch.setattr(changes, "replace", recorded)
    assert upkeep.restore_from_log(spark, scratch, log)
    assert len(plans) == 1 and len(re.findall(r"(?<!\w)Exchange ", plans[0])) == 1


def test_restart_skips_read_offsets_in_the_scan(spark):
    log = read_log(spark, table_path(data_dir("sf0.01"), "reading_log"))
    commits = spark.createDataFrame([(0, 100), (1, None), (2, 0)], "partition int, committed_offset long")
    after = offsets.messages_after(log, commits)
    assert re.search(r"PushedFilters: \[.*GreaterThanOrEqual\(offset,100\)", _plan(after))
    assert after.count() == log.where("partition <> 0 or offset >= 100").count()


def test_quality_report_scans_the_table_three_times(spark):
    raw = raw_table.read_raw(spark, table_path(data_dir("sf0.01"), "readings_raw"))
    report = quality.quality_report(raw, read_limits(spark, table_path(data_dir("sf0.01"), "metric_limits")), "2026-03-09 06:00:00")
    report.collect()
    final = _plan(report).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet .*readings_raw", final)) <= 3


def test_partition_and_day_filters_reach_the_scan(spark):
    raw = raw_table.read_raw(spark, table_path(data_dir("sf0.01"), "readings_raw"), ["2026-03-10"])
    plan = _plan(raw.groupBy("metric").count())
    assert "PushedFilters: [IsNotNull(day), EqualTo(day,2026-03-10)]" in plan or "In(day" in plan


def test_stream_rollup_equals_batch_on_closed_windows(spark, scratch):
    import datetime as dt

    from tidemark.streaming import jobs

    tables = data_dir("sf0.01")
    streamed = {
        (r.device_id, r.metric, r.window_start): r
        for r in jobs.minute_rollup_stream(spark, tables, out=f"{scratch}/stream").collect()
    }
    batch_out = {
        (r.device_id, r.metric, r.window_start): r
        for r in batch.accepted_minute_rollup(spark, tables, out=f"{scratch}/batch").collect()
    }
    # The whole log arrives in one micro-batch, so nothing is late; the final watermark is the
    # greatest accepted event time less 30 seconds, and every window ending by then is closed.
    log = read_log(spark, table_path(tables, "reading_log"))
    limits = read_limits(spark, table_path(tables, "metric_limits"))
    accepted = routing.accepted(routing.classify(ingest.decode_log(log), limits))
    watermark = accepted.agg(F.max("event_time")).first()[0] - dt.timedelta(seconds=30)
    closed = {k: r for k, r in batch_out.items() if r.window_end <= watermark}
    assert streamed == closed


def test_each_message_is_decoded_once(spark):
    log = read_log(spark, table_path(data_dir("sf0.01"), "reading_log"))
    limits = read_limits(spark, table_path(data_dir("sf0.01"), "metric_limits"))
    for df in (
        ingest.raw_rows(log),
        routing.classify(ingest.decode_log(log, fields=["metric", "value"]), limits).where("reason IS NOT NULL"),
    ):
        assert _plan(df).count("ArrowEvalPython") == 1
