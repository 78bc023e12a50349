"""Tables that several runs and streams write: no row is hidden, lost or doubled."""

import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from tests.conftest import data_dir
from tidemark.operators import ingest, lateness, synth
from tidemark.plans import batch
from tidemark.sources import log, raw_table, rollup_table, tables
from tidemark.streaming import jobs


def test_streamed_and_appended_rows_share_a_table(spark, scratch):
    source, table = data_dir("sf0.001"), f"{scratch}/raw"
    history = batch.raw_history_load(spark, source, out=table).count()
    start = lambda cp: jobs.start_raw_ingest(spark, f"{source}/reading_log.parquet", table, f"{scratch}/{cp}", available_now=True)
    start("cp").awaitTermination()
    streamed = batch.raw_backfill_batch(spark, source).count()
    assert raw_table.read_raw(spark, table).count() == history + streamed
    raw_table.append_raw(raw_table.read_raw(spark, f"{source}/readings_raw.parquet"), table)
    assert raw_table.read_raw(spark, table).count() == 2 * history + streamed
    with pytest.raises(jobs.CheckpointMismatch):
        start("other")


def test_new_checkpoint_on_a_written_catalog_table_is_refused(spark, scratch):
    start = lambda cp: jobs.start_raw_ingest(
        spark, f"{data_dir('sf0.001')}/reading_log.parquet", "table:streamed_readings", f"{scratch}/{cp}", available_now=True
    )
    start("cp").awaitTermination()
    with pytest.raises(jobs.CheckpointMismatch):
        start("other")


def test_repaired_stream_equals_the_batch_rollup(spark, scratch):
    """The log replayed in send order in twenty micro-batches, then repaired twice."""
    source, table = data_dir("sf0.01"), f"{scratch}/rollup"
    messages = log.read_log(spark, f"{source}/reading_log.parquet")
    limits = tables.read_limits(spark, f"{source}/metric_limits.parquet")
    log.write_in_send_order(messages, f"{scratch}/log", 20)
    jobs.start_minute_rollup(
        spark, f"{scratch}/log", limits, table, f"{scratch}/cp", available_now=True, max_files_per_trigger=1
    ).awaitTermination()
    complete = batch.log_rollup(messages, limits)
    want = normalize(complete.collect())
    plain = lambda: spark.read.parquet(table).drop("day")  # as any other reader sees the table
    assert plain().count() < len(want)
    files = lambda: {r.file for r in spark.read.parquet(table).select(F.input_file_name().alias("file")).distinct().collect()}
    before = files()
    rewritten = rollup_table.correct(spark, table, complete)
    assert rewritten and normalize(plain().collect()) == want
    kept = {name for name in before if not any(f"day={day}/" in name for day in rewritten)}
    assert kept <= files()
    before = files()
    assert rollup_table.correct(spark, table, complete) == [] and files() == before


def test_routing_feeds_the_rollup(spark, scratch):
    source = data_dir("sf0.001")
    batch.dead_letter_routing(spark, source, out=scratch)
    complete = batch.accepted_minute_rollup(spark, source)
    assert normalize(batch.read_routed_rollup(spark, scratch).collect()) == normalize(complete.collect())


def test_replay_recovers_readings_once(spark, scratch):
    source = data_dir("sf0.01")
    catalogue = {r.metric: r for r in tables.read_limits(spark, f"{source}/metric_limits.parquet").collect()}
    for _ in range(2):
        letters = jobs.dead_letter_replay(spark, source, out=scratch).collect()
    for r in letters:
        limit = catalogue.get(r.metric)
        inside = limit and (r.value is None or limit.lo <= r.value <= limit.hi)
        want = "malformed" if r.reason == "malformed" else "unknown_metric" if not limit else None if inside else "out_of_range"
        assert r.remaining_reason == want
    recovered = sum(r.remaining_reason is None for r in letters)
    accepted = batch.dead_letter_routing(spark, source).where("reason is null").count()
    assert recovered > 0
    assert batch.read_routed_rollup(spark, f"{scratch}/routed").agg(F.sum("reading_count")).first()[0] == accepted + recovered


def test_published_feed_can_be_read_as_a_log(spark, scratch):
    for _ in range(2):
        sent = batch.fault_test_feed(spark, data_dir("sf0.001"), ticks=20, out=f"{scratch}/log").count()
    messages = log.read_log(spark, f"{scratch}/log")
    assert messages.select("partition", "offset").distinct().count() == messages.count() == sent
    assert messages.where("partition is null or offset is null or timestamp is null").count() == 0
    decoded = ingest.decode_log(messages, fields=["event_time"])
    assert lateness.late_row_flags(decoded).count() == ingest.raw_rows(messages).count() == sent


@pytest.mark.parametrize("job", [batch.minute_rollup, batch.accepted_minute_rollup, batch.dead_letter_routing, batch.clean_readings])
def test_rerun_returns_the_same_rows(spark, scratch, job):
    once = normalize(job(spark, data_dir("sf0.001"), out=scratch).collect())
    assert normalize(job(spark, data_dir("sf0.001"), out=scratch).collect()) == once
    assert spark.read.parquet(scratch).count() == len(once)  # as any other reader sees the table


def test_clean_readings_holds_each_valid_row_once(spark):
    rows = {tuple(map(repr, r)) for r in raw_table.read_raw(spark, f"{data_dir('odd')}/readings_raw.parquet").collect()}
    got = [tuple(map(repr, r)) for r in batch.clean_readings(spark, data_dir("odd")).collect()]
    assert len(got) == len(set(got)) and set(got) <= rows


def test_audit_counts_what_a_restart_stores_twice(spark):
    audit = batch.ingest_audit(spark, data_dir("sf0.001")).collect()
    sent = batch.raw_backfill_batch(spark, data_dir("sf0.001")).count()
    assert sum(r.sent for r in audit) == sent
    assert all(r.stored - r.sent == r.surplus - r.missing for r in audit)


def test_feed_limits_and_large_catalogues(spark):
    limits = spark.createDataFrame([(f"m{i}", "u", 0.005, 0.014) for i in range(10_001)], "metric string, unit string, lo double, hi double")
    rows = synth.synthesize_readings(spark, limits, ticks=1, start_ms=0, devices=1)
    assert rows.count() == 10_001 and {r.value for r in rows.select("value").distinct().collect()} == {0.01}
    assert batch.synthesize_readings(spark, data_dir("sf0.001"), ticks=0).count() == 0
