"""Tables that streams keep up to date, against plain Python, however the log is cut."""

import math
import shutil
from collections import defaultdict
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.plain_decoder import decode
from tidemark.schema import RAW_COLUMNS
from tidemark.sources import log, tables
from tidemark.streaming import state

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def messages(spark):
    """Decoded messages of the log with their position and send time in epoch milliseconds."""
    rows = log.read_log(spark, f"{data_dir(SCALE)}/reading_log.parquet").withColumn("ms", F.unix_millis("timestamp"))
    return [(r.partition, r.offset, r.ms, decode(None if r.value is None else bytes(r.value))) for r in rows.collect()]


@pytest.fixture(scope="module", params=["in order", "shuffled"])
def pieces(spark, request, tmp_path_factory):
    """The log in two halves of three files each, so that a stream can stop between them."""
    folder = str(tmp_path_factory.mktemp("log"))
    rows = log.read_log(spark, f"{data_dir(SCALE)}/reading_log.parquet")
    if request.param == "shuffled":
        part = F.pmod(F.xxhash64("partition", "offset"), F.lit(2))
    else:
        part = (F.col("timestamp") > F.lit("2026-03-10 00:00:00").cast("timestamp")).cast("int")
    for half in (0, 1):
        log.write_in_send_order(rows.where(part == half), f"{folder}/{half}", 3)
    return folder


def run(spark, start, pieces, scratch, *args, **options):
    """Stream one half, stop, and stream the other half; then start once more for nothing new."""
    for half in ("0", "1", None):
        if half:
            shutil.copytree(f"{pieces}/{half}", f"{scratch}/log", dirs_exist_ok=True)
        start(
            spark, f"{scratch}/log", *args, f"{scratch}/table", f"{scratch}/checkpoint", available_now=True,
            max_files_per_trigger=1, **options,
        ).awaitTermination()


@pytest.fixture()
def limits(spark):
    return tables.read_limits(spark, f"{data_dir(SCALE)}/metric_limits.parquet")


def test_latest_readings(spark, scratch, messages, pieces, limits):
    catalogue = {r.metric: r for r in limits.collect()}
    want = {}
    for partition, offset, ms, reading in messages:
        if reading and reading[2] in catalogue and reading[3] is not None:
            reading_id, device, metric, value, unit, event_ms = reading
            if catalogue[metric].lo <= value <= catalogue[metric].hi:
                newer = (event_ms, ms, partition, offset, reading_id, value, unit)
                want[device, metric] = max(want.get((device, metric), newer), newer)
    run(spark, state.start_latest_readings, pieces, scratch, limits)
    rows = state.read_latest(spark, f"{scratch}/table").withColumn("ms", F.unix_millis("event_time")).collect()
    assert len(rows) == len(want)
    assert {(r.device_id, r.metric): (r.ms, r.reading_id, r.value, r.unit) for r in rows} == {
        series: (last[0], *last[4:]) for series, last in want.items()
    }


@pytest.mark.parametrize("max_silence", [300_000, 7_000])
def test_silences(spark, scratch, messages, pieces, max_silence):
    heard = defaultdict(set)
    for _, _, ms, reading in messages:
        if reading:
            heard[reading[1], reading[2]].add(ms)
    end, want = max(ms for _, _, ms, _ in messages), set()
    for series, times in heard.items():
        times = [*sorted(times), None]
        want |= {(*series, a, b) for a, b in zip(times, times[1:]) if (end if b is None else b) - a > max_silence}
    run(spark, state.start_silence_alarms, pieces, scratch, max_silence_ms=max_silence)
    found = state.read_silences(spark, f"{scratch}/table", max_silence)
    rows = found.select("device_id", "metric", F.unix_millis("silent_since"), F.unix_millis("heard_again")).collect()
    assert len(rows) == len(want) and {tuple(r) for r in rows} == want


def test_alarm_is_raised_while_the_series_is_silent(spark, scratch):
    rows = log.read_log(spark, f"{data_dir(SCALE)}/reading_log.parquet")
    log.write_in_send_order(rows, f"{scratch}/log", 12)
    state.start_silence_alarms(
        spark, f"{scratch}/log", f"{scratch}/table", f"{scratch}/checkpoint", available_now=True, max_files_per_trigger=1
    ).awaitTermination()
    alarms = spark.read.parquet(f"{scratch}/table_alarms")
    silences = state.read_silences(spark, f"{scratch}/table")
    key = ["device_id", "metric", "silent_since"]
    assert alarms.count() == alarms.select(*key).distinct().count() > 0
    # Each alarm is a true silence, raised before it ended; those still open all have one.
    both = alarms.join(silences, key, "left_semi")
    assert both.count() == alarms.count()
    assert alarms.join(silences, key).where("raised_at > heard_again").count() == 0
    assert silences.where("heard_again IS NULL").join(alarms, key, "left_anti").count() == 0


def test_quality_history(spark, scratch, messages, pieces, limits):
    catalogue = {r.metric: r for r in limits.collect()}
    raw = tables.read_readings(spark, f"{data_dir(SCALE)}/readings_raw.parquet").select(*RAW_COLUMNS)
    groups = defaultdict(list)
    for r in raw.collect():
        groups[r.day, r.metric].append((r.reading_id, r.value))
    day = lambda ms: str(datetime.fromtimestamp(ms / 1000, timezone.utc).date())
    for *_, reading in messages:
        if reading:
            groups[day(reading[5]), reading[2]].append((reading[0], reading[3]))
    for _ in range(2):  # the same load twice counts once
        state.add_to_history(raw, limits, f"{scratch}/table", "load/raw")
    run(spark, state.start_quality_history, pieces, scratch, limits)
    rows = {(r.day, r.metric): r for r in state.read_history(spark, f"{scratch}/table").collect()}
    assert rows.keys() == groups.keys()
    for key, readings in groups.items():
        r, limit = rows[key], catalogue.get(key[1])
        values = sorted(v for _, v in readings if v is not None and not math.isnan(v))
        assert (r.rows, r.null_values) == (len(readings), sum(v is None for _, v in readings))
        outside = limit and sum(v is not None and not limit.lo <= v <= limit.hi for _, v in readings)
        assert r.out_of_range == outside
        distinct = len({reading_id for reading_id, _ in readings})
        assert abs(r.approx_ids - distinct) <= 0.05 * distinct
        if values:
            assert sum(v <= r.approx_median for v in values) >= 0.49 * len(values)
            assert sum(v >= r.approx_median for v in values) >= 0.49 * len(values)
            assert values[0] <= r.approx_median <= values[-1]
        else:
            assert r.approx_median is None


def test_log_in_send_order_has_small_files(spark, scratch):
    """However few the steps, no task sorts more than a file's messages, and every step comes in order."""
    rows = log.read_log(spark, f"{data_dir(SCALE)}/reading_log.parquet")
    total = rows.count()
    log.write_in_send_order(rows, f"{scratch}/log", 2, file_messages=total // 8)
    per_file = spark.read.parquet(f"{scratch}/log").groupBy(F.input_file_name()).count()
    assert per_file.agg(F.max("count")).first()[0] < total / 4
    steps = []
    log.stream_log(
        spark, f"{scratch}/log", max_files_per_trigger=log.files_per_step(spark, f"{scratch}/log", 2)
    ).writeStream.foreachBatch(
        lambda part, _: steps.append(part.agg(F.min("timestamp"), F.max("timestamp"), F.count("*")).first())
    ).option("checkpointLocation", f"{scratch}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    assert len(steps) == 2 and steps[0][1] <= steps[1][0] and steps[0][2] + steps[1][2] == total


def test_repeated_sends(spark, scratch):
    """Against plain Python, with the log cut into one batch and into nine, and a short memory."""
    rows = log.read_log(spark, f"{data_dir('odd')}/reading_log.parquet")
    frames = sorted(
        (r.partition, r.offset, r.ms, bytes(r.value), decode(bytes(r.value)))
        for r in rows.withColumn("ms", F.unix_millis("timestamp")).where("value IS NOT NULL").collect()
    )
    for pieces, memory in ((1, state.MEMORY_MS), (9, state.MEMORY_MS), (9, 2_000)):
        last, want = {}, set()
        for partition, offset, ms, value, reading in frames:
            if reading:
                original = last.get((partition, value))
                if original and ms - original[1] <= memory:
                    want.add((partition, offset, original[0], ms - original[1], reading[1], reading[0]))
                last[partition, value] = offset, ms
        base = f"{scratch}/{pieces}-{memory}"
        log.write_in_send_order(rows, f"{base}/log", pieces)
        for _ in range(2):
            state.start_repeat_report(
                spark, f"{base}/log", f"{base}/repeats", f"{base}/checkpoint", memory_ms=memory, available_now=True,
                max_files_per_trigger=1,
            ).awaitTermination()
        found = [tuple(r) for r in state.read_repeats(spark, f"{base}/repeats").collect()]
        assert len(found) == len(set(found)) and set(found) == want and want
    held = {r.hour for r in spark.read.parquet(f"{base}/repeats_recent").select("hour").distinct().collect()}
    assert len(held) < 3  # older hours are forgotten
