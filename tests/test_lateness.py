"""Late flags against a plain ordered pass, including across offset blocks."""

import collections
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.plain_decoder import decode as plain_decode
from tidemark.operators import lateness
from tidemark.operators.sequence import neighbour_pairs, prior_running_max
from tidemark.plans import batch
from tidemark.sources.log import read_log
from tidemark.sources.tables import table_path


def test_late_flags_match_ordered_pass(spark):
    tables = data_dir("odd")
    frames = read_log(spark, table_path(tables, "reading_log")).collect()
    by_part = collections.defaultdict(list)
    for f in frames:
        got = plain_decode(None if f.value is None else bytes(f.value))
        if got is not None:
            by_part[f.partition].append((f.offset, got[5]))
    want = {}
    for part, items in by_part.items():
        high = None
        for offset, ms in sorted(items):
            behind = 0 if high is None else max(high - ms, 0)
            want[(part, offset)] = (behind, behind > 30_000)
            high = ms if high is None else max(high, ms)
    got = {(r.partition, r.offset): (r.behind_ms, r.is_late) for r in batch.late_row_flags(spark, tables).collect()}
    assert got == want


def test_running_max_is_exact_across_blocks(spark):
    rows = [(p, o, (o * 7919) % 1000) for p in range(3) for o in range(500)]
    df = spark.createDataFrame(rows, "g int, o long, v long")
    got = {(r.g, r.o): r.prior_max for r in prior_running_max(df, "g", "o", "v", block_size=16).collect()}
    for p in range(3):
        high = None
        for o in range(500):
            assert got[(p, o)] == high
            v = (o * 7919) % 1000
            high = v if high is None else max(high, v)


def test_neighbour_pairs_cross_minute_buckets(spark):
    times = ["2024-01-01 00:00:59.999", "2024-01-01 00:01:00.000", "2024-01-01 00:01:00.000",
             "2024-01-01 00:05:00.000", "1970-01-01 00:00:01.000"]
    df = spark.createDataFrame([("d", t) for t in times], "device_id string, t string").withColumn(
        "event_time", F.to_timestamp("t")
    )
    pairs = sorted(
        (str(r.earlier), str(r.later)) for r in neighbour_pairs(df, ["device_id"]).collect()
    )
    assert pairs == sorted([
        ("1970-01-01 00:00:01", "2024-01-01 00:00:59.999000"),
        ("2024-01-01 00:00:59.999000", "2024-01-01 00:01:00"),
        ("2024-01-01 00:01:00", "2024-01-01 00:05:00"),
    ])


def test_no_row_is_behind_by_less_than_nothing(spark):
    log = read_log(spark, table_path(data_dir("sf0.01"), "reading_log"))
    from tidemark.operators import ingest

    flags = lateness.late_row_flags(ingest.decode_log(log))
    assert flags.where("behind_ms < 0").count() == 0
    assert flags.where("is_late AND behind_ms <= 30000").count() == 0


def test_late_drops_match_a_plain_pass(spark):
    """Made-up messages: minutes out of order, equal send times, rejects and undecodable ones."""
    draw, minute = random.Random(5), 60_000
    rows = []
    for i in range(400):
        sent = draw.randrange(0, 90 * minute, 7_000) + 1_440 * minute - 45 * minute
        rows.append((draw.random() > 0.1, draw.choice([None, None, "out_of_range"]), sent, sent - draw.randrange(-minute, 4 * minute)))
    want = {}
    for decoded, reason, sent, at in rows:
        if decoded and reason is None:
            earlier = [other[3] for other in rows if other[0] and other[2] < sent]
            late = bool(earlier) and at // minute * minute + minute <= max(earlier) - 30_000
            day = want.setdefault(f"1970-01-0{1 + at // (1_440 * minute)}", [0, 0])
            day[0] += 1
            day[1] += late
    frame = spark.createDataFrame(rows, "decoded boolean, reason string, sent long, at long").selectExpr(
        "decoded", "reason", "timestamp_millis(sent) AS timestamp", "timestamp_millis(at) AS event_time"
    )
    got = {r.day: [r.readings, r.dropped] for r in lateness.late_drop_estimate(frame).collect()}
    assert got == want and sum(dropped for _, dropped in want.values()) > 20


def test_clocks_are_corrected_by_their_median_error(spark):
    source = data_dir("odd")
    rows = spark.read.parquet(f"{source}/reading_log.parquet").withColumn("ms", F.unix_millis("timestamp")).collect()
    messages = {(r.partition, r.offset): (r.ms, plain_decode(None if r.value is None else bytes(r.value))) for r in rows}
    errors = {}
    for ms, reading in messages.values():
        if reading:
            errors.setdefault(reading[1], []).append(reading[5] - ms)
    errors = {device: sorted(found)[(len(found) - 1) // 2] for device, found in errors.items()}
    want = {}
    for place, (_, reading) in messages.items():
        if reading:
            error = errors[reading[1]]
            want[place] = (error, reading[5] - (error if abs(error) > 60_000 else 0))
    got = batch.clock_corrected_readings(spark, source)
    assert {(r[0], r[1]): (r[2], r[3]) for r in got.select("partition", "offset", "clock_error_ms", F.unix_millis("event_time")).collect()} == want
    assert got.count() == len(want) and any(abs(error) > 60_000 for error, _ in want.values())
