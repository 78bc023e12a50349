"""Dead-letter routing and the accepted rollup against a plain Python pass over the log."""

import collections
import datetime as dt
import math

import pytest

from tests.compare import assert_same, duckdb_rows
from tests.conftest import data_dir
from tests.plain_decoder import decode as plain_decode
from tidemark.operators import quality
from tidemark.plans import batch
from tidemark.sources.log import read_log
from tidemark.sources.tables import table_path


def _limits(spark, tables):
    return {r.metric: (r.lo, r.hi) for r in spark.read.parquet(table_path(tables, "metric_limits")).collect()}


def _classify(spark, tables):
    limits = _limits(spark, tables)
    out = {}
    for f in read_log(spark, table_path(tables, "reading_log")).collect():
        got = plain_decode(None if f.value is None else bytes(f.value))
        if got is None:
            out[(f.partition, f.offset)] = ("malformed", None, f)
            continue
        metric, value = got[2], got[3]
        if metric not in limits:
            reason = "unknown_metric"
        elif value is not None and (math.isnan(value) or not limits[metric][0] <= value <= limits[metric][1]):
            reason = "out_of_range"
        else:
            reason = None
        out[(f.partition, f.offset)] = (reason, got, f)
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_routing_and_summary(spark, scratch, scale):
    tables = data_dir(scale)
    want = _classify(spark, tables)
    got = {(r.partition, r.offset): r.reason for r in batch.dead_letter_routing(spark, tables, out=scratch).collect()}
    assert got == {k: v[0] for k, v in want.items()}
    letters = batch.read_dead_letters(spark, scratch).collect()
    assert sorted((r.source_partition, r.source_offset, r.reason) for r in letters) == sorted(
        (k[0], k[1], v[0]) for k, v in want.items() if v[0]
    )
    summary = collections.Counter()
    for reason, fields, _ in want.values():
        if reason:
            day = None if fields is None else dt.datetime.fromtimestamp(fields[5] / 1000, dt.timezone.utc).strftime("%Y-%m-%d")
            summary[(day, reason)] += 1
    got_summary = {(r.day, r.reason): r.messages for r in batch.dead_letter_summary(spark, tables).collect()}
    assert got_summary == dict(summary)


def test_accepted_rollup(spark, scratch):
    tables = data_dir("odd")
    groups = collections.defaultdict(list)
    for reason, fields, _ in _classify(spark, tables).values():
        if reason is None and fields is not None:
            start = (fields[5] // 60000) * 60000
            groups[(fields[1], fields[2], start)].append(fields[3])
    got = {
        (r.device_id, r.metric, round(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)): r
        for r in batch.accepted_minute_rollup(spark, tables, out=scratch).collect()
    }
    assert set(got) == set(groups)
    for key, values in groups.items():
        r = got[key]
        present = [v for v in values if v is not None]
        assert (r.reading_count, r.value_count) == (len(values), len(present))
        assert r.window_end - r.window_start == dt.timedelta(minutes=1)
        if present:
            assert (r.min_value, r.max_value) == (min(present), max(present))
            assert math.isclose(r.avg_value, sum(present) / len(present), rel_tol=1e-12)
        else:
            assert r.min_value is None and r.max_value is None and r.avg_value is None


def test_quality_report_reads_only_chosen_days(spark, scratch):
    tables = data_dir("sf0.01")
    table = f"{scratch}/raw"
    batch.raw_history_load(spark, tables, out=table)
    report = batch.quality_report(spark, tables, "2026-03-09 06:00:00", days=["2026-03-10"], out=f"{scratch}/report", table=table)
    sql = quality.QUALITY_REPORT_SQL.replace(
        "FROM readings_raw", "FROM (SELECT * FROM readings_raw WHERE day = '2026-03-10')"
    )
    assert_same(report, *duckdb_rows(tables, sql))
    from tidemark.sources import raw_table

    scan = raw_table.read_raw(spark, table, ["2026-03-10"])
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-03-10" in plan
    assert {r.day for r in scan.select("day").distinct().collect()} == {"2026-03-10"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, scale):
    tables = data_dir(scale)
    got = {r.day: (r.rows, r.approx_ids) for r in batch.approx_distinct_readings(spark, tables).collect()}
    cols, rows = duckdb_rows(
        tables, "SELECT day, count(*), count(DISTINCT reading_id) FROM readings_raw GROUP BY day"
    )
    assert set(got) == {r[0] for r in rows}
    for day, n, distinct in rows:
        assert got[day][0] == n
        assert abs(got[day][1] - distinct) <= 0.05 * distinct


def test_clock_skew_against_plain_python(spark):
    tables = data_dir("odd")
    want = {}
    for f in read_log(spark, table_path(tables, "reading_log")).collect():
        got = plain_decode(None if f.value is None else bytes(f.value))
        if got is None:
            continue
        skew = got[5] - round(f.timestamp.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        n, ahead, max_ahead, behind, max_behind = want.get(got[1], (0, 0, None, 0, None))
        if skew > 60_000:
            ahead, max_ahead = ahead + 1, skew if max_ahead is None else max(max_ahead, skew)
        if -skew > 1_800_000:
            behind, max_behind = behind + 1, -skew if max_behind is None else max(max_behind, -skew)
        want[got[1]] = (n + 1, ahead, max_ahead, behind, max_behind)
    got = {
        r.device_id: (r.messages, r.ahead, r.max_ahead_ms, r.behind, r.max_behind_ms)
        for r in batch.clock_skew_report(spark, tables).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_unit_mismatch_matches_sql(spark, scale):
    tables = data_dir(scale)
    assert_same(batch.unit_mismatch_check(spark, tables), *duckdb_rows(tables, quality.UNIT_MISMATCH_SQL))


def test_dead_letters_as_kafka_records(spark, scratch):
    from tidemark.operators import routing

    batch.dead_letter_routing(spark, data_dir("odd"), out=scratch)
    letters = batch.read_dead_letters(spark, scratch)
    records = routing.as_kafka_records(letters, "sensor_readings_dlq").collect()
    assert len(records) == letters.count() > 0
    for r in records[:50]:
        headers = {h.key: bytes(h.value).decode() for h in r.headers}
        assert r.topic == "sensor_readings_dlq"
        assert headers["reason"] in ("malformed", "unknown_metric", "out_of_range")
        assert int(headers["source_offset"]) >= 0 and int(headers["source_partition"]) >= 0
