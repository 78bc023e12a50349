"""Hand-worked results on the edge rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.edge_rows import edge_limits, edge_log, edge_readings
from tidemark.functions.timefn import day_key
from tidemark.operators import ingest, lateness, quality, rollup, routing


def _raw(spark):
    return edge_readings(spark).withColumn("day", day_key(F.col("event_time")))


def test_raw_projection_keeps_every_row(spark):
    raw = ingest.raw_rows(edge_log(spark))
    days = {r.day: r["count"] for r in raw.groupBy("day").count().collect()}
    assert days == {"2024-01-01": 7, "2024-01-02": 4}


def test_only_the_back_dated_row_is_late(spark):
    flags = lateness.late_row_flags(ingest.decode_log(edge_log(spark)))
    late = [r.offset for r in flags.where("is_late").collect()]
    assert late == [7]


def test_routing_reasons(spark):
    classified = routing.classify(ingest.decode_log(edge_log(spark)), edge_limits(spark))
    reasons = {r.offset: r.reason for r in classified.collect()}
    assert reasons == {
        0: None, 1: None, 2: None, 3: None, 4: "out_of_range", 5: None,
        6: "out_of_range", 7: None, 8: "out_of_range", 9: "unknown_metric", 10: None,
    }


def test_rollup_groups(spark):
    kept = routing.accepted_readings(edge_readings(spark), edge_limits(spark))
    out = rollup.minute_rollup(kept).collect()
    assert len(out) == 5
    first = [r for r in out if r.window_start == dt.datetime(2024, 1, 1, 23, 58)]
    assert len(first) == 1
    r = first[0]
    assert (r.reading_count, r.value_count, r.min_value, r.max_value, r.avg_value) == (3, 3, 15.0, 30.0, 25.0)
    empty = [r for r in out if r.window_start == dt.datetime(2024, 1, 1, 23, 59) and r.metric == "TEMPERATURE"]
    assert [(e.reading_count, e.value_count, e.avg_value) for e in empty] == [(1, 0, None)]


def test_quality_checks(spark):
    raw = _raw(spark)
    limits = edge_limits(spark)
    nulls = quality.null_rate_check(raw).agg(F.sum("null_values"), F.sum("rows")).first()
    assert tuple(nulls) == (1, 11)
    ranges = quality.range_check(raw, limits).agg(F.sum("out_of_range"), F.sum("evaluated")).first()
    assert tuple(ranges) == (3, 9)
    dups = quality.duplicate_key_check(raw).collect()
    assert [(d.reading_id, d.occurrences, d.variants) for d in dups] == [("r02", 2, 1)]
    fresh = quality.freshness_check(raw, "2024-01-02 00:05:00").collect()
    assert len(fresh) == 5
    stale = sorted((r.device_id, r.metric) for r in fresh if r.stale)
    assert stale == [("device-001", "BATTERY"), ("device-002", "HUMIDITY")]
    gaps = quality.gap_check(raw).collect()
    assert sorted((g.device_id, g.metric, g.gap_ms) for g in gaps) == [
        ("device-001", "TEMPERATURE", 90_000),
        ("device-001", "TEMPERATURE", 150_000),
    ]


def test_report_on_edge_rows(spark):
    report = quality.quality_report(_raw(spark), edge_limits(spark), "2024-01-02 00:05:00").collect()
    assert {r.check: (r.evaluated, r.failed) for r in report} == {
        "null_rate": (11, 1), "range": (9, 3), "freshness": (5, 2), "gap": (6, 2), "duplicate_key": (10, 1),
    }
    assert len(report) == 5 and not any(r.passed for r in report if r.check != "null_rate")


def test_scorecard_edges(spark):
    card = {
        (r.day, r.device_id, r.metric): r
        for r in quality.series_quality_scorecard(_raw(spark), edge_limits(spark)).collect()
    }
    temp = card[("2024-01-01", "device-001", "TEMPERATURE")]
    assert (temp.rows, temp.null_values, temp.out_of_range, temp.extra_copies) == (4, 1, 0, 1)
    assert temp.max_gap_ms == 59_999
    pressure = card[("2024-01-02", "device-003", "PRESSURE")]
    assert pressure.out_of_range is None and pressure.max_gap_ms is None
