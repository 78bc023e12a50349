"""Seeded feeds: clean grid, faults, repeated sends, and the encoded test feed."""

import math
import re

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tidemark.functions import avro
from tidemark.operators import synth
from tidemark.operators.synth import _numbered_copies
from tidemark.plans import batch
from tidemark.schema import RAW_COLUMNS
from tidemark.sources.tables import read_limits, table_path

UUID4 = re.compile(r"^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
START = 1_773_100_800_000


def _limits(spark):
    return read_limits(spark, table_path(data_dir("sf0.01"), "metric_limits"))


def _within_3se(count, n, p):
    return abs(count - n * p) <= 3 * math.sqrt(n * p * (1 - p))


def test_synthesized_grid(spark):
    rows = synth.synthesize_readings(spark, _limits(spark), ticks=50, start_ms=START, devices=12, seed=7)
    got = rows.collect()
    assert len(got) == 50 * 12 * 4
    assert len({r.reading_id for r in got}) == len(got)
    assert all(UUID4.match(r.reading_id) for r in got)
    assert len({(r.device_id, r.metric, r.timestamp) for r in got}) == len(got)
    assert {r.device_id for r in got} == {f"device-{i:03d}" for i in range(1, 13)}
    limits = {r.metric: (r.lo, r.hi, r.unit) for r in _limits(spark).collect()}
    for r in got:
        lo, hi, unit = limits[r.metric]
        assert lo <= r.value <= hi and round(r.value, 2) == r.value and r.unit == unit
    again = synth.synthesize_readings(spark, _limits(spark), 50, START, 12, seed=7)
    assert again.exceptAll(rows).count() == 0
    other = synth.synthesize_readings(spark, _limits(spark), 50, START, 12, seed=8)
    assert other.exceptAll(rows).count() == len(got)


def test_faults_rates_and_shapes(spark):
    clean = synth.as_raw(synth.synthesize_readings(spark, _limits(spark), 1000, START, 10, seed=3))
    n = clean.count()
    faulty = synth.inject_faults(clean, _limits(spark), seed=3)
    counts = {r.anomaly: r["count"] for r in faulty.groupBy("anomaly").count().collect()}
    for label in ("null_value", "out_of_range_spike", "late_event"):
        assert _within_3se(counts[label], n, 0.02), (label, counts)
    joined = faulty.alias("f").join(clean.alias("c"), "reading_id")
    hi = {r.metric: r.hi for r in _limits(spark).collect()}
    for r in joined.where("f.anomaly = 'out_of_range_spike'").select("f.metric", "f.value").collect():
        assert 3 * hi[r.metric] - 0.005 <= r.value <= 8 * hi[r.metric] + 0.005
    late = joined.where("f.anomaly = 'late_event'").select(
        ((F.unix_millis("c.event_time") - F.unix_millis("f.event_time")) / 60000).alias("m"),
        (F.col("f.day") == F.date_format("f.event_time", "yyyy-MM-dd")).alias("day_ok"),
    ).collect()
    assert all(5 <= r.m <= 30 and r.m == int(r.m) and r.day_ok for r in late)
    untouched = joined.where("f.anomaly IS NULL").where(
        "f.value <=> c.value AND f.event_time = c.event_time AND f.day = c.day"
    )
    assert untouched.count() == counts[None]


def test_faults_do_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(table_path(data_dir("odd"), "readings_raw")).select(*RAW_COLUMNS)
    a = synth.inject_faults(raw.repartition(1), _limits(spark), seed=5)
    b = synth.inject_faults(raw.repartition(7, "device_id"), _limits(spark), seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() == raw.count()
    unknown = a.join(_limits(spark), "metric", "left_anti")
    assert unknown.where("anomaly IS NOT NULL").count() == 0


def test_duplicates_add_exact_copies(spark):
    raw = spark.read.parquet(table_path(data_dir("sf0.01"), "readings_raw")).select(*RAW_COLUMNS)
    out = synth.inject_duplicates(raw, 0.01, seed=11)
    extra = out.exceptAll(raw)
    assert raw.exceptAll(out).count() == 0
    assert _within_3se(extra.count(), raw.count(), 0.01)
    assert extra.exceptAll(raw).count() == 0 or extra.join(raw, RAW_COLUMNS, "left_anti").count() == 0


def test_huge_copy_groups_are_numbered_in_chunks(spark):
    row = ("id", "device-001", "TEMPERATURE", 20.0, "celsius", "2024-01-01 00:00:00", "2024-01-01")
    df = spark.createDataFrame([row], "reading_id string, device_id string, metric string, value double, "
                                      "unit string, t string, day string")
    df = df.withColumn("event_time", F.to_timestamp("t")).drop("t").select(*RAW_COLUMNS)
    many = df.select("*", F.explode(F.sequence(F.lit(1), F.lit(70_000))).alias("_i")).drop("_i")
    numbered = _numbered_copies(many, distinct_rows=False)
    stats = numbered.agg(F.count(F.lit(1)), F.countDistinct("_copy"), F.min("_copy"), F.max("_copy")).first()
    assert tuple(stats) == (70_000, 70_000, 0, 69_999)


def test_publish_then_decode_is_identity(spark):
    raw = spark.read.parquet(table_path(data_dir("odd"), "readings_raw"))
    messages = synth.publish(raw)
    back = avro.decode(messages.withColumn("key_text", F.col("key").cast("string")), keep=["key_text"])
    assert back.where("NOT decoded OR key_text != device_id").count() == 0
    six = ["reading_id", "device_id", "metric", "value", "unit", "event_time"]
    assert back.select(*six).exceptAll(raw.select(*six)).count() == 0
    assert raw.select(*six).exceptAll(back.select(*six)).count() == 0


def test_fault_test_feed_laws(spark, scratch):
    feed = batch.fault_test_feed(spark, data_dir("sf0.001"), ticks=600, devices=5, out=scratch)
    decoded = avro.decode(feed.withColumn("key_text", F.col("key").cast("string")), keep=["key_text", "topic"])
    rows = decoded.collect()
    readings = 600 * 5 * 4
    assert all(r.decoded and r.key_text == r.device_id and r.topic == "sensor-readings" for r in rows)
    assert len({r.reading_id for r in rows}) == readings
    assert _within_3se(len(rows) - readings, readings, 0.01)
    nulls = sum(1 for r in rows if r.value is None)
    assert _within_3se(nulls, len(rows), 0.02)
    frames = feed.groupBy("value").count().where("count > 1")
    ids = decoded.groupBy("reading_id").count().where("count > 1")
    assert frames.count() == ids.count()


def test_duplicates_do_not_depend_on_partitioning(spark):
    raw = spark.read.parquet(table_path(data_dir("odd"), "readings_raw")).select(*RAW_COLUMNS)
    a = synth.inject_duplicates(raw.repartition(1), 0.05, seed=9)
    b = synth.inject_duplicates(raw.repartition(5, "reading_id"), 0.05, seed=9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.count() > raw.count()
