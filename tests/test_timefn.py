"""Day keys are UTC dates whatever the session time zone, also before 1970."""

from pyspark.sql import functions as F

from tidemark.functions.timefn import day_key, millis_between
from tidemark.sources.log import kafka_options

MILLIS = [
    (0, "1970-01-01"),
    (-1, "1969-12-31"),
    (86_399_999, "1970-01-01"),
    (86_400_000, "1970-01-02"),
    (1_704_153_599_999, "2024-01-01"),
    (1_704_153_600_000, "2024-01-02"),
    (-62_135_596_800_000, "0001-01-01"),
]


def test_day_key_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame(MILLIS, "ms long, want string")
            got = df.select("want", day_key(F.timestamp_millis("ms")).alias("day")).collect()
            assert all(r.day == r.want for r in got), (zone, got)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_millis_between_is_exact(spark):
    df = spark.createDataFrame([(1_704_153_600_123, 1_704_153_599_999)], "a long, b long")
    got = df.select(millis_between(F.timestamp_millis("a"), F.timestamp_millis("b")).alias("d")).first()
    assert got.d == 124


def test_kafka_options_bound_batches():
    opts = kafka_options("broker:9092", max_offsets_per_trigger=100_000, min_partitions=64)
    assert opts["subscribe"] == "sensor-readings" and opts["startingOffsets"] == "earliest"
    assert opts["maxOffsetsPerTrigger"] == "100000" and opts["minPartitions"] == "64"
