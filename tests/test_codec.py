"""The framed Avro codec: golden bytes, malformed frames, and agreement with a plain decoder."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.plain_decoder import decode as plain_decode
from tidemark.functions import avro
from tidemark.sources.log import read_log
from tidemark.sources.tables import table_path

# Bodies encoded with the Apache Avro library for two readings (schema id 1 framing added).
GOLDEN = {
    "r01": "0000000001" "06723031146465766963652d3030311654454d5045524154555245"
    "020000000000002e400e63656c7369757380edb3f79863",
    "r03": "0000000001" "06723033146465766963652d3030311654454d5045524154555245"
    "000e63656c73697573c096bbf79863",
}
READING_DDL = (
    "reading_id string, device_id string, metric string, value double, unit string, "
    "event_time timestamp"
)


def _readings(spark, rows):
    df = spark.createDataFrame(
        rows, "reading_id string, device_id string, metric string, value double, unit string, t string"
    )
    return df.withColumn("event_time", F.to_timestamp("t")).drop("t")


def test_golden_bytes(spark):
    rows = [
        ("r01", "device-001", "TEMPERATURE", 15.0, "celsius", "2024-01-01 23:58:00.000"),
        ("r03", "device-001", "TEMPERATURE", None, "celsius", "2024-01-01 23:59:00.000"),
    ]
    out = avro.encode(_readings(spark, rows), out="frame").orderBy("reading_id").collect()
    assert [bytes(r.frame).hex() for r in out] == [GOLDEN["r01"], GOLDEN["r03"]]


def test_malformed_frames_are_marked_not_fatal(spark):
    good = bytes.fromhex(GOLDEN["r01"])
    # Broken frames made up for the test from a good one.
    cases = {
        "null": None,
        "short": good[:4],
        "magic": b"\x01" + good[1:],
        "schema": good[:4] + b"\x02" + good[5:],
        "cut": good[:-3],
        "union": good[:32] + b"\x06" + good[33:],
        "json": b'{"device_id": "device-001"}',
        "trailing": good + b"\x00",
        # A reading_id length of 2**63 - 1, the largest a varint can state.
        "huge_length": good[:5] + bytes([0xFE] + [0xFF] * 8 + [0x01]) + good[6:],
    }
    # The union byte sits after three strings; check the index the case above replaces.
    assert good[32] == 0x02
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "case string, value binary")
    out = {r.case: r for r in avro.decode(df).collect()}
    for case, row in out.items():
        assert row.decoded is False, case
        assert row.decode_error, case
        assert row.reading_id is None and row.value is None and row.event_time is None
    ok = avro.decode(spark.createDataFrame([("ok", good)], "case string, value binary")).first()
    assert ok.decoded and ok.value == 15.0 and ok.metric == "TEMPERATURE"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_decode_matches_plain_decoder(spark, scale):
    log = read_log(spark, table_path(data_dir(scale), "reading_log"))
    got = {
        (r.partition, r.offset): r
        for r in avro.decode(log, keep=["partition", "offset"]).collect()
    }
    frames = log.select("partition", "offset", "value").collect()
    assert len(got) == len(frames)
    for f in frames:
        row = got[(f.partition, f.offset)]
        want = plain_decode(None if f.value is None else bytes(f.value))
        if want is None:
            assert not row.decoded and row.decode_error
            continue
        assert row.decoded and row.decode_error is None
        rid, dev, met, value, unit, ms = want
        assert (row.reading_id, row.device_id, row.metric, row.unit) == (rid, dev, met, unit)
        if value is None or row.value is None:
            assert value is None and row.value is None
        elif math.isnan(value):
            assert math.isnan(row.value)
        else:
            assert row.value == value
        assert round(row.event_time.timestamp() * 1000) == ms


def test_encode_decode_is_identity_on_log(spark):
    log = read_log(spark, table_path(data_dir("sf0.01"), "reading_log"))
    decoded = avro.decode(log, keep=["offset", "partition"], keep_bytes_as="frame").where("decoded")
    again = avro.encode(decoded, out="again", keep=["frame"])
    assert again.where("frame != again").count() == 0
    assert again.count() == decoded.count() > 0


texts = st.text(min_size=0, max_size=300)
values = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True))
millis = st.integers(min_value=-62_135_596_800_000, max_value=253_402_300_799_000)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(texts, texts, texts, values, texts, millis), min_size=1, max_size=40))
def test_round_trip_property(spark, rows):
    df = spark.createDataFrame(
        [(a, b, c, v, u, m) for a, b, c, v, u, m in rows],
        "reading_id string, device_id string, metric string, value double, unit string, ms long",
    ).withColumn("event_time", F.timestamp_millis("ms"))
    decoded = avro.decode(avro.encode(df, out="frame", keep=["ms"]), value_col="frame")
    # Epoch milliseconds are compared in Spark: Python datetimes stop at year 1.
    back = decoded.select(
        "reading_id", "device_id", "metric", "unit", "ms", "value", "decoded",
        F.unix_millis("event_time").alias("back_ms"),
    ).collect()
    assert len(back) == len(rows)
    assert all(r.decoded and r.back_ms == r.ms for r in back)
    got = sorted((r.reading_id, r.device_id, r.metric, r.unit, r.ms, repr(r.value)) for r in back)
    want = sorted((a, b, c, u, m, repr(v)) for a, b, c, v, u, m in rows)
    assert got == want
