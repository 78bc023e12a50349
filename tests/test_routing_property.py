"""Routing laws on generated readings: one outcome per message, reasons in order."""

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.edge_rows import LIMITS, edge_limits
from tidemark.functions import avro
from tidemark.operators import ingest, routing

metrics = st.sampled_from(["TEMPERATURE", "HUMIDITY", "VIBRATION", "BATTERY", "temperature", "TEMPERATURE ", "PRESSURE"])
values = st.one_of(st.none(), st.floats(min_value=-50, max_value=900), st.just(float("nan")), st.just(15.0), st.just(30.0))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.tuples(metrics, values, st.booleans()), min_size=1, max_size=60))
def test_every_message_gets_exactly_one_outcome(spark, rows):
    data = [
        (i, f"r{i}", "device-001", m, v, "celsius", 1_704_153_600_000 + i, broken)
        for i, (m, v, broken) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        data,
        "offset long, reading_id string, device_id string, metric string, value double, "
        "unit string, ms long, broken boolean",
    ).withColumn("event_time", F.timestamp_millis("ms"))
    framed = avro.encode(df, out="frame", keep=["offset", "broken"])
    # Frames marked broken are cut short on purpose, to stand for corrupted messages.
    log = framed.select(
        F.lit(None).cast("binary").alias("key"),
        F.when(F.col("broken"), F.substring("frame", 1, 9)).otherwise(F.col("frame")).alias("value"),
        F.lit(0).alias("partition"),
        "offset",
    )
    classified = routing.classify(ingest.decode_log(log), edge_limits(spark)).collect()
    assert len(classified) == len(rows)
    limits = {m: (lo, hi) for m, _, lo, hi in LIMITS}
    for r, (m, v, broken) in zip(sorted(classified, key=lambda r: r.offset), rows):
        if broken:
            want = "malformed"
        elif m not in limits:
            want = "unknown_metric"
        elif v is not None and (math.isnan(v) or not limits[m][0] <= v <= limits[m][1]):
            want = "out_of_range"
        else:
            want = None
        assert r.reason == want
