"""The bucketed neighbour pairs and blocked running maximum equal a plain ordered pass."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tidemark.operators.sequence import neighbour_pairs, prior_running_max

# Millisecond times clustered around minute edges, with repeats, across two series.
times = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.integers(min_value=-3, max_value=3), st.integers(min_value=-2_000, max_value=2_000)),
    min_size=1,
    max_size=80,
)


@settings(max_examples=6, deadline=None)
@given(times)
def test_neighbour_pairs_match_sorted_distinct_times(spark, rows):
    data = [(k, 1_704_153_600_000 + minute * 60_000 + ms) for k, minute, ms in rows]
    df = spark.createDataFrame(data, "device_id string, ms long").withColumn(
        "event_time", F.timestamp_millis("ms")
    )
    got = sorted(
        (r.device_id, r.e, r.l)
        for r in neighbour_pairs(df, ["device_id"]).select(
            "device_id", F.unix_millis("earlier").alias("e"), F.unix_millis("later").alias("l")
        ).collect()
    )
    want = []
    for key in {k for k, _ in data}:
        distinct = sorted({ms for k, ms in data if k == key})
        want += [(key, a, b) for a, b in zip(distinct, distinct[1:])]
    assert got == sorted(want)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 400), st.integers(-1000, 1000)), min_size=1, max_size=120))
def test_running_max_matches_ordered_pass(spark, rows):
    seen, data = set(), []
    for g, o, v in rows:
        if (g, o) not in seen:
            seen.add((g, o))
            data.append((g, o, v))
    df = spark.createDataFrame(data, "g int, o long, v long")
    got = {(r.g, r.o): r.prior_max for r in prior_running_max(df, "g", "o", "v", block_size=8).collect()}
    for g in {g for g, _, _ in data}:
        high = None
        for _, o, v in sorted(x for x in data if x[0] == g):
            assert got[(g, o)] == high
            high = v if high is None else max(high, v)
