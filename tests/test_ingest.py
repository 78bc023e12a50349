"""Raw ingest paths: backfill, history load, resume from commits, and log-level reports."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.plain_decoder import decode as plain_decode
from tidemark.plans import batch
from tidemark.schema import RAW_COLUMNS
from tidemark.sources import raw_table
from tidemark.sources.log import read_log
from tidemark.sources.tables import table_path


def _log_frames(spark, scale):
    return read_log(spark, table_path(data_dir(scale), "reading_log")).collect()


def _expected_raw(frames):
    rows = collections.Counter()
    for f in frames:
        got = plain_decode(None if f.value is None else bytes(f.value))
        if got is None:
            continue
        rid, dev, met, value, unit, ms = got
        when = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc)
        v = "NaN" if value is not None and value != value else value
        rows[(rid, dev, met, v, unit, ms, when.strftime("%Y-%m-%d"))] += 1
    return rows


def _as_counter(df):
    out = collections.Counter()
    for r in df.select(*RAW_COLUMNS).collect():
        v = "NaN" if r.value is not None and r.value != r.value else r.value
        ms = round(r.event_time.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        out[(r.reading_id, r.device_id, r.metric, v, r.unit, ms, r.day)] += 1
    return out


def test_backfill_has_one_row_per_decodable_message(spark, scratch):
    frames = _log_frames(spark, "odd")
    got = batch.raw_backfill_batch(spark, data_dir("odd"), out=f"{scratch}/raw")
    assert _as_counter(got) == _expected_raw(frames)
    # Creating the table again keeps its rows; a second append doubles them.
    raw_table.create_raw_table(spark, f"{scratch}/raw")
    assert raw_table.read_raw(spark, f"{scratch}/raw").count() == sum(_expected_raw(frames).values())


def test_backfill_partitions_by_day_as_string(spark, scratch):
    batch.raw_backfill_batch(spark, data_dir("sf0.01"), out=f"{scratch}/raw")
    back = raw_table.read_raw(spark, f"{scratch}/raw", days=["1970-01-01"])
    assert dict(back.dtypes)["day"] == "string"
    plan = back._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "1970-01-01" in plan
    assert {r.day for r in back.collect()} == {"1970-01-01"}


def test_history_load_is_the_input_multiset(spark, scratch):
    src = spark.read.parquet(table_path(data_dir("odd"), "readings_raw"))
    got = batch.raw_history_load(spark, data_dir("odd"), out=f"{scratch}/raw")
    assert got.exceptAll(src.select(*RAW_COLUMNS)).count() == 0
    assert src.select(*RAW_COLUMNS).exceptAll(got).count() == 0


def test_resume_appends_only_after_commits_and_then_nothing(spark, scratch):
    tables = data_dir("sf0.01")
    frames = _log_frames(spark, "sf0.01")
    offsets = spark.read.parquet(table_path(tables, "group_offsets")).where(
        "group_id = 'lake-raw-ingest'"
    ).collect()
    commit = {o.partition: o.committed_offset for o in offsets}
    least = collections.defaultdict(lambda: None)
    for f in frames:
        least[f.partition] = f.offset if least[f.partition] is None else min(least[f.partition], f.offset)
    after = [
        f for f in frames
        if f.offset >= max(commit.get(f.partition, least[f.partition]), least[f.partition])
    ]
    first = batch.raw_ingest_resume(spark, tables, out=scratch)
    assert _as_counter(first) == _expected_raw(after)
    second = batch.raw_ingest_resume(spark, tables, out=scratch)
    assert second.count() == 0
    assert raw_table.read_raw(spark, f"{scratch}/raw").count() == sum(_expected_raw(after).values())


def test_touched_days_match_resume(spark, scratch):
    tables = data_dir("sf0.01")
    rows = batch.raw_ingest_resume(spark, tables, out=scratch)
    want = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("device_id", "metric").alias("series")
    )
    got = batch.touched_days_since_commit(spark, tables)
    assert sorted(got.collect()) == sorted(want.collect())


def test_decode_readings_one_row_per_message(spark):
    tables = data_dir("odd")
    out = batch.decode_readings(spark, tables)
    log = read_log(spark, table_path(tables, "reading_log"))
    assert out.count() == log.count()
    assert out.select("partition", "offset").distinct().count() == log.count()
    bad = out.where("NOT decoded")
    assert bad.where("decode_error IS NULL OR reading_id IS NOT NULL OR event_time IS NOT NULL").count() == 0
    keys = out.where("key_text IS NOT NULL").select("key_text").limit(1).first()
    assert keys is not None


def test_reopened_days_against_plain_python(spark):
    tables = data_dir("odd")
    frames = read_log(spark, table_path(tables, "reading_log")).collect()
    want = {}
    for f in frames:
        got = plain_decode(None if f.value is None else bytes(f.value))
        if got is None:
            continue
        ms = got[5]
        day = dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).date()
        sent = f.timestamp.replace(tzinfo=dt.timezone.utc)
        msgs, late, delay = want.get(day, (0, 0, None))
        if sent.date() > day:
            d = round(sent.timestamp() * 1000) - ms
            late, delay = late + 1, d if delay is None else max(delay, d)
        want[day] = (msgs + 1, late, delay)
    got = {
        dt.date.fromisoformat(r.day): (r.messages, r.late_arrivals, r.max_delay_ms)
        for r in batch.reopened_days(spark, tables).collect()
    }
    assert got == want


def test_create_named_table_twice_keeps_rows(spark, scratch):
    path = f"{scratch}/named"
    raw_table.create_raw_table(spark, path, name="raw_readings_named")
    rows = spark.read.parquet(table_path(data_dir("sf0.001"), "readings_raw"))
    raw_table.append_raw(rows, path, name="raw_readings_named")
    raw_table.create_raw_table(spark, path, name="raw_readings_named")
    n = spark.read.parquet(table_path(data_dir("sf0.001"), "readings_raw")).count()
    assert spark.table("raw_readings_named").count() == n
    assert dict(spark.table("raw_readings_named").dtypes)["day"] == "string"
    # Made-up catalog address and bucket, only to check the settings' shape.
    conf = raw_table.iceberg_catalog_conf("lake", "jdbc:postgresql://db/catalog", "s3a://bucket/warehouse")
    assert conf["spark.sql.catalog.lake"] == "org.apache.iceberg.spark.SparkCatalog"
