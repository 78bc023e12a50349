"""Tables changed in place: a job that stops anywhere loses and doubles nothing."""

import pytest
from pyspark.sql import functions as F

from tests.compare import normalize
from tests.conftest import data_dir
from tidemark.fs import Files
from tidemark.plans import batch, upkeep
from tidemark.schema import RAW_COLUMNS
from tidemark.sources import changes, log, raw_table, tables

SCHEMA = "day string, n int"


class Stopped(Exception):
    """Stands for a job that dies."""


def stop_after(monkeypatch, moves):
    """Let the next job die once it has moved so many files; returns a way to end that."""
    left = [moves]
    move = Files.move

    def dying(self, source, target):
        if left[0] == 0:
            raise Stopped
        left[0] -= 1
        move(self, source, target)

    monkeypatch.setattr(Files, "move", dying)
    return lambda: monkeypatch.setattr(Files, "move", move)


def rows_of(spark, table):
    changes.settle(spark, table)
    return sorted((r.day, r.n) for r in spark.read.schema(SCHEMA).parquet(table).collect())


@pytest.mark.parametrize("kind", ["append", "replace", "whole"])
def test_a_change_is_whole_wherever_it_stops(spark, scratch, monkeypatch, kind):
    old = [("a", 1), ("a", 2), ("b", 3), ("c", 4)]
    new = [("a", 9), ("d", 8)]
    after = {"append": sorted(old + new), "replace": [("a", 9), ("b", 3), ("c", 4), ("d", 8)], "whole": new}[kind]
    seen = set()
    for moves in range(12):
        table = f"{scratch}/{kind}{moves}"
        changes.append(spark.createDataFrame(old, SCHEMA).coalesce(1), table)
        fresh = spark.createDataFrame(new, SCHEMA).coalesce(1)
        run = lambda: (
            changes.append(fresh, table, "load/1") if kind == "append" else changes.replace(fresh, table, "load/1", whole=kind == "whole")
        )
        revive = stop_after(monkeypatch, moves)
        try:
            run()
        except Stopped:
            revive()
            seen.add(found := rows_of(spark, table) == after)
            assert found or rows_of(spark, table) == sorted(old)
        revive()
        for _ in range(2):  # the job is started over, and then once more
            run()
            assert rows_of(spark, table) == after
    assert seen == {True, False}


def test_own_replaced_files_go_and_others_stay(spark, scratch):
    changes.append(spark.createDataFrame([("a", 0)], SCHEMA), scratch)
    for n in range(1, 5):
        changes.replace(spark.createDataFrame([("a", n)], SCHEMA), scratch, f"step/{n}")
    assert rows_of(spark, scratch) == [("a", 4)]
    kept = [n for n in range(1, 5) if Files(spark, scratch).names(f"{scratch}/_replaced/step/{n}")]
    assert kept == [1, 4]  # what was there before this run, and what readers may still use


def test_restart_that_stops_half_way_repeats_nothing(spark, scratch, monkeypatch):
    source = data_dir("sf0.001")
    want = normalize(batch.raw_ingest_resume(spark, source).collect())
    for moves in (0, 3, 6, 9):
        out = f"{scratch}/{moves}"
        revive = stop_after(monkeypatch, moves)
        try:
            batch.raw_ingest_resume(spark, source, out=out)
        except Stopped:
            pass
        revive()
        batch.raw_ingest_resume(spark, source, out=out)
        assert normalize(raw_table.read_raw(spark, f"{out}/raw").collect()) == want


def test_compaction_keeps_every_row(spark, scratch, monkeypatch):
    rows = tables.read_readings(spark, f"{data_dir('odd')}/readings_raw.parquet").select(*RAW_COLUMNS)
    want = normalize(rows.collect())
    changes.append(rows.repartition(7), scratch)
    revive = stop_after(monkeypatch, 6)
    with pytest.raises(Stopped):
        upkeep.compact_raw_days(spark, scratch)
    revive()
    assert normalize(raw_table.read_raw(spark, scratch).collect()) == want
    report = {r.day: r for r in upkeep.compact_raw_days(spark, scratch).collect()}
    assert all(r.files_after == 1 for r in report.values()) and sum(r.rows for r in report.values()) == len(want)
    assert normalize(raw_table.read_raw(spark, scratch).collect()) == want
    again = upkeep.compact_raw_days(spark, scratch).collect()
    assert all(r.files_before == r.files_after == 1 for r in again)


def test_compaction_splits_days_at_the_target_size(spark, scratch):
    rows = tables.read_readings(spark, f"{data_dir('sf0.01')}/readings_raw.parquet").select(*RAW_COLUMNS)
    changes.append(rows.repartition(12), scratch)
    size = sum(Files(spark, scratch).sizes(f"{scratch}/day=2026-03-09").values())
    first = {r.day: r for r in upkeep.compact_raw_days(spark, scratch, target_size=size // 3 + 1).collect()}
    assert first["2026-03-09"].files_before == 12 and first["2026-03-09"].files_after == 3
    second = {r.day: r.files_after for r in upkeep.compact_raw_days(spark, scratch, target_size=size // 3 + 1).collect()}
    assert second == {day: r.files_after for day, r in first.items()}


def test_compaction_writes_each_file_in_its_own_task(spark, scratch):
    """Parts that shared a task would end in one file, several times the target size."""
    rows = tables.read_readings(spark, f"{data_dir('sf0.01')}/readings_raw.parquet").select(*RAW_COLUMNS)
    changes.append(rows.repartition(24), scratch)
    size = sum(Files(spark, scratch).sizes(f"{scratch}/day=2026-03-09").values())
    report = {r.day: r for r in upkeep.compact_raw_days(spark, scratch, target_size=size // 12 + 1).collect()}
    assert report["2026-03-09"].files_after == 12
    held = spark.read.parquet(f"{scratch}/day=2026-03-09").groupBy(F.input_file_name()).count()
    assert held.agg(F.max("count")).first()[0] < 1.5 * report["2026-03-09"].rows / 12


def test_table_is_restored_from_the_log(spark, scratch):
    source = data_dir("sf0.001")
    history = tables.read_readings(spark, f"{source}/readings_raw.parquet").select(*RAW_COLUMNS)
    messages = log.read_log(spark, f"{source}/reading_log.parquet")
    complete = batch.raw_backfill_batch(spark, source)
    # A broken restart, made up: some readings are there twice, some not at all.
    raw_table.append_raw(history, scratch)
    for remainder in (0, 0, 1):
        raw_table.append_raw(complete.where(F.pmod(F.xxhash64("reading_id"), F.lit(3)) == remainder), scratch)
    in_log = {tuple(map(repr, r)) for r in complete.collect()}
    want = [r for r in history.collect() if tuple(map(repr, r)) not in in_log] + complete.collect()
    assert upkeep.restore_from_log(spark, scratch, messages)
    assert normalize(raw_table.read_raw(spark, scratch).collect()) == normalize(want)
    assert upkeep.restore_from_log(spark, scratch, messages) == []
