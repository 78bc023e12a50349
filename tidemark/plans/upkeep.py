"""Upkeep of the live raw table: merging its small files and mending it after a bad restart."""

from __future__ import annotations

from collections import Counter

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import session
from tidemark.functions.timefn import day_key
from tidemark.operators import ingest
from tidemark.schema import RAW_COLUMNS
from tidemark.sources import changes, raw_table

TARGET_SIZE = 512 << 20
# Readings that one task compares with the log; it writes as many to a file.
TASK_ROWS = 1_000_000


def compact_raw_days(spark: SparkSession, table: str, target_size: int = TARGET_SIZE) -> DataFrame:
    """Merge the small files that frequent commits leave in the day partitions of ``table``.

    Returns each day's rows and how many files it had and has.
    """
    session.configure(spark)
    return raw_table.compact(spark, table, target_size)


def restore_from_log(spark: SparkSession, table: str, log: DataFrame) -> list[str]:
    """Give ``table`` every reading of ``log`` exactly as often as the log has it.

    For use after a crashed ingest was started over: readings that were written twice lose their
    surplus, lost ones come back, and repeated sends stay repeated. Rows that are not in the log,
    which may have expired there, stay as they are. Returns the days rewritten: only those with a
    wrong row, so that a second run rewrites none.
    """
    session.configure(spark)
    changes.settle(spark, table)
    day = day_key(F.col("event_time")).alias("day")
    logged = ingest.decode_log(log, fields=["event_time"]).where("decoded").groupBy(day).count()
    sizes = Counter({row.day: row["count"] for row in logged.collect()})
    held = raw_table.read_raw(spark, table, list(sizes))
    sizes.update({row.day: row["count"] for row in held.groupBy("day").count().collect()})
    if not sizes:
        return []

    # Equal rows meet in one task, which later writes them: the readings cross the network once.
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = ingest.raw_rows(log).select("*", one.alias("sent"), none.alias("held")).unionByName(
        held.select(*RAW_COLUMNS, none.alias("sent"), one.alias("held"))
    )
    dealt = raw_table.in_parts(both, {day: -(-size // TASK_ROWS) for day, size in sizes.items()})
    counts = dealt.groupBy("part", *RAW_COLUMNS).agg(F.sum("sent").alias("sent"), F.sum("held").alias("held"))
    counts = counts.persist(StorageLevel.DISK_ONLY)
    wrong = sorted(row.day for row in counts.where("sent > 0 AND sent <> held").select("day").distinct().collect())
    if wrong:
        times = F.when(F.col("sent") > 0, F.col("sent")).otherwise(F.col("held")).cast("int")
        right = raw_table.only_days(counts, wrong).select(*RAW_COLUMNS, F.explode(F.array_repeat(F.lit(1), times)))
        changes.replace(right.select(*RAW_COLUMNS), table)
    counts.unpersist()
    return wrong
