"""The table of one-minute aggregates: one row per series and window, partitioned by day.

Any Parquet reader sees each window once. Streams append closed windows; reruns and corrections
replace whole days in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark import session
from tidemark.fs import Files
from tidemark.functions.timefn import day_key
from tidemark.schema import ROLLUP
from tidemark.sources import changes, raw_table

STORED = StructType([*ROLLUP.fields, StructField("day", StringType())])


def _by_day(windows: DataFrame) -> DataFrame:
    return windows.select(*ROLLUP.fieldNames(), day_key(F.col("window_start")).alias("day")).hint("rebalance", "day")


def read(spark: SparkSession, table: str, days: list[str] | None = None) -> DataFrame:
    """The whole table, or only some of its days."""
    changes.settle(spark, table)
    rows = spark.read.schema(STORED).parquet(table)
    return raw_table.only_days(rows, days).select(*ROLLUP.fieldNames())


def append(windows: DataFrame, table: str, change: str | None = None) -> None:
    """Add closed windows; a ``change`` that the table has already is not repeated."""
    changes.append(_by_day(windows), table, change)


def write(windows: DataFrame, table: str) -> DataFrame:
    """Make ``windows`` the whole content of the table and read it back."""
    changes.replace(_by_day(windows), table, whole=True)
    return read(windows.sparkSession, table)


def correct(spark: SparkSession, table: str, complete: DataFrame, days: list[str] | None = None) -> list[str]:
    """Make the table (or only ``days`` of it) equal to ``complete``; returns the days rewritten.

    Late readings, and clocks that run ahead and move the watermark, make a stream drop readings.
    ``complete`` has every window as a batch over the same readings counts it. It is computed once
    and kept beside the table while its windows are compared. Windows are compared by their counts,
    as readings are only ever added. Days without a wrong window stay untouched, so correcting again
    changes nothing.
    """
    path = session.run_dir(spark, "complete_windows")
    complete.select(*ROLLUP.fieldNames()).write.parquet(path)
    complete = spark.read.schema(ROLLUP).parquet(path)
    key = ["device_id", "metric", "window_start"]
    both = complete.select(*key, "reading_count", F.lit(1).alias("side")).unionAll(
        read(spark, table, days).select(*key, "reading_count", F.lit(-1))
    )
    # A window is right if both sides have one row with the same count.
    right = (F.count("*") == 2) & (F.sum("side") == 0) & (F.min("reading_count") == F.max("reading_count"))
    windows = both.groupBy(*key).agg(right.alias("right")).where("not right")
    day = day_key(F.col("window_start"))
    wrong = sorted(row.day for row in windows.select(day.alias("day")).distinct().collect())
    if wrong:
        changes.replace(_by_day(complete.where(day.isin(wrong))), table)
    Files(spark, path).remove(path)
    return wrong
