"""Readers for the tables the jobs take as input, always with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.schema import LIMITS, OFFSETS, RAW

# A catalogue bigger than this is joined without broadcasting.
BROADCAST_ROWS = 100_000


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_readings(spark: SparkSession, path: str) -> DataFrame:
    """A raw readings table (one file or a day-partitioned folder); ``day`` stays a string."""
    return spark.read.schema(RAW).parquet(path)


def read_limits(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LIMITS).parquet(path)


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(OFFSETS).parquet(path)


def small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows; otherwise unchanged,
    so the join falls back to a shuffle (and AQE may still broadcast it at run time)."""
    if df.isStreaming:
        return df
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df

