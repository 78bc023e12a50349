"""Tables that the operators keep between steps."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from tidemark.fs import Files
from tidemark.session import run_dir

_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written below the cluster's shared folder and read back.

    Later steps start from the written files, so a lost executor costs at most one step. The files
    go when the application ends, or before that with ``discard``.
    """
    spark, path = frame.sparkSession, run_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    Files(spark, path).remove_at_exit(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _paths[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that ``stored`` returned; nothing may read them afterwards."""
    for table in tables:
        path = _paths.pop(table)
        Files(table.sparkSession, path).remove(path)
