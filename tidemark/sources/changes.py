"""Partitioned Parquet tables that jobs change in place, without losing or doubling a row.

Plain Parquet folders have no transactions: an append that stops half-way leaves some of its files,
and a rewrite that stops half-way loses rows. Here a change is first written whole beside the
table. A small record then makes it final, and its files move into the table's partitions. A
change without a record never happened. One with a record is completed by the next job that
writes to or reads from the table through this module, so a job can stop anywhere and simply run
again.

A table is a folder that any Parquet reader can read; these folders in it are hidden from readers:

- ``_changes``: changes being written or published
- ``_done``: the record of each published change, one small file
- ``_replaced``: files that a change put out of the table. They stay, for readers that still use them
  and for undoing a change, until someone who runs the table removes them. A job that replaces
  partitions again and again removes those that it made itself.

One job at a time may write to a table. Iceberg tables commit by themselves and need none of this.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fs import Files

# What this process has put into partitions that it replaced: folder -> file names.
_made: dict[str, set[str]] = {}
# Replaced folders that hold only such files, by table; they go at the table's next replacement.
_outdated: dict[str, list[str]] = {}


def is_done(spark: SparkSession, table: str, name: str) -> bool:
    """Whether the change ``name`` (``kind/number``) is part of the table."""
    return Files(spark, table).exists(f"{table}/_done/{name}")


def kinds(spark: SparkSession, table: str) -> list[str]:
    """The kinds of changes that the table has had, such as the streams that write to it."""
    return Files(spark, table).names(f"{table}/_done")


def notes(spark: SparkSession, table: str, kind: str) -> list[dict]:
    """The notes of all published changes of one kind."""
    files = Files(spark, table)
    return [json.loads(files.read(f"{table}/_done/{kind}/{name}"))["note"] for name in files.names(f"{table}/_done/{kind}")]


def append(rows: DataFrame, table: str, name: str | None = None, by: str = "day", note: dict | None = None,
           drop: list[str] | None = None) -> str:
    """Add rows to the partitions of ``table``, all or none; returns the change's name.

    Every writing task adds a file to each partition that it has rows of, so deal ``rows`` first.

    A change that is given the same name again adds nothing, so a stream can repeat its last batch.
    ``note`` is published with the rows in one step, for example the log position after them.
    Partition folders in ``drop`` leave the table.
    """
    return _change(rows, table, name or f"append/{uuid.uuid4().hex}", by, "append", note, drop)


def replace(rows: DataFrame, table: str, name: str | None = None, by: str = "day", whole: bool = False,
            note: dict | None = None) -> str:
    """Put ``rows`` in place of the partitions that they belong to; returns the change's name.

    ``whole`` replaces the other partitions too, so that only ``rows`` are left. ``rows`` may be
    read from the table itself.
    """
    return _change(rows, table, name or f"replace/{uuid.uuid4().hex}", by, "whole" if whole else "replace", note)


def merge(fresh: DataFrame, table: str, name: str, by: str, combine: Callable[[DataFrame], DataFrame],
          note: dict | None = None) -> None:
    """Combine new rows with those that the table has in the same partitions.

    ``combine`` gets both, in the columns of ``fresh``, and returns what the partitions then hold.
    Only partitions that ``fresh`` has rows of are read and rewritten. If ``combine`` gives the same
    rows in whatever order and pieces new rows arrive, so does the table.
    """
    spark = fresh.sparkSession
    settle(spark, table)
    if is_done(spark, table, name):
        return
    fresh = fresh.persist()
    parts = [row[0] for row in fresh.select(by).distinct().collect()]
    rows = fresh
    if any("=" in part for part in Files(spark, table).names(table)):
        stored = spark.read.schema(fresh.schema).parquet(table).where(F.col(by).isin(parts))
        rows = stored.unionByName(fresh)
    replace(combine(rows).hint("rebalance", by), table, name, by, note=note)
    fresh.unpersist()


def note(spark: SparkSession, table: str, name: str) -> dict:
    """The note of one published change."""
    return json.loads(Files(spark, table).read(f"{table}/_done/{name}"))["note"]


def added(spark: SparkSession, table: str, name: str, schema) -> DataFrame:
    """The rows that the change ``name`` brought, read from the table (until they are replaced)."""
    return spark.read.schema(schema).option("pathGlobFilter", f"{_file_prefix(name)}*").parquet(table)


def settle(spark: SparkSession, table: str) -> None:
    """Complete the changes that an interrupted job made final but did not finish publishing."""
    files = Files(spark, table)
    for kind in files.names(f"{table}/_changes"):
        for number in files.names(f"{table}/_changes/{kind}"):
            if files.exists(f"{table}/_changes/{kind}/{number}/record"):
                _publish(files, table, f"{kind}/{number}")


def _file_prefix(name: str) -> str:
    """What the names of a change's files begin with."""
    return name.replace("/", "-") + "-"


def _change(rows: DataFrame, table: str, name: str, by: str, mode: str, note: dict | None,
            drop: list[str] | None = None) -> str:
    spark = rows.sparkSession
    files = Files(spark, table)
    settle(spark, table)
    if files.exists(f"{table}/_done/{name}"):
        return name
    change = f"{table}/_changes/{name}"
    staged = f"rows-{uuid.uuid4().hex}"  # an earlier attempt may have left a part of its files
    rows.write.partitionBy(by).parquet(f"{change}/{staged}")
    new = [part for part in files.names(f"{change}/{staged}") if "=" in part]
    for part in new:
        for file in files.names(f"{change}/{staged}/{part}"):
            files.move(f"{change}/{staged}/{part}/{file}", f"{change}/{staged}/{part}/{_file_prefix(name)}{file}")
    live = [part for part in files.names(table) if "=" in part]
    gone = sorted(set(live) - set(new)) if mode == "whole" else drop or []
    record = {"mode": mode, "rows": staged, "new": new, "gone": gone, "note": note or {}}
    files.write_new(f"{change}/record", json.dumps(record))
    _publish(files, table, name, own=True)
    files.remove(f"{change}/{staged}")
    if not files.names(change):
        files.remove(change)
    return name


def _publish(files: Files, table: str, name: str, own: bool = False) -> None:
    """Move a change's files into the table; can be repeated from any point at which it stopped."""
    change = f"{table}/_changes/{name}"
    record = json.loads(files.read(f"{change}/record"))
    outdated = []
    for part in record["new"] + record["gone"]:
        new, live, old = f"{change}/{record['rows']}/{part}", f"{table}/{part}", f"{table}/_replaced/{name}/{part}"
        waiting = files.names(new)
        if record["mode"] == "append" and part not in record["gone"]:
            for file in waiting:
                files.move(f"{new}/{file}", f"{live}/{file}")
            continue
        if (waiting or part in record["gone"]) and files.exists(live) and not files.exists(old):
            if set(files.names(live)) <= _made.pop(live, set()):
                outdated.append(old)
            files.move(live, old)
        if waiting:
            files.move(new, live)
            if own:
                _made[live] = set(waiting)
    files.move(f"{change}/record", f"{table}/_done/{name}")
    if record["mode"] != "append" or record["gone"]:
        for folder in _outdated.pop(table, []):
            files.remove(folder)
        _outdated[table] = outdated
