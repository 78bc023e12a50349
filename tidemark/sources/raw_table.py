"""The day-partitioned raw readings table: create if absent, append, read back.

Offline the table is a Parquet folder partitioned by ``day``; with a catalog name it is also
registered so SQL can address it. ``writeTo(name).append()`` on an Iceberg catalog is the
deployment form of the same append (the Iceberg runtime is not bundled here).
"""

from __future__ import annotations

import uuid
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.fs import Files
from tidemark.schema import RAW, RAW_COLUMNS
from tidemark.sources import changes

RAW_DDL = ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in RAW.fields)

# Table properties of the raw table on Iceberg: format version 2, Parquet files, rows
# hash-distributed by partition on write, append-only (no upserts).
ICEBERG_PROPERTIES = {
    "format-version": "2",
    "write.format.default": "parquet",
    "write.distribution-mode": "hash",
    "write.upsert.enabled": "false",
}


def iceberg_catalog_conf(catalog: str, jdbc_uri: str, warehouse: str, **extra: str) -> dict:
    """Spark settings for an Iceberg catalog kept in a JDBC database, files in ``warehouse``.

    Needs the Iceberg Spark runtime on the classpath, which this repository does not bundle;
    untested here. Pass the result to ``SparkSession.builder.config(map=...)``.
    """
    prefix = f"spark.sql.catalog.{catalog}"
    conf = {
        prefix: "org.apache.iceberg.spark.SparkCatalog",
        f"{prefix}.catalog-impl": "org.apache.iceberg.jdbc.JdbcCatalog",
        f"{prefix}.uri": jdbc_uri,
        f"{prefix}.warehouse": warehouse,
    }
    conf.update({f"{prefix}.{k}": v for k, v in extra.items()})
    return conf


def create_raw_table(spark: SparkSession, path: str | None, name: str | None = None,
                     using: str = "parquet") -> None:
    """Create the raw table if absent; an existing table keeps all its rows.

    ``using="parquet"`` makes a day-partitioned Parquet folder at ``path`` (registered as
    ``name`` when given). ``using="iceberg"`` creates catalog table ``name`` with
    ``ICEBERG_PROPERTIES`` (untested here: the Iceberg runtime is not bundled).
    """
    if using == "iceberg":
        props = ", ".join(f"'{k}' = '{v}'" for k, v in ICEBERG_PROPERTIES.items())
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({RAW_DDL}) USING iceberg "
            f"PARTITIONED BY (day) TBLPROPERTIES ({props})"
        )
        return
    # An empty append creates the partitioned folder and leaves existing rows alone.
    spark.createDataFrame([], RAW).write.mode("append").partitionBy("day").parquet(path)
    if name:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({RAW_DDL}) USING parquet "
            f"PARTITIONED BY (day) LOCATION '{path}'"
        )


def append_to_catalog_table(rows: DataFrame, name: str) -> None:
    """Append to a catalog table such as the Iceberg raw table; the table's own write
    distribution applies."""
    rows.select(*RAW_COLUMNS).writeTo(name).append()


def by_day(rows: DataFrame) -> DataFrame:
    """Rows dealt by ``day``, so that each day's rows land in few files.

    Adaptive execution splits a day holding most rows (live data nearly all shares one) across many
    writers and merges small days, keeping files near the advisory size.
    """
    return rows.hint("rebalance", "day")


def in_parts(rows: DataFrame, parts: dict[str, int]) -> DataFrame:
    """The rows of the days in ``parts``, each day dealt to that many tasks that get no other rows.

    Equal rows land in the same task. The column ``part`` has the task's number.
    """
    starts = accumulate(parts.values(), initial=0)
    deal = rows.sparkSession.createDataFrame(
        [(day, start, count) for (day, count), start in zip(parts.items(), starts)], "day string, start int, parts int"
    )
    part = F.col("start") + F.pmod(F.xxhash64(*RAW_COLUMNS), "parts").cast("int")
    dealt = rows.join(F.broadcast(deal), "day").withColumn("part", part).drop("start", "parts")
    return dealt.repartitionById(sum(parts.values()), "part")


def append_raw(rows: DataFrame, path: str, name: str | None = None, change: str | None = None) -> str | None:
    """Append rows (the raw columns) to the table; never upserts or removes anything.

    All rows appear or none, also if the job is stopped; ``change`` names the append, and one that
    the table has already is not repeated. With a catalog ``name`` the rows go through the catalog,
    which registers new day partitions.
    """
    out = by_day(rows.select(*RAW_COLUMNS))
    if name:
        out.write.insertInto(name)
        return None
    return changes.append(out, path, change)


def read_raw(spark: SparkSession, path: str, days: list[str] | None = None) -> DataFrame:
    """The whole table with ``day`` as a string; ``days`` prunes partitions."""
    changes.settle(spark, path)
    return only_days(spark.read.schema(RAW).parquet(path), days)


def only_days(rows: DataFrame, days: list[str] | None) -> DataFrame:
    return rows if days is None else rows.where(F.col("day").isin(list(days)))


def compact(spark: SparkSession, path: str, target_size: int = 512 << 20) -> DataFrame:
    """Merge each day's small files into as few as ``target_size`` bytes each allow.

    Returns ``day, rows, files_before, files_after``. Only days that this would leave with fewer
    files are rewritten; days that were merged and have had no new rows since stay as they are. A
    job that stops half-way leaves every row once: a day has either its old files or its new ones.
    """
    changes.settle(spark, path)
    files = Files(spark, path)

    def day_files() -> dict[str, dict[str, int]]:
        return {part: files.sizes(f"{path}/{part}") for part in files.names(path) if part.startswith("day=")}

    before = day_files()
    wanted = {
        part: min(len(sizes), -(-sum(sizes.values()) // target_size))
        for part, sizes in before.items()
        if not all(name.startswith("compact-") for name in sizes)
    }
    merged = {part: count for part, count in wanted.items() if count < len(before[part])}
    table = spark.read.schema(RAW).parquet(path)
    if merged:
        # One task writes one file.
        parts = {unescape(part): count for part, count in merged.items()}
        dealt = in_parts(only_days(table, list(parts)), parts).select(*RAW_COLUMNS)
        changes.replace(dealt, path, f"compact/{uuid.uuid4().hex}")
    after = day_files()
    report = spark.createDataFrame(
        [(unescape(part), len(before[part]), len(after[part])) for part in before],
        "day string, files_before long, files_after long",
    )
    rows = spark.read.schema(RAW).parquet(path).groupBy("day").agg(F.count(F.lit(1)).alias("rows"))
    return rows.join(F.broadcast(report), "day").select("day", "rows", "files_before", "files_after")


def unescape(part: str) -> str:
    """The value in a partition folder's name."""
    return unquote(part.split("=", 1)[1])


# Reference SQL (DuckDB): loading raw readings keeps every row exactly as it is.
RAW_HISTORY_LOAD_SQL = "SELECT reading_id, device_id, metric, value, unit, event_time, day FROM readings_raw"
