"""Consumer positions on the log: lag per group, and where a restart of the ingest begins."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tidemark.schema import INGEST_GROUP, TOPIC
from tidemark.sources.tables import small


def log_bounds(log: DataFrame) -> DataFrame:
    """Per log partition: least offset and greatest offset plus one (every message counts)."""
    return log.groupBy("topic", "partition").agg(
        F.min("offset").alias("log_start_offset"),
        (F.max("offset") + 1).alias("log_end_offset"),
    )


def latest_commits(offsets: DataFrame, topic: str = TOPIC) -> DataFrame:
    """The newest commit per (group, partition) of ``topic``; ties go to the larger offset."""
    commits = offsets.where(F.col("topic") == topic).select(
        "group_id", "topic", "partition", "committed_offset", "commit_time"
    )
    newest = Window.partitionBy("group_id", "partition").orderBy(
        F.col("commit_time").desc(), F.col("committed_offset").desc()
    )
    return (
        commits.withColumn("_rank", F.row_number().over(newest))
        .where("_rank = 1")
        .drop("_rank", "commit_time")
    )


def consumer_lag(log: DataFrame, offsets: DataFrame, topic: str = TOPIC) -> DataFrame:
    """One row per consumer group of ``topic`` and log partition: its position and lag.

    A missing commit, or one below the oldest retained offset, starts at the log start.
    """
    bounds = log_bounds(log.where(F.col("topic") == topic))
    commits = latest_commits(offsets, topic)
    groups = commits.select("group_id", "topic").distinct()
    # Each group of the topic covers every partition of the topic.
    grid = small(groups).join(bounds, "topic")
    joined = grid.join(
        commits.select("group_id", "partition", "committed_offset"), ["group_id", "partition"], "left"
    )
    position = F.when(
        F.col("committed_offset") >= F.col("log_start_offset"), F.col("committed_offset")
    ).otherwise(F.col("log_start_offset"))
    return joined.select(
        "group_id",
        "partition",
        "log_start_offset",
        "log_end_offset",
        "committed_offset",
        position.alias("position"),
        (F.col("log_end_offset") - position).alias("lag"),
    )


def group_commits(offsets: DataFrame, group: str = INGEST_GROUP, topic: str = TOPIC) -> DataFrame:
    """``partition, committed_offset``: ``group``'s newest commit per partition of ``topic``."""
    commits = latest_commits(offsets, topic).where(F.col("group_id") == group)
    return commits.select("partition", "committed_offset")


def messages_after(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages a restart from ``commits`` reads: at or after the partition's committed offset,
    or all of a partition without a commit.

    A commit below the oldest retained offset needs no special case: every retained offset is
    at least the log start, so the same comparison keeps the whole partition. The start offsets,
    one per log partition, become a filter that the scan uses to skip what was read before.
    """
    starts = commits.where("partition IS NOT NULL AND committed_offset IS NOT NULL").collect()
    partition = F.col("partition")
    wanted = [(partition == start.partition) & (F.col("offset") >= start.committed_offset) for start in starts]
    wanted.append(partition.isNull() | ~partition.isin([start.partition for start in starts]))
    while len(wanted) > 1:  # in pairs, so that the condition stays shallow
        wanted = [reduce(or_, wanted[i : i + 2]) for i in range(0, len(wanted), 2)]
    return log.where(wanted[0])


def next_commits(read: DataFrame, group: str = INGEST_GROUP, topic: str = TOPIC) -> DataFrame:
    """Commit rows recording the position after ``read``: its greatest offset plus one, for
    each partition it read from (other partitions keep their commit)."""
    ends = read.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
    return ends.select(
        F.lit(group).alias("group_id"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int"),
        F.col("committed_offset").cast("long"),
        F.current_timestamp().alias("commit_time"),
        F.lit("").alias("metadata"),
    )


# Reference SQL (DuckDB): lag of every consumer group of the topic on every log partition.
CONSUMER_LAG_SQL = """
WITH b AS (SELECT partition, min("offset") AS log_start_offset, max("offset") + 1 AS log_end_offset
           FROM reading_log WHERE topic = 'sensor-readings' GROUP BY partition),
g AS (SELECT DISTINCT group_id FROM group_offsets WHERE topic = 'sensor-readings'),
c AS (SELECT group_id, partition, max(committed_offset) AS committed_offset
      FROM group_offsets WHERE topic = 'sensor-readings' GROUP BY group_id, partition),
j AS (SELECT g.group_id, b.partition, b.log_start_offset, b.log_end_offset, c.committed_offset,
             CASE WHEN c.committed_offset >= b.log_start_offset THEN c.committed_offset
                  ELSE b.log_start_offset END AS position
      FROM g CROSS JOIN b
      LEFT JOIN c ON c.group_id = g.group_id AND c.partition = b.partition)
SELECT group_id, partition, log_start_offset, log_end_offset, committed_offset, position,
       log_end_offset - position AS lag
FROM j
"""
