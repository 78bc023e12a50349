"""The sensor-readings message log: bounded reads, streams and the publish sink.

Rows have the column layout of Spark's Kafka source (``key``, ``value``, ``topic``,
``partition``, ``offset``, ``timestamp``). ``fmt="kafka"`` reads and writes a real topic through
the Kafka connector (not bundled here, untested in this repository); any other format reads
dumps of the log stored as files, for example Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark import fs
from tidemark.fs import Files
from tidemark.schema import LOG, TOPIC


def kafka_options(
    bootstrap_servers: str,
    topic: str = TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
) -> dict:
    """Options for ``format("kafka")``: subscribe to one topic from its earliest offset.

    ``max_offsets_per_trigger`` caps a micro-batch, so catching up on a large backlog runs as
    many bounded batches; ``min_partitions`` splits busy topic partitions over more tasks.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        options["minPartitions"] = str(min_partitions)
    return options


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """The whole log as a bounded DataFrame."""
    if fmt == "kafka":
        opts = dict(options or {})
        opts.setdefault("endingOffsets", "latest")
        return spark.read.format("kafka").options(**opts).load().select(*LOG.fieldNames())
    return spark.read.schema(LOG).format(fmt).options(**(options or {})).load(path)


def _stream_path(path: str) -> str:
    """The path as a glob matching only itself.

    A file stream rejects a single file as its base path; a glob is accepted and matches the
    file itself, or, for a folder, the files inside it.
    """
    folder, _, name = path.rstrip("/").rpartition("/")
    return f"{folder}/{name[:-1]}[{name[-1]}]"


def stream_log(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The log as a stream from its earliest offset, with the declared envelope schema."""
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(**(options or {})).load().select(*LOG.fieldNames())
    reader = spark.readStream.schema(LOG).format(fmt).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(_stream_path(path))


def write_log(messages: DataFrame, path: str, fmt: str = "parquet", partitions: int = 8,
              options: dict | None = None) -> None:
    """Append ``key``, ``value`` and ``topic`` messages to the log.

    For Kafka the broker assigns partition, offset and time. A file log gets them here: the
    partition is the hash of the key modulo ``partitions``, like a keyed producer's; offsets are
    unique, rise with every append, and may leave gaps; the time is that of the append.
    """
    out = messages.select("key", "value", "topic")
    if fmt == "kafka":
        out.write.format("kafka").options(**(options or {})).save()
        return
    spark, start = messages.sparkSession, 0
    if fs.has_entries(spark, path):
        last = read_log(spark, path, fmt, options).agg(F.max("offset")).first()[0]
        start = 0 if last is None else last + 1
    out.select(
        "*",
        F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int").alias("partition"),
        (F.monotonically_increasing_id() + start).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    ).write.mode("append").format(fmt).options(**(options or {})).save(path)


def write_in_send_order(messages: DataFrame, path: str, steps: int, file_messages: int = 1_000_000) -> None:
    """Lay a log out as Parquet files, each holding the messages sent after those before.

    A stream that takes ``files_per_step`` files at a time then replays the log as it came in, in
    ``steps`` steps. A step is one file, or several of up to about ``file_messages`` messages, as one
    task sorts and writes each file.
    """
    files = steps * max(1, -(-messages.count() // (steps * file_messages)))
    dealt = messages.select(*LOG.fieldNames()).repartitionByRange(files, "timestamp", "partition", "offset")
    dealt.sortWithinPartitions("timestamp", "partition", "offset").write.parquet(path)
    # File streams take files by modification time, and tasks end in any order.
    kept = Files(messages.sparkSession, path)
    for order, name in enumerate(kept.names(path)):
        kept.set_time(f"{path}/{name}", 1_000 * (order + 1))


def files_per_step(spark: SparkSession, path: str, steps: int) -> int:
    """How many files of a log from ``write_in_send_order`` a stream takes at a time."""
    files = [name for name in Files(spark, path).names(path) if name.startswith("part-")]
    return max(1, -(-len(files) // steps))
