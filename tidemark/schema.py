"""Declared schemas. Nothing is inferred: every read and decode uses one of these."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The message log's topic, the dead-letter topic, the consumer group of the raw ingest, and the
# registry id of the reading schema that framed messages carry.
TOPIC = "sensor-readings"
DEAD_LETTER_TOPIC = "sensor_readings_dlq"
INGEST_GROUP = "lake-raw-ingest"
SCHEMA_ID = 1

# The message log in the column layout of Spark's Kafka source.
LOG = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

# One reading as the device sends it (Avro record, schema id 1), with the body timestamp as
# `event_time`.
READING_FIELDS = ["reading_id", "device_id", "metric", "value", "unit", "event_time"]

# The day-partitioned raw table.
RAW = StructType(
    [
        StructField("reading_id", StringType()),
        StructField("device_id", StringType()),
        StructField("metric", StringType()),
        StructField("value", DoubleType()),
        StructField("unit", StringType()),
        StructField("event_time", TimestampType()),
        StructField("day", StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW.fields]

LIMITS = StructType(
    [
        StructField("metric", StringType()),
        StructField("unit", StringType()),
        StructField("lo", DoubleType()),
        StructField("hi", DoubleType()),
    ]
)

OFFSETS = StructType(
    [
        StructField("group_id", StringType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("committed_offset", LongType()),
        StructField("commit_time", TimestampType()),
        StructField("metadata", StringType()),
    ]
)

DECODED = StructType(
    [
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("key_text", StringType()),
        StructField("decoded", BooleanType()),
        StructField("reading_id", StringType()),
        StructField("device_id", StringType()),
        StructField("metric", StringType()),
        StructField("value", DoubleType()),
        StructField("unit", StringType()),
        StructField("event_time", TimestampType()),
        StructField("decode_error", StringType()),
    ]
)

DEAD_LETTER = StructType(
    [
        StructField("source_partition", IntegerType()),
        StructField("source_offset", LongType()),
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("reason", StringType()),
    ]
)

ROLLUP = StructType(
    [
        StructField("device_id", StringType()),
        StructField("metric", StringType()),
        StructField("window_start", TimestampType()),
        StructField("window_end", TimestampType()),
        StructField("reading_count", LongType()),
        StructField("value_count", LongType()),
        StructField("min_value", DoubleType()),
        StructField("max_value", DoubleType()),
        StructField("avg_value", DoubleType()),
    ]
)

QUALITY_REPORT = StructType(
    [
        StructField("check", StringType()),
        StructField("evaluated", LongType()),
        StructField("failed", LongType()),
        StructField("observed", DoubleType()),
        StructField("threshold", DoubleType()),
        StructField("passed", BooleanType()),
    ]
)
