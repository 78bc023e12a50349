"""Dead-letter routing: every message is accepted or rejected with the first matching reason."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.sources.tables import small

REASONS = ("malformed", "unknown_metric", "out_of_range")


def out_of_range(value: Column, lo: Column, hi: Column) -> Column:
    """NaN or outside [lo, hi] (inclusive limits); null for a null value."""
    return F.isnan(value) | (value < lo) | (value > hi)


def with_limits(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Attach ``lo`` and ``hi`` of the reading's metric (exact text match), null when unknown.

    The catalogue is broadcast when its size check passes, so the readings never shuffle.
    """
    catalogue = small(limits.select(F.col("metric").alias("_limit_metric"), "lo", "hi"))
    return readings.join(catalogue, readings["metric"] == catalogue["_limit_metric"], "left").drop(
        "_limit_metric"
    )


def classify(decoded: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``reason``: 'malformed', 'unknown_metric', 'out_of_range', or null when accepted.

    A null value is accepted (the schema allows it); the unit is not checked.
    """
    joined = with_limits(decoded, limits)
    reason = (
        F.when(~F.col("decoded"), F.lit("malformed"))
        .when(F.col("lo").isNull(), F.lit("unknown_metric"))
        .when(out_of_range(F.col("value"), F.col("lo"), F.col("hi")), F.lit("out_of_range"))
    )
    return joined.withColumn("reason", reason).drop("lo", "hi")


def mend_metrics(classified: DataFrame, limits: DataFrame) -> DataFrame:
    """Rejects with their metric in capitals and without spaces at its ends, judged again.

    Adds ``remaining_reason``: null for readings accepted before or recovered now.
    """
    mended = F.translate(F.trim("metric"), ascii_lowercase, ascii_uppercase)
    metric = F.when(F.col("reason").isNull(), F.col("metric")).otherwise(mended)
    again = classify(classified.withColumn("metric", metric).withColumnRenamed("reason", "first"), limits)
    return again.withColumnsRenamed({"reason": "remaining_reason", "first": "reason"})


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull())


def accepted_readings(readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Readings routing would accept: known metric and a null or in-range value."""
    joined = with_limits(readings, limits)
    keep = F.col("lo").isNotNull() & (
        F.col("value").isNull() | ~out_of_range(F.col("value"), F.col("lo"), F.col("hi"))
    )
    return joined.where(keep).drop("lo", "hi")


def dead_letters(classified: DataFrame) -> DataFrame:
    """Rejects in the dead-letter layout: source position, original bytes, reason."""
    return rejected(classified).select(
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        "key",
        F.col("message").alias("value"),
        "reason",
    )


def as_kafka_records(letters: DataFrame, topic: str) -> DataFrame:
    """Dead letters as Kafka records for ``topic``: the original key and value bytes unchanged,
    with the reason and source position in record headers (the Kafka sink writes ``headers``)."""
    def header(name: str, value: Column) -> Column:
        return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))

    return letters.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        F.array(
            header("reason", F.col("reason")),
            header("source_partition", F.col("source_partition")),
            header("source_offset", F.col("source_offset")),
        ).alias("headers"),
    )
