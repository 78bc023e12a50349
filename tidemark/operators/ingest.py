"""From log messages to raw readings: decode, then the raw projection with its day key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import avro
from tidemark.functions.timefn import day_key
from tidemark.schema import RAW_COLUMNS

DECODE_COLUMNS = [
    "partition", "offset", "key_text", "decoded", "reading_id", "device_id", "metric", "value",
    "unit", "event_time", "decode_error",
]


def decode_log(
    log: DataFrame,
    keep: list[str] | None = None,
    keep_bytes_as: str | None = None,
    fields: list[str] | None = None,
    schemas: dict[int, str] | None = None,
) -> DataFrame:
    """Decode every message; keeps ``partition``, ``offset`` and any ``keep`` columns, and the
    decoded ``fields`` (default all).

    One row per message: undecodable ones get ``decoded = false`` and a ``decode_error``.
    ``schemas`` has the Avro schemas of the log's writers by registry id, if not only schema 1.
    """
    wanted = ["partition", "offset"] + [c for c in (keep or []) if c not in ("partition", "offset")]
    return avro.decode(log, value_col="value", keep=wanted, keep_bytes_as=keep_bytes_as, fields=fields, schemas=schemas)


def decoded_messages(log: DataFrame) -> DataFrame:
    """The ``decode_readings`` view of a log: position, key text, decoded fields, error."""
    out = decode_log(log, keep=["key"])
    return out.withColumn("key_text", F.col("key").cast("string")).select(*DECODE_COLUMNS)


def raw_projection(decoded: DataFrame) -> DataFrame:
    """Decodable messages as raw rows: fields as sent, ``day`` from the event time.

    No filter beyond decodability and no de-duplication: repeated, null, NaN, out-of-range,
    unknown-metric and late readings all land, each in the day of its own event time.
    """
    return decoded.where("decoded").withColumn("day", day_key(F.col("event_time"))).select(
        *RAW_COLUMNS
    )


def raw_rows(log: DataFrame, schemas: dict[int, str] | None = None) -> DataFrame:
    """One raw row per decodable message of ``log``."""
    return raw_projection(decode_log(log, schemas=schemas))
