"""Framed Avro for sensor readings, vectorized over Arrow batches.

A message value is one byte 0x00, the writer schema id as 4 big-endian bytes, then the Avro
binary encoding of the reading record (schema id 1)::

    reading_id string, device_id string, metric string,
    value union {null, double}, unit string, timestamp long (epoch milliseconds)

Strings are a zig-zag varint byte length followed by UTF-8 bytes, the union is a zig-zag varint
branch index (0 null, 1 double) followed by the branch, a double is 8 little-endian IEEE bytes
and a long is a zig-zag varint.

Spark here has no Avro connector, so the codec runs as scalar Arrow UDFs: each task decodes a
whole Arrow batch with numpy array operations (no per-row Python), and Spark keeps partitioning,
retries and streaming. Decoding never fails the job: a message that does not parse gets null
reading fields and a non-null ``decode_error`` saying why. With the spark-avro package on the
classpath, ``from_avro`` on the body after the 5-byte header is the drop-in alternative.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark.schema import READING_FIELDS, SCHEMA_ID

# Largest magnitude in epoch milliseconds that a Spark timestamp (microseconds in a long) holds.
MAX_EPOCH_MS = 9_223_372_036_854_775

# Writer schemas by registry id. Devices send the first; ``decode`` takes others as Avro JSON.
READING_SCHEMA = {
    "type": "record",
    "name": "SensorReading",
    "fields": [
        {"name": "reading_id", "type": "string"},
        {"name": "device_id", "type": "string"},
        {"name": "metric", "type": "string"},
        {"name": "value", "type": ["null", "double"], "default": None},
        {"name": "unit", "type": "string"},
        {"name": "timestamp", "type": {"type": "long", "logicalType": "timestamp-millis"}},
    ],
}
NUMBERS = {"double": 8, "float": 4}  # bytes of fixed width
VARINTS = ("long", "int")

_PAD = 16  # zero bytes appended to a batch's data so reads past a message end stay in bounds

DECODED_FIELDS = [
    StructField("reading_id", StringType()),
    StructField("device_id", StringType()),
    StructField("metric", StringType()),
    StructField("value", DoubleType()),
    StructField("unit", StringType()),
    StructField("event_time", TimestampType()),
    StructField("decode_error", StringType()),
    StructField("decoded", BooleanType()),
]


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start offsets, lengths, data bytes) of a binary or string Arrow array."""
    column = column.cast(pa.large_binary())
    rows = len(column)
    _, offsets_buf, data_buf = column.buffers()
    offsets = np.frombuffer(offsets_buf, dtype=np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data_buf, dtype=np.uint8) if data_buf is not None else np.zeros(0, np.uint8)
    return offsets[:-1].astype(np.int64), (offsets[1:] - offsets[:-1]).astype(np.int64), data


class _Frames:
    """The messages of one Arrow batch as one flat byte array plus per-row bounds."""

    def __init__(self, column: pa.Array):
        self.rows = len(column)
        self.start, self.length, data = _flat(column)
        self.data = np.concatenate([data, np.zeros(_PAD, np.uint8)])
        self.present = ~np.asarray(column.is_null(), dtype=bool)
        self.code = np.zeros(self.rows, dtype=np.int16)
        self.errors: list[str | None] = [None]  # decode_error texts by code; 0 means no error

    def fail(self, where: np.ndarray, text: str) -> None:
        """Record ``text`` for rows in ``where`` that have no earlier error."""
        new = where & (self.code == 0)
        if new.any():
            self.code[new] = len(self.errors)
            self.errors.append(text)

    @property
    def ok(self) -> np.ndarray:
        return self.code == 0

    def byte(self, pos: np.ndarray) -> np.ndarray:
        """Byte at message-relative ``pos``; 0 past the end of a message."""
        inside = (pos >= 0) & (pos < self.length)
        idx = np.where(inside, self.start + pos, 0)
        return np.where(inside, self.data[idx], 0).astype(np.uint64)

    def varint(self, pos: np.ndarray, max_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(zig-zag decoded value, position after it, rows where it is complete)."""
        result = np.zeros(self.rows, dtype=np.uint64)
        done = np.zeros(self.rows, dtype=bool)
        after = pos.copy()
        for k in range(max_bytes):
            b = self.byte(pos + k)
            live = ~done
            result |= np.where(live, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
            ends = live & (b < 0x80)
            after = np.where(ends, pos + k + 1, after)
            done |= ends
            if done.all():
                break
        complete = done & (after <= self.length)
        value = (result >> np.uint64(1)).astype(np.int64) ^ -(result & np.uint64(1)).astype(np.int64)
        return value, after, complete

    def number(self, pos: np.ndarray, field: str, kind: str, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read a double or float at ``pos`` of the rows ``held``; returns (float64 values, position after it)."""
        width = NUMBERS[kind]
        self.fail(held & (pos + width > self.length), f"{field}: {kind} cut short")
        read = self.ok & held
        at = np.where(read, self.start + pos, 0)[:, None] + np.arange(width)
        values = np.ascontiguousarray(self.data[at]).view(f"<f{width}").ravel().astype(np.float64)
        return values, np.where(read, pos + width, pos)

    def string(self, pos: np.ndarray, field: str, held: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Read an Avro string at ``pos`` of the rows ``held``, an empty one in all others; returns
        (string array, position after it)."""
        size, body, complete = self.varint(pos, 10)
        if not held.all():
            size, body, complete = np.where(held, size, 0), np.where(held, body, pos), complete | ~held
        # Compared with the bytes left, so a corrupt length near 2**63 cannot overflow.
        fits = complete & (size >= 0) & (size <= self.length - body)
        self.fail(~fits, f"{field}: length cut short or invalid")
        end = np.where(fits, body + size, body)
        out = self._gather(body, np.where(self.ok, size, 0))
        try:
            text = out.cast(pa.large_string())
        except pa.ArrowInvalid:
            bad = np.zeros(self.rows, dtype=bool)
            for i, item in enumerate(out.to_pylist()):
                if item is not None:
                    try:
                        item.decode("utf-8")
                    except UnicodeDecodeError:
                        bad[i] = True
            self.fail(bad, f"{field}: not valid UTF-8")
            out = self._gather(body, np.where(self.ok, size, 0))
            text = out.cast(pa.large_string())
        return text, np.where(self.ok, end, pos)

    def _gather(self, body: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Row i's bytes ``[body[i], body[i] + lengths[i])`` as a binary array, null where the
        row has failed.

        The flat buffer is viewed as alternating gap and string values (offsets 0, s0, e0, s1,
        e1, ...), which Arrow accepts without copying since rows follow each other; taking the
        odd values then copies just the strings, in C++.
        """
        # Every value lies inside its own row's bytes (failed rows: empty, at the row start),
        # and rows follow each other, so the offsets never decrease.
        ok = self.ok
        starts = np.where(ok, self.start + body, self.start)
        ends = starts + np.where(ok, lengths, 0)
        offsets = np.empty(2 * self.rows + 1, dtype=np.int64)
        offsets[0] = 0
        offsets[1::2] = starts
        offsets[2::2] = ends
        view = pa.LargeBinaryArray.from_buffers(
            pa.large_binary(), 2 * self.rows, [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        )
        picked = view.take(pa.array(np.arange(1, 2 * self.rows, 2)))
        return pc.if_else(pa.array(ok), picked, pa.scalar(None, pa.large_binary()))


class Field:
    """A field of a writer's record: its name, its type, and its places in a union with null."""

    def __init__(self, declared: dict):
        kind, self.name, self.null = declared["type"], declared["name"], None
        if isinstance(kind, list):
            if len(kind) != 2 or "null" not in kind:
                raise ValueError(f"{self.name}: only unions of null and one other type can be read")
            self.null = kind.index("null")
            kind = kind[1 - self.null]
        self.kind = kind["type"] if isinstance(kind, dict) else kind
        wanted = {"value": (*NUMBERS, *VARINTS), "timestamp": VARINTS}.get(self.name, ("string",))
        if self.kind not in (wanted if self.name in _FIELDS else ("string", *NUMBERS, *VARINTS)):
            raise ValueError(f"{self.name}: cannot read type {self.kind}")


_FIELDS = [field["name"] for field in READING_SCHEMA["fields"]]


def writer_fields(schema: str | dict) -> list[Field]:
    """The fields of a writer's schema, given as Avro JSON, if readings can be made from them.

    Fields match by name. Others are skipped, and a missing ``value`` is null; the rest must be there.
    """
    fields = [Field(declared) for declared in (json.loads(schema) if isinstance(schema, str) else schema)["fields"]]
    missing = set(_FIELDS) - {field.name for field in fields} - {"value"}
    if missing:
        raise ValueError(f"schema lacks {', '.join(sorted(missing))}")
    return fields


_WRITERS = {SCHEMA_ID: writer_fields(READING_SCHEMA)}


def decode_batch(column: pa.Array, writers: dict[int, list[Field]] = _WRITERS) -> list[pa.Array]:
    """Decode one Arrow binary column; returns arrays in the order of ``DECODED_FIELDS``.

    Each message is read by its own writer's schema: where a batch has several, the messages of each
    are decoded together and put back in their places.
    """
    f = _Frames(column)
    f.fail(~f.present, "null message value")
    f.fail(f.length < 5, "frame shorter than 5 bytes")
    zero = np.zeros(f.rows, dtype=np.int64)
    f.fail(f.byte(zero) != 0, "first byte is not 0x00")
    schema_id = np.zeros(f.rows, dtype=np.uint64)
    for k in range(1, 5):
        schema_id = (schema_id << np.uint64(8)) | f.byte(zero + k)
    f.fail(~np.isin(schema_id, np.array(list(writers), np.uint64)), "unknown schema id")
    used = np.unique(schema_id[f.ok])
    if len(used) < 2:
        return _decode_records(f, writers[int(used[0])] if len(used) else _WRITERS[SCHEMA_ID])
    groups = [np.flatnonzero(f.ok & (schema_id == number)) for number in used] + [np.flatnonzero(~f.ok)]
    parts = [decode_batch(column.take(pa.array(rows)), writers) for rows in groups if len(rows)]
    back = pa.array(np.argsort(np.concatenate(groups)))
    return [pa.concat_arrays(arrays).take(back) for arrays in zip(*parts)]


def _decode_records(f: _Frames, fields: list[Field]) -> list[pa.Array]:
    """The readings in the bodies of ``f``, all written with the same ``fields``."""
    rows = f.rows
    pos = np.full(rows, 5, dtype=np.int64)
    texts = {}
    value, has_value = np.zeros(rows), np.zeros(rows, dtype=bool)
    for field in fields:
        held = np.ones(rows, dtype=bool)
        if field.null is not None:
            branch, body, complete = f.varint(pos, 10)
            f.fail(~complete, f"{field.name}: union index cut short")
            f.fail((branch != 0) & (branch != 1), f"{field.name}: bad union index")
            held = branch != field.null
            pos = np.where(f.ok, body, pos)
            if field.name in _FIELDS and field.name != "value":
                f.fail(~held, f"{field.name}: null")
        if field.kind == "string":
            # Rows without the field read an empty string, where they stand.
            text, after = f.string(pos, field.name, held)
            pos = np.where(held, after, pos)
            texts[field.name] = text
        elif field.kind in NUMBERS:
            numbers, pos = f.number(pos, field.name, field.kind, held)
        else:
            numbers, after, complete = f.varint(pos, 10)
            f.fail(held & ~complete, f"{field.name}: cut short or invalid")
            pos = np.where(held & f.ok, after, pos)
        if field.name == "value":
            value, has_value = numbers.astype(np.float64), held
        elif field.name == "timestamp":
            millis = numbers
            f.fail((millis > MAX_EPOCH_MS) | (millis < -MAX_EPOCH_MS), "timestamp: out of range")
    f.fail(pos != f.length, "trailing bytes after the record")

    ok = f.ok
    null_mask = pa.array(~ok)

    def keep(arr: pa.Array) -> pa.Array:
        return pc.if_else(null_mask, pa.scalar(None, arr.type), arr).cast(pa.string())

    event_time = pa.array(
        np.where(ok, millis, 0) * 1000, type=pa.timestamp("us", tz="UTC"), mask=~ok
    )
    return [
        keep(texts["reading_id"]),
        keep(texts["device_id"]),
        keep(texts["metric"]),
        pa.array(value, mask=~(has_value & ok)),
        keep(texts["unit"]),
        event_time,
        pa.array(np.array(f.errors, dtype=object)[f.code], type=pa.string()),
        pa.array(ok),
    ]


def decode_column(frame: Column, fields: list[str] | None = None, schemas: dict[int, str] | None = None) -> Column:
    """A struct column with the decoded ``fields`` (default all six reading fields), then
    ``decode_error`` and ``decoded``, computed from the framed Avro bytes in ``frame``.

    It is a scalar Arrow UDF: Spark sends only the bytes to Python, whole Arrow batches at a
    time, and keeps every other column of the row on the JVM side.
    """
    writers = _WRITERS if schemas is None else {number: writer_fields(text) for number, text in schemas.items()}
    wanted = [f.name for f in DECODED_FIELDS[:6]] if fields is None else list(fields)
    picks = [i for i, f in enumerate(DECODED_FIELDS) if f.name in wanted or i >= 6]
    schema = StructType([DECODED_FIELDS[i] for i in picks])
    names = [f.name for f in schema.fields]

    def run(frames: pa.Array) -> pa.Array:
        decoded = decode_batch(frames, writers)
        return pa.StructArray.from_arrays([decoded[i] for i in picks], names=names)

    # Declared non-deterministic only so that Catalyst never copies the call: a filter on
    # ``decoded`` pushed below the projection would otherwise decode every message twice.
    return F.arrow_udf(run, schema).asNondeterministic()(frame)


def decode(
    df: DataFrame,
    value_col: str = "value",
    keep: list[str] | None = None,
    keep_bytes_as: str | None = None,
    fields: list[str] | None = None,
    schemas: dict[int, str] | None = None,
) -> DataFrame:
    """Decode framed Avro in ``value_col`` into the reading fields.

    Returns the ``keep`` columns (default: every column but ``value_col``), the message bytes
    as ``keep_bytes_as`` when given, then the decoded ``fields`` (default all of
    ``reading_id``, ``device_id``, ``metric``, ``value``, ``unit``, ``event_time``), and
    ``decode_error`` and ``decoded``. One output row per input row, in the same partitions;
    text is kept exactly as sent. Ask only for the fields a job uses: each one is built in
    Python and sent back.

    ``schemas`` has the writers' schemas by registry id, as Avro JSON; by default only schema 1.
    """
    if keep is None:
        keep = [c for c in df.columns if c != value_col]
    extra = [F.col(value_col).alias(keep_bytes_as)] if keep_bytes_as else []
    staged = df.select(*keep, *extra, decode_column(F.col(value_col), fields, schemas).alias("__decoded"))
    return staged.select(*keep, *([keep_bytes_as] if keep_bytes_as else []), "__decoded.*")


# ---------------------------------------------------------------------------------------------
# Encoding


def _varint_bytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zig-zag varint encoding of int64 values: (rows x 10 byte matrix, bytes used per row)."""
    signed = values.astype(np.int64)
    zz = ((signed << 1) ^ (signed >> 63)).astype(np.uint64)
    out = np.zeros((len(values), 10), dtype=np.uint8)
    used = np.ones(len(values), dtype=np.int64)
    for k in range(10):
        rest = zz >> np.uint64(7 * k)
        more = (zz >> np.uint64(7 * (k + 1))) != 0
        out[:, k] = ((rest & np.uint64(0x7F)) | np.where(more, np.uint64(0x80), np.uint64(0))).astype(
            np.uint8
        )
        used = np.where(more, k + 2, used)
        if not more.any():
            break
    return out, used


class _Writer:
    """Assembles one output message per row from per-row byte segments."""

    def __init__(self, rows: int):
        self.rows = rows
        self.parts: list[tuple[str, object, np.ndarray]] = []

    def fixed(self, matrix: np.ndarray, used: np.ndarray) -> None:
        """A segment of ``used[i]`` leading bytes of row i of ``matrix``."""
        width = int(used.max()) if len(used) else 0
        self.parts.append(("matrix", matrix[:, :width], used))

    def text(self, column: pa.Array) -> None:
        """An Avro string: varint length, then the UTF-8 bytes."""
        starts, lengths, data = _flat(column)
        self.fixed(*_varint_bytes(lengths))
        self.parts.append(("slices", (data, starts), lengths))

    def build(self, valid: np.ndarray) -> pa.Array:
        sizes = np.where(valid, sum(used for _, _, used in self.parts), 0)
        offsets = np.zeros(self.rows + 1, dtype=np.int64)
        np.cumsum(sizes, out=offsets[1:])
        out = np.zeros(int(offsets[-1]), dtype=np.uint8)
        cursor = offsets[:-1].copy()
        for kind, payload, used in self.parts:
            used = np.where(valid, used, 0)
            if kind == "matrix":
                cols = np.arange(payload.shape[1])
                take = cols[None, :] < used[:, None]
                out[(cursor[:, None] + cols[None, :])[take]] = payload[take]
            else:
                data, starts = payload
                total = int(used.sum())
                if total:
                    within = np.arange(total, dtype=np.int64) - np.repeat(np.cumsum(used) - used, used)
                    out[np.repeat(cursor, used) + within] = data[np.repeat(starts, used) + within]
            cursor = cursor + used
        return pa.LargeBinaryArray.from_buffers(
            pa.large_binary(),
            self.rows,
            [pa.array(valid).buffers()[1], pa.py_buffer(offsets), pa.py_buffer(out)],
        ).cast(pa.binary())


def encode_batch(batch: pa.RecordBatch, schema_id: int = SCHEMA_ID) -> pa.Array:
    """Framed Avro bytes for each row of a batch holding the six reading fields.

    ``event_time`` is sent as epoch milliseconds and NaN as 0x7ff8000000000000. A row with a
    null required field gets a null message rather than bytes no reader could decode.
    """
    rows = batch.num_rows
    valid = np.ones(rows, dtype=bool)
    for name in ("reading_id", "device_id", "metric", "unit", "event_time"):
        valid &= ~np.asarray(batch.column(name).is_null(), dtype=bool)
    w = _Writer(rows)
    header = np.zeros((rows, 5), dtype=np.uint8)
    header[:, 1:] = np.frombuffer(schema_id.to_bytes(4, "big"), dtype=np.uint8)
    w.fixed(header, np.full(rows, 5, dtype=np.int64))
    for name in ("reading_id", "device_id", "metric"):
        w.text(batch.column(name))
    value = batch.column("value")
    present = ~np.asarray(value.is_null(), dtype=bool)
    doubles = np.asarray(value.fill_null(0.0), dtype="<f8").copy()
    doubles[np.isnan(doubles)] = np.float64("nan")
    union = np.zeros((rows, 9), dtype=np.uint8)
    union[:, 0] = np.where(present, 2, 0)
    union[:, 1:] = np.ascontiguousarray(doubles).view(np.uint8).reshape(rows, 8)
    w.fixed(union, np.where(present, 9, 1))
    w.text(batch.column("unit"))
    micros = batch.column("event_time").cast(pa.timestamp("us", tz="UTC")).cast(pa.int64())
    micros = np.asarray(micros.fill_null(0), dtype=np.int64)
    w.fixed(*_varint_bytes(np.floor_divide(micros, 1000)))
    return w.build(valid)


def encode_column(
    reading_id: Column, device_id: Column, metric: Column, value: Column, unit: Column, event_time: Column
) -> Column:
    """Framed Avro bytes of each row's reading, as a scalar Arrow UDF over the six fields."""

    def run(rid: pa.Array, dev: pa.Array, met: pa.Array, val: pa.Array, uni: pa.Array, ts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([rid, dev, met, val, uni, ts], names=READING_FIELDS)
        return encode_batch(batch)

    return F.arrow_udf(run, BinaryType())(reading_id, device_id, metric, value, unit, event_time)


def encode(df: DataFrame, out: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Add ``out``: framed Avro bytes of each row's reading fields.

    Reads ``reading_id``, ``device_id``, ``metric``, ``value``, ``unit`` and ``event_time``.
    Returns the ``keep`` columns (default: all input columns other than ``out``) and ``out``.
    Encoding then decoding gives the six fields back exactly.
    """
    if keep is None:
        keep = [c for c in df.columns if c != out]
    return df.select(*keep, encode_column(*[F.col(c) for c in READING_FIELDS]).alias(out))
