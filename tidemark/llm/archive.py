"""Web archives: WARC files of records compressed one by one with a common dictionary.

An archive starts with the dictionary in a skippable frame. Each record is a Zstandard frame of its
own, followed by an empty skippable frame. Any Zstandard reader passes over skippable frames; Spark
splits archives at them, so it writes and reads archives of any size on any file system it knows.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_dir
from tidemark.sources.tables import table_path

DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
RECORD_END = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
# Records that the dictionary is built from, and how much of each.
SAMPLE_RECORDS = 400
SAMPLE_BYTES = 16 << 10
MIN_REVISIT_BYTES = 1000

RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _record(
    page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str = "1970-01-01T00:00:00Z"
) -> bytes:
    """One WARC record; a revisit has the HTTP header of its payload but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    body = http + (payload if refers_to is None else b"")
    header = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {name(page_id)}",
        f"WARC-Date: {date}",
        *([] if url is None else ["WARC-Target-URI: " + re.sub(r"[\x00-\x20%\x7f]", lambda c: f"%{ord(c[0]):02X}", url)]),
        f"WARC-Payload-Digest: sha1:{sha1}",
        *(
            []
            if refers_to is None
            else [
                f"WARC-Refers-To: {name(refers_to)}",
                "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            ]
        ),
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _parsed(record: bytes) -> dict[str, object]:
    header, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(found[1]) if (found := re.search(r"page:(-?\d+)>", fields.get(name, ""))) else None
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": page("WARC-Record-ID"),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "url": url and re.sub("%([0-9A-F]{2})", lambda code: chr(int(code[1], 16)), url),
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


def _packed(packer: zstandard.ZstdCompressor, record: bytes) -> bytes:
    """A record's Zstandard frame.

    A page may hold the bytes that end a record, and compression may leave them as they are. They are
    then cut in the middle, into two frames that readers put together again.
    """
    end = RECORD_END.encode("ascii")
    packed = packer.compress(record)
    if end in packed:
        pieces = record.split(end)
        parts = [(end[4:] if i else b"") + piece + (end[:4] if i < len(pieces) - 1 else b"") for i, piece in enumerate(pieces)]
        packed = b"".join(map(packer.compress, parts))
    return packed


def _dictionary(pages: DataFrame) -> bytes:
    """A dictionary from the starts of at most ``SAMPLE_RECORDS`` pages, chosen by hash."""
    chosen = pages.select("page_id").orderBy(F.xxhash64("page_id")).limit(SAMPLE_RECORDS).distinct()
    sample = pages.join(F.broadcast(chosen), "page_id").select(
        "page_id", "url", F.substring("payload", 1, SAMPLE_BYTES).alias("payload"), "digest"
    ).limit(SAMPLE_RECORDS)
    records = [_record(row.page_id, row.url, bytes(row.payload), row.digest, None) for row in sample.collect()]
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, records).as_bytes()
    except zstandard.ZstdError:  # too few or too uniform records: they are the dictionary
        dictionary = b"".join(records)[-DICTIONARY_BYTES:] or _record(0, "", b"", "00" * 20, None)
    end = RECORD_END.encode("ascii")
    return dictionary.replace(end, b" " * len(end))


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write a record for each page (page_id, url, html) to archives in the new folder ``path``.

    Of pages with equal content of at least ``min_revisit_bytes`` bytes, the one with the largest
    page_id is stored; the others are revisits that refer to it. A null page has no content. Rows
    that repeat that page_id are each stored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    stored_page = (
        pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy(F.col("digest").alias("of")).agg(F.max("page_id").alias("stored"), F.count("*").alias("n"))
        .where("n > 1").drop("n")
    )
    dictionary = _dictionary(pages)
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        frame = lambda records: pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])
        first = True
        for batch in batches:
            if first and batch.num_rows:
                yield frame([DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary])
                first = False
            columns = (batch[name] for name in ("page_id", "url", "payload", "digest", "stored"))
            for row in zip(*columns):
                page_id, url, content, digest, stored = (value.as_py() for value in row)
                refers_to = None if stored == page_id else stored
                yield frame([_packed(packer, _record(page_id, url, content, digest, refers_to, date))])

    (
        pages.join(stored_page, F.col("digest") == F.col("of"), "left")
        .select(F.col("page_id").cast("long"), "url", "payload", "digest", F.col("stored").cast("long"))
        .mapInArrow(compress, "record binary")
        # A cast keeps the bytes as they are.
        .select(F.col("record").cast("string"))
        .write.option("lineSep", RECORD_END).text(path)
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of a folder that ``write_archives`` wrote, with columns ``RECORD``."""
    frames = spark.read.option("lineSep", RECORD_END).text(path).select(F.col("value").cast("binary").alias("record"))
    is_dictionary = F.substring("record", 1, 4) == F.lit(DICTIONARY_MAGIC)
    first = frames.where(is_dictionary).first()
    dictionary = bytes(first.record)[8:] if first else b""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
        for batch in batches:
            rows = [
                _parsed(reader.stream_reader(record.as_py(), read_across_frames=True).read()) for record in batch["record"]
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
         ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()), ("payload", pa.binary())]
    )
    return frames.where(~is_dictionary).mapInArrow(unpack, RECORD)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and describe every record."""
    path = run_dir(spark, "archives")
    write_archives(spark.read.parquet(table_path(tables_dir, "pages")), path)
    return read_archives(spark, path).drop("url", "payload")
