"""A plain, row-at-a-time reader of framed Avro readings, used only to check the vectorized
codec. It follows the Avro binary specification directly."""

from __future__ import annotations

import struct


def _long(buf: bytes, pos: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        if pos >= len(buf) or shift > 63:
            raise ValueError("varint")
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if b < 0x80:
            return (result >> 1) ^ -(result & 1), pos
        shift += 7


def _string(buf: bytes, pos: int) -> tuple[str, int]:
    n, pos = _long(buf, pos)
    if n < 0 or pos + n > len(buf):
        raise ValueError("string")
    return buf[pos : pos + n].decode("utf-8"), pos + n


def decode(frame: bytes | None):
    """(reading_id, device_id, metric, value, unit, epoch_ms) or None if not decodable."""
    try:
        if frame is None or len(frame) < 5 or frame[0] != 0:
            return None
        if int.from_bytes(frame[1:5], "big") != 1:
            return None
        pos = 5
        rid, pos = _string(frame, pos)
        dev, pos = _string(frame, pos)
        met, pos = _string(frame, pos)
        branch, pos = _long(frame, pos)
        if branch == 0:
            value = None
        elif branch == 1:
            if pos + 8 > len(frame):
                return None
            value = struct.unpack_from("<d", frame, pos)[0]
            pos += 8
        else:
            return None
        unit, pos = _string(frame, pos)
        ms, pos = _long(frame, pos)
        if pos != len(frame):
            return None
        return rid, dev, met, value, unit, ms
    except (ValueError, UnicodeDecodeError):
        return None
