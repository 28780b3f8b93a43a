"""One framed record at a time in plain Python: what the column-wise codec is compared with."""

import struct

FRAME_HEADER_BYTES = 5
_FLOAT = "<f"
_INT32_MIN, _INT32_MAX = -(2**31), 2**31 - 1
_EPOCH_ORDINAL = 719163  # date(1970, 1, 1).toordinal()


class DecodeError(ValueError):
    """The payload is not exactly one valid record of the schema."""


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    """Zigzag varint at ``pos``; returns the value and the next position."""
    n = 0
    shift = 0
    while True:
        if pos >= len(buf):
            raise DecodeError("truncated varint")
        b = buf[pos]
        pos += 1
        n |= (b & 0x7F) << shift
        if not b & 0x80:
            break
        shift += 7
        if shift > 63:
            raise DecodeError("varint longer than 10 bytes")
    return (n >> 1) ^ -(n & 1), pos


def _read_string(buf: bytes, pos: int) -> tuple[str, int]:
    size, pos = _read_long(buf, pos)
    end = pos + size
    if size < 0 or end > len(buf):
        raise DecodeError("bad string length")
    try:
        return buf[pos:end].decode("utf-8"), end
    except UnicodeDecodeError as err:
        raise DecodeError("string is not UTF-8") from err


def _read_float(buf: bytes, pos: int) -> tuple[float, int]:
    if pos + 4 > len(buf):
        raise DecodeError("truncated float")
    return struct.unpack_from(_FLOAT, buf, pos)[0], pos + 4


def _read_branch(buf: bytes, pos: int, branches: int) -> tuple[int, int]:
    index, pos = _read_long(buf, pos)
    if not 0 <= index < branches:
        raise DecodeError("bad union branch")
    return index, pos


def decode_record(payload: bytes, fields: list[tuple[str, str]]) -> list:
    """Decode one record. A date union gives ``(string_or_None, days_or_None)``."""
    pos = 0
    out: list = []
    for _, kind in fields:
        if kind == "string":
            value, pos = _read_string(payload, pos)
        elif kind == "float":
            value, pos = _read_float(payload, pos)
        elif kind == "opt_string":
            branch, pos = _read_branch(payload, pos, 2)
            value = None
            if branch == 1:
                value, pos = _read_string(payload, pos)
        elif kind == "opt_float":
            branch, pos = _read_branch(payload, pos, 2)
            value = None
            if branch == 1:
                value, pos = _read_float(payload, pos)
        elif kind == "date_union":
            branch, pos = _read_branch(payload, pos, 3)
            value = (None, None)
            if branch == 1:
                text, pos = _read_string(payload, pos)
                value = (text, None)
            elif branch == 2:
                days, pos = _read_long(payload, pos)
                if not _INT32_MIN <= days <= _INT32_MAX:
                    raise DecodeError("date out of range")
                value = (None, days)
        else:
            raise ValueError(f"unknown field kind {kind}")
        out.append(value)
    if pos != len(payload):
        raise DecodeError("bytes left over after the record")
    return out


def classify_message(value: bytes | None, fields: list[tuple[str, str]]) -> tuple[list | None, str | None]:
    """Decode a framed message; returns ``(record, None)`` or ``(None, reason)``.

    The first five bytes are skipped unchecked; reasons are ``null_value``,
    ``short_value`` and ``bad_record``.
    """
    if value is None:
        return None, "null_value"
    if len(value) < FRAME_HEADER_BYTES:
        return None, "short_value"
    try:
        return decode_record(value[FRAME_HEADER_BYTES:], fields), None
    except DecodeError:
        return None, "bad_record"


def _write_long(out: bytearray, n: int) -> None:
    z = (n << 1) ^ (n >> 63)
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    out.append(z)


def _write_string(out: bytearray, text: str) -> None:
    data = text.encode("utf-8")
    _write_long(out, len(data))
    out += data


def encode_record(record: dict, fields: list[tuple[str, str]]) -> bytes:
    """Encode one record, binding fields by name. Raises ``ValueError`` if it cannot be held.

    A date union takes the string branch for text (an empty string stays a string), the
    date branch for an integer day number, and the null branch for None.
    """
    out = bytearray()
    for name, kind in fields:
        value = record.get(name)
        if kind in ("string", "float") and value is None:
            raise ValueError(f"required field {name} is null")
        if kind == "string":
            _write_string(out, value)
        elif kind == "float":
            out += struct.pack(_FLOAT, value)
        elif kind == "opt_string":
            if value is None:
                _write_long(out, 0)
            else:
                _write_long(out, 1)
                _write_string(out, value)
        elif kind == "opt_float":
            if value is None:
                _write_long(out, 0)
            else:
                _write_long(out, 1)
                out += struct.pack(_FLOAT, value)
        elif kind == "date_union":
            if value is None:
                _write_long(out, 0)
            elif isinstance(value, str):
                _write_long(out, 1)
                _write_string(out, value)
            else:
                _write_long(out, 2)
                days = value.toordinal() - _EPOCH_ORDINAL if hasattr(value, "toordinal") else int(value)
                _write_long(out, days)
        else:
            raise ValueError(f"unknown field kind {kind}")
    return bytes(out)


def frame(schema_id: int, payload: bytes) -> bytes:
    """Zero byte, 4-byte big-endian schema id, payload."""
    return b"\x00" + schema_id.to_bytes(4, "big", signed=True) + payload
