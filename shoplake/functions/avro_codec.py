"""Avro binary encoding of the flat entity records, column by column.

This module runs inside Spark tasks (through ``mapInArrow``), so it depends only on NumPy
and pyarrow, and is shipped to executors by value. It handles exactly the record shapes in
``shoplake.schemas``: strings, floats of 32 or 64 bits, and unions of null with a string, a float or a
date. Values are framed as one zero byte, a 4-byte big-endian schema id, then one record.

A batch is decoded through its Arrow buffers: one cursor per message moves from field to
field, all messages at once. Messages that turn out not to be one valid record are marked
on the way and end as nulls.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

FRAME_HEADER_BYTES = 5
MAX_VARINT_BYTES = 10
REQUIRED = ("string", "float", "double")  # kinds without a null branch


class _Cursors:
    """Where each message of a batch is read next, and which messages are still good."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        at = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
        self.data = np.concatenate([np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), np.zeros(8, np.uint8)])
        self.null = values.is_null().to_numpy(zero_copy_only=False)
        self.end = at[1:]
        self.short = ~self.null & (at[1:] - at[:-1] < FRAME_HEADER_BYTES)
        self.good = ~self.null & ~self.short
        self.at = np.where(self.good, at[:-1] + FRAME_HEADER_BYTES, at[1:])

    def longs(self, wanted: np.ndarray) -> np.ndarray:
        """A zigzag varint of each wanted message; 0 for the others."""
        out, open_ = np.zeros(len(self.at), np.uint64), np.flatnonzero(wanted & self.good)
        for k in range(MAX_VARINT_BYTES):
            cut = self.at[open_] >= self.end[open_]
            self.good[open_[cut]] = False
            open_ = open_[~cut]
            byte = self.data[self.at[open_]]
            self.at[open_] += 1
            out[open_] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * k)
            open_ = open_[byte >= 0x80]
            if not len(open_):
                break
        self.good[open_] = False  # longer than any 64-bit number
        return (out >> np.uint64(1)).astype(np.int64) ^ -(out & np.uint64(1)).astype(np.int64)

    def branches(self, count: int) -> np.ndarray:
        """Which branch of a union each message takes."""
        branch = self.longs(self.good)
        self.good &= (branch >= 0) & (branch < count)
        return branch

    def _take(self, wanted: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Begin and size of the next bytes of each wanted message."""
        fits = (size >= 0) & (size <= self.end - self.at)
        self.good &= fits | ~wanted
        size = np.where(wanted & self.good, size, 0)
        begin = self.at.copy()
        self.at += size
        return begin, size

    def strings(self, wanted: np.ndarray) -> pa.Array:
        """The next string of each wanted message, null for the others."""
        begin, size = self._take(wanted, self.longs(wanted))
        ends = np.concatenate([[0], np.cumsum(size)])
        raw = self.data[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
        buffers = [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(raw)]
        try:
            pa.StringArray.from_buffers(len(size), *buffers[1:]).validate(full=True)
        except pa.ArrowInvalid:  # find the messages whose text isn't UTF-8
            for k in np.flatnonzero(np.bincount(np.searchsorted(ends, np.flatnonzero(raw > 0x7F), "right") - 1, minlength=len(size))):
                try:
                    raw[ends[k] : ends[k + 1]].tobytes().decode()
                except UnicodeDecodeError:
                    self.good[k] = False
                    raw[ends[k] : ends[k + 1]] = 0x3F
        text = pa.StringArray.from_buffers(len(size), *buffers[1:])
        return pc.if_else(pa.array(wanted & self.good), text, pa.scalar(None, pa.string()))

    def floats(self, wanted: np.ndarray, width: int = 4) -> pa.Array:
        begin, size = self._take(wanted, np.where(wanted, width, 0))
        begin = np.where(size == width, begin, 0)
        value = np.ndarray(len(self.data) - width + 1, f"<f{width}", self.data, strides=(1,))[begin]
        return pa.array(value, mask=size != width)

    def dates(self, wanted: np.ndarray) -> pa.Array:
        days = self.longs(wanted)
        self.good &= ~wanted | (np.abs(days + 0.5) < 2**31)
        return pa.array(np.where(self.good, days, 0).astype(np.int32), pa.int32(), mask=~(wanted & self.good)).cast(pa.date32())


def _only(array: pa.Array, good: pa.Array) -> pa.Array:
    return pc.if_else(good, array, pa.scalar(None, array.type))


def decode_values(values: pa.Array, fields: list[tuple[str, str]]) -> tuple[list[pa.Array], pa.Array]:
    """A column for each field, all null where a message doesn't decode, and the reason for that.

    The first five bytes are skipped unchecked; reasons are ``null_value``, ``short_value``
    and ``bad_record``. A date union gives a struct of its string and its date.
    """
    cursors = _Cursors(values)
    columns: list[pa.Array | list[pa.Array]] = []
    for _, kind in fields:
        everywhere = np.ones(len(values), bool)
        if kind == "date_union":
            branch = cursors.branches(3)
            columns.append([cursors.strings(branch == 1), cursors.dates(branch == 2)])
        elif kind.removeprefix("opt_") in ("string", "float", "double"):
            wanted = cursors.branches(2) == 1 if kind.startswith("opt_") else everywhere
            columns.append(cursors.strings(wanted) if kind.endswith("string") else cursors.floats(wanted, 8 if kind.endswith("double") else 4))
        else:
            raise ValueError(f"unknown field kind {kind}")
    cursors.good &= cursors.at == cursors.end  # nothing may be left over
    good = pa.array(cursors.good)
    arrays = [
        pa.StructArray.from_arrays([_only(x, good) for x in column], names=["member0", "member1"], mask=pc.invert(good))
        if isinstance(column, list)
        else _only(column, good)
        for column in columns
    ]
    reason = np.where(cursors.null, "null_value", np.where(cursors.short, "short_value", "bad_record"))
    return arrays, pa.array(reason, pa.string(), mask=cursors.good)


def decode_batches(batches, fields: list[tuple[str, str]], value_column: str, keep: list[str]):
    """``mapInArrow`` body: decode ``value_column`` of each batch.

    Output columns: ``keep`` (copied), the record's fields (all null when the message does
    not decode), then ``decode_error`` (null, or the reason).
    """
    for batch in batches:
        columns, errors = decode_values(batch.column(value_column), fields)
        names = [*keep, *(name for name, _ in fields), "decode_error"]
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), *columns, errors], names=names)


def _varint(n: int) -> bytes:
    z, out = (n << 1) ^ (n >> 63), bytearray()
    while z & ~0x7F:
        out.append((z & 0x7F) | 0x80)
        z >>= 7
    return bytes([*out, z])


def _varints(numbers: pa.Array, before: bytes = b"") -> pa.Array:
    """Zigzag varints of a column, with the same bytes before each; every distinct number is coded once."""
    coded = numbers.dictionary_encode()
    return pa.array([before + _varint(n) for n in coded.dictionary.to_pylist()], pa.binary()).take(coded.indices)


def _encoded(column: pa.Array, kind: str) -> list[pa.Array]:
    """Parts that, joined, are a column's bytes in each record; null where a required value is."""
    branch = b"" if kind in REQUIRED else b"\x02"
    if pa.types.is_struct(column.type):  # a decoded date union: each value keeps its kind
        text, date = column.flatten()
        parts = _encoded(text, kind)
        return [pc.if_else(date.is_valid(), _encoded(date, kind)[0], parts[0]), *parts[1:]]
    if pa.types.is_floating(column.type) or kind.endswith(("float", "double")):
        width = 8 if kind.endswith("double") else 4
        number = column.cast(pa.float64() if width == 8 else pa.float32(), safe=False)
        raw = pa.py_buffer(pc.fill_null(number, 0.0).to_numpy().astype(f"<f{width}"))
        parts = [pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(column), [None, raw]).cast(pa.binary())]
        parts[0] = _only(parts[0], column.is_valid())
        parts.insert(0, pa.repeat(pa.scalar(branch, pa.binary()), len(column)))
    elif pa.types.is_date(column.type):
        parts = [_varints(column.cast(pa.date32()).cast(pa.int32()), b"\x04")]
    else:
        text = column.cast(pa.string()).cast(pa.binary())
        parts = [_varints(pc.binary_length(text), branch), text]
    if kind in REQUIRED:
        return parts
    first = pc.if_else(column.is_valid(), parts[0], pa.scalar(b"\x00", pa.binary()))  # the null branch
    return [first, *(pc.fill_null(x, b"") for x in parts[1:])]


def encode_batches(batches, fields: list[tuple[str, str]], schema_id: int, keep: list[str]):
    """``mapInArrow`` body: one framed value per row, or a null value and the reason it was rejected.

    Fields are bound by name; a missing column counts as null. A date union takes the string
    branch for text (an empty string stays a string) and the date branch for a date.
    """
    frame = b"\x00" + schema_id.to_bytes(4, "big", signed=True)
    for batch in batches:
        n = batch.num_rows
        parts, error = [pa.repeat(pa.scalar(frame, pa.binary()), n)], pa.nulls(n, pa.string())
        for name, kind in fields:
            column = batch.column(name) if name in batch.schema.names else pa.nulls(n, pa.float32() if kind.endswith(("float", "double")) else pa.string())
            if kind in REQUIRED:
                error = pc.if_else(pc.and_(column.is_null(), error.is_null()), f"required field {name} is null", error)
            if kind.endswith("float"):
                large = pc.and_(pc.is_inf(column.cast(pa.float32(), safe=False)), pc.is_finite(column))
                error = pc.if_else(pc.and_(pc.fill_null(large, False), error.is_null()), f"field {name} exceeds 32-bit floats", error)
            parts += _encoded(column, kind)
        value = _only(pc.binary_join_element_wise(*parts, b"", null_handling="emit_null"), error.is_null())
        yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in keep), value, error], names=[*keep, "value", "encode_error"])
