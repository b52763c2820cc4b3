"""Encode and decode flat Avro records framed by a zero magic byte and a four-byte schema id.

``from_avro`` accepts trailing bytes and invalid UTF-8, both of which our consumers must quarantine,
and it requires an extra package. These column functions are vectorized over Arrow batches with
numpy instead: they loop over schema fields, never over rows.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark type used for each Avro type at the UDF boundary. UTF-8 validation is left to Spark.
WIRE_TYPES = {"int": "int", "long": "bigint", "float": "float", "string": "binary"}
MAX_VARINT_BYTES = 10


@dataclass(frozen=True)
class Field:
    """An ``int``, ``long``, ``float`` or ``string`` field, in a union with null if ``optional``."""

    name: str
    type: str
    optional: bool = False

    def __post_init__(self) -> None:
        if self.type not in WIRE_TYPES:
            raise ValueError(
                f"Unsupported Avro type {self.type!r} of field {self.name}"
            )


@dataclass(frozen=True)
class Record:
    """An Avro record schema and the schema id that identifies it in messages."""

    schema_id: int
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        """The field names, in order."""
        return [field.name for field in self.fields]

    @property
    def header(self) -> bytes:
        """The magic byte and schema id that prefix each record on a topic."""
        return b"\0" + self.schema_id.to_bytes(4, "big")


def encode_message(record: Record) -> Column:
    """Encode the columns named in ``record`` as a message, or null if a required column is null."""

    def encode(*columns: pa.Array) -> pa.Array:
        return _concat_binary(
            record.header, *map(_encode_field, record.fields, columns)
        )

    columns = [
        F.col(field.name).cast(WIRE_TYPES[field.type]) for field in record.fields
    ]
    return F.arrow_udf(encode, "binary")(*columns)


def decode_message(data: Column | str, record: Record) -> Column:
    """Decode ``data`` to a struct with strings as binary; null unless it is exactly one record."""

    def decode(messages: pa.Array) -> pa.Array:
        reader = _VectorizedReader(messages)
        reader.expect(record.header)
        columns = [reader.field(field) for field in record.fields]
        return pa.StructArray.from_arrays(
            columns, record.names, mask=pa.array(~reader.at_end())
        )

    schema = ", ".join(
        f"`{field.name}` {WIRE_TYPES[field.type]}" for field in record.fields
    )
    return F.arrow_udf(decode, schema)(data)


def decode_string_fields(decoded_col: str, record: Record) -> Column:
    """Cast a `decode_message` struct's binary fields to strings; null if any is invalid UTF-8."""
    utf8_checks = [
        f"is_valid_utf8(CAST({decoded_col}.`{field.name}` AS STRING)) IS NOT FALSE"
        for field in record.fields
        if field.type == "string"
    ]
    schema = ", ".join(f"`{field.name}`: {field.type}" for field in record.fields)
    return F.expr(
        f"IF({' AND '.join(utf8_checks) or 'true'}, CAST({decoded_col} AS STRUCT<{schema}>), NULL)"
    )


def _encode_field(field: Field, values: pa.Array) -> pa.Array:
    if field.type in ("int", "long"):
        encoded = _encode_zigzag_varints(values)
    elif field.type == "string":
        encoded = _concat_binary(
            _encode_zigzag_varints(pc.binary_length(values)), values.cast(pa.binary())
        )
    else:
        floats = values.fill_null(0).to_numpy().astype("<f4")
        encoded = _build_binary_array(floats.view(np.uint8), np.full(len(values), 4))
    if field.optional:
        return pc.if_else(values.is_valid(), _concat_binary(b"\x02", encoded), b"\x00")
    return pc.if_else(values.is_valid(), encoded, None)


def _encode_zigzag_varints(numbers: pa.Array) -> pa.Array:
    """Encode zigzag varints: sign in the lowest bit, then 7 bits per byte plus a continuation bit."""
    signed = numbers.fill_null(0).to_numpy().astype(np.int64)
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    bit_width = max(1, int(zigzag.max(initial=0)).bit_length())
    shifted = zigzag[:, None] >> np.arange(0, bit_width, 7, dtype=np.uint64)
    byte_mask = shifted > 0
    byte_mask[:, 0] = True
    varint_bytes = (shifted.astype(np.uint8) & 0x7F) | (
        (shifted > 0x7F).astype(np.uint8) << 7
    )
    return _build_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _build_binary_array(data: np.ndarray, sizes: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers).cast(
        pa.binary()
    )


def _concat_binary(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


class _VectorizedReader:
    """Reads a batch with one cursor per message. ``ok`` marks messages with no decode error so far.

    Each read takes a mask of the messages that contain the value; other cursors do not advance.
    """

    def __init__(self, messages: pa.Array):
        messages = messages.cast(pa.large_binary()).fill_null(b"")
        _, offsets_buffer, data_buffer = messages.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(messages) + 1, 8 * messages.offset
        )
        self.content = np.frombuffer(data_buffer or b"\0", np.uint8)
        self.at = offsets[:-1].copy()
        self.end = offsets[1:]
        self.ok = np.ones(len(messages), bool)

    def at_end(self) -> np.ndarray:
        return self.ok & (self.at == self.end)

    def expect(self, prefix: bytes) -> None:
        for byte in prefix:
            matches = self._fixed(1, self.ok)[:, 0] == byte
            self.ok &= matches

    def field(self, field: Field) -> pa.Array:
        present = self.ok.copy()
        if field.optional:
            union_index = self._long(present)
            self.ok &= (union_index == 0) | (union_index == 1)
            present = union_index == 1
        if field.type == "long":
            values = pa.array(self._long(present))
        elif field.type == "int":
            longs = self._long(present)
            self.ok &= longs == longs.astype(np.int32)
            values = pa.array(longs.astype(np.int32))
        elif field.type == "float":
            values = pa.array(self._fixed(4, present).view("<f4")[:, 0])
        else:
            values = self._bytes(self._long(present))
        return pc.if_else(present, values, None)

    def _advance(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.ok &= (sizes >= 0) & (sizes <= self.end - self.at)
        starts = self.at
        sizes = np.where(self.ok, sizes, 0)
        self.at = starts + sizes
        return starts, sizes

    def _fixed(self, size: int, present: np.ndarray) -> np.ndarray:
        starts, _ = self._advance(size * present)
        return self.content.take(starts[:, None] + np.arange(size), mode="clip")

    def _bytes(self, sizes: np.ndarray) -> pa.Array:
        starts, sizes = self._advance(sizes)
        offset_deltas = np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        return _build_binary_array(
            self.content[offset_deltas + np.arange(len(offset_deltas))], sizes
        )

    def _long(self, present: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(present), np.uint64)
        has_more = present & self.ok
        for index in range(MAX_VARINT_BYTES):
            if not has_more.any():
                break
            byte = self._fixed(1, has_more)[:, 0] * has_more
            zigzag |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * index)
            if index == MAX_VARINT_BYTES - 1:
                self.ok &= byte <= 1
            has_more = (byte > 0x7F) & self.ok
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )
