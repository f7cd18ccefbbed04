"""Avro binary messages with schema-registry framing, for flat int/float records.

Framing is one zero byte, the schema id as 4 bytes big-endian, then the
Avro binary body: an ``int`` is a zig-zag varint, a ``float`` 4 bytes of
IEEE single precision, little-endian. Encoding and decoding run inside
``mapInArrow`` on whole Arrow batches with numpy, column by column, so no
Python code runs per row.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Record fields: (name, 'int' or 'float').
RIDE_KEY_FIELDS = [("vendor_id", "int")]
RIDE_VALUE_FIELDS = [("vendor_id", "int"), ("passenger_count", "int"), ("trip_distance", "float"),
                     ("payment_type", "int"), ("total_amount", "float")]

_MAX_VARINT = 5


def _zigzag_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zig-zag varint bytes of 32-bit ints: (n, 5) byte matrix and byte lengths."""
    v = values.astype(np.int64)
    z = ((v << 1) ^ (v >> 63)).astype(np.uint64) & np.uint64(0xFFFFFFFF)
    out = np.zeros((len(v), _MAX_VARINT), dtype=np.uint8)
    lengths = np.ones(len(v), dtype=np.int64)
    for i in range(_MAX_VARINT):
        low = (z & np.uint64(0x7F)).astype(np.uint8)
        z = z >> np.uint64(7)
        more = z != 0
        out[:, i] = low | (more.astype(np.uint8) << 7)
        if i < _MAX_VARINT - 1:
            lengths += more
    return out, lengths


def _frame(schema_id: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    head = np.frombuffer(b"\x00" + int(schema_id).to_bytes(4, "big"), dtype=np.uint8)
    return np.tile(head, (n, 1)), np.full(n, 5, dtype=np.int64)


def encode_records(columns: Sequence[np.ndarray], kinds: Sequence[str], schema_id: int) -> pa.BinaryArray:
    """Framed Avro records for the rows of ``columns`` (no nulls)."""
    n = len(columns[0]) if columns else 0
    pieces = [_frame(schema_id, n)]
    for values, kind in zip(columns, kinds):
        if kind == "int":
            pieces.append(_zigzag_varints(values))
        else:
            f = np.ascontiguousarray(values.astype("<f4")).view(np.uint8).reshape(n, 4)
            pieces.append((f, np.full(n, 4, dtype=np.int64)))
    matrix = np.concatenate([p[0] for p in pieces], axis=1)
    widths = [p[0].shape[1] for p in pieces]
    starts = np.cumsum([0] + widths[:-1])
    mask = np.zeros(matrix.shape, dtype=bool)
    for (_, lengths), start, width in zip(pieces, starts, widths):
        mask[:, start:start + width] = np.arange(width)[None, :] < lengths[:, None]
    data = matrix[mask]
    offsets = np.zeros(n + 1, dtype=np.int32)
    np.cumsum(mask.sum(axis=1), out=offsets[1:])
    return pa.BinaryArray.from_buffers(pa.binary(), n, [None, pa.py_buffer(offsets), pa.py_buffer(data.tobytes())])


def decode_records(values: pa.Array, kinds: Sequence[str], schema_id: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode framed records; returns field arrays and a mask of rows that decode exactly."""
    n = len(values)
    width = 5 + sum(_MAX_VARINT if k == "int" else 4 for k in kinds)
    padded = np.zeros((n, width + 1), dtype=np.uint8)
    _, ends, data = values.cast(pa.binary()).buffers()
    edges = np.frombuffer(ends or b"", dtype=np.int32)[values.offset:values.offset + n + 1].astype(np.int64)
    sizes = edges[1:] - edges[:-1]
    valid = values.is_valid().to_numpy(zero_copy_only=False) & (sizes <= width)
    lengths = np.where(valid, sizes, 0)
    place = np.arange(width + 1)[None, :]
    inside = place < lengths[:, None]
    padded[inside] = np.frombuffer(data or b"", dtype=np.uint8)[(edges[:n, None] + place)[inside]]
    head = np.frombuffer(b"\x00" + int(schema_id).to_bytes(4, "big"), dtype=np.uint8)
    valid &= lengths >= 5
    valid &= (padded[:, :5] == head[None, :]).all(axis=1)
    rows = np.arange(n)
    pos = np.full(n, 5, dtype=np.int64)
    fields = []
    for kind in kinds:
        if kind == "int":
            acc = np.zeros(n, dtype=np.uint64)
            done = np.zeros(n, dtype=bool)
            used = np.zeros(n, dtype=np.int64)
            for k in range(_MAX_VARINT):
                b = padded[rows, np.minimum(pos + k, width)].astype(np.uint64)
                take = ~done
                acc |= np.where(take, (b & np.uint64(0x7F)) << np.uint64(7 * k), np.uint64(0))
                used += take
                done |= take & (b < 128)
            valid &= done & (acc <= np.uint64(0xFFFFFFFF))
            z = acc.astype(np.int64)
            fields.append(((z >> 1) ^ -(z & 1)).astype(np.int32))
            pos += used
        else:
            idx = np.minimum(pos[:, None] + np.arange(4)[None, :], width)
            raw = np.ascontiguousarray(padded[rows[:, None], idx])
            fields.append(raw.view("<f4").reshape(n))
            pos += 4
    valid &= pos == lengths
    return fields, valid


def _arrow_type(kind: str) -> pa.DataType:
    return pa.int32() if kind == "int" else pa.float32()


def _spark_type(kind: str) -> T.DataType:
    return T.IntegerType() if kind == "int" else T.FloatType()


def encode_avro(df: DataFrame, key_fields: Sequence[tuple[str, str]], value_fields: Sequence[tuple[str, str]],
                key_schema_id: int, value_schema_id: int) -> DataFrame:
    """(key, value) framed Avro messages from columns named as the record fields (no nulls)."""
    names = list(dict.fromkeys([n for n, _ in key_fields] + [n for n, _ in value_fields]))
    kinds = dict(key_fields + list(value_fields))
    projected = df.select(*[df[n].cast(_spark_type(kinds[n])).alias(n) for n in names])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            cols = {n: rb.column(n).to_numpy(zero_copy_only=False) for n in names}
            key = encode_records([cols[n] for n, _ in key_fields], [k for _, k in key_fields], key_schema_id)
            value = encode_records([cols[n] for n, _ in value_fields], [k for _, k in value_fields], value_schema_id)
            yield pa.RecordBatch.from_arrays([key, value], names=["key", "value"])

    return projected.mapInArrow(encode, "key binary, value binary")


def decode_avro(df: DataFrame, key_fields: Sequence[tuple[str, str]], value_fields: Sequence[tuple[str, str]],
                key_schema_id: int, value_schema_id: int, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Typed columns from framed Avro messages; rows whose value does not decode are dropped.

    Key fields are prefixed ``key_`` and are null when the key does not decode.
    """
    keep_fields = [df.schema[c] for c in keep]
    out_fields = keep_fields + [T.StructField(f"key_{n}", _spark_type(k)) for n, k in key_fields] + \
        [T.StructField(n, _spark_type(k)) for n, k in value_fields]
    schema = T.StructType(out_fields)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rb in batches:
            vals, ok = decode_records(rb.column("value"), [k for _, k in value_fields], value_schema_id)
            keys, key_ok = decode_records(rb.column("key"), [k for _, k in key_fields], key_schema_id)
            idx = np.nonzero(ok)[0]
            arrays = [rb.column(c).take(pa.array(idx)) for c in keep]
            for (n, k), arr in zip(key_fields, keys):
                arrays.append(pa.array(arr[idx], type=_arrow_type(k), mask=~key_ok[idx]))
            for (n, k), arr in zip(value_fields, vals):
                arrays.append(pa.array(arr[idx], type=_arrow_type(k)))
            yield pa.RecordBatch.from_arrays(arrays, names=[f.name for f in out_fields])

    return df.select(*keep, "key", "value").mapInArrow(decode, schema)
