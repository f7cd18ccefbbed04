"""Message encoders and decoders against brute-force Python decoders and round trips."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import re
import struct

import numpy as np
import pytest

INT = re.compile(r"^\s*[+-]?[0-9]+\s*$")


def _int(text):
    if text is None or not INT.match(text):
        return None
    v = int(text)
    return v if -2**31 <= v < 2**31 else None


def _float32(text):
    try:
        return float(np.float32(float(text))) if text not in (None, "") and "_" not in text else None
    except ValueError:
        return None


def _ts(text):
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S") if text else None
    except (ValueError, TypeError):
        return None


def _loads(raw):
    """Python's reading of one JSON value: numbers kept as their text, tagged."""
    if raw is None:
        return None
    try:
        obj = json.loads(bytes(raw).decode("utf-8"), parse_float=lambda s: ("num", s),
                         parse_int=lambda s: ("num", s), parse_constant=lambda s: ("num", s))
    except (ValueError, UnicodeDecodeError):
        return None
    return obj if isinstance(obj, dict) else None


def _text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v)
    if isinstance(v, tuple):
        return v[1]
    if isinstance(v, bool):
        return "true" if v else "false"
    return v


def _num(v, kind):
    t = _text(v)
    if t is None:
        return None
    if kind == "int":
        return _int(t)
    try:
        return float(t) if "_" not in t else None
    except ValueError:
        return None


def _dec(v):
    t = _text(v)
    try:
        return float(decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)) if t else None
    except decimal.InvalidOperation:
        return None


def _first_ts(v):
    if isinstance(v, list):
        v = v[0] if v else None
    return _ts(_text(v))


def _avro_decode(raw, kinds, schema_id):
    if raw is None:
        return None
    b = bytes(raw)
    if len(b) < 5 or b[0] != 0 or int.from_bytes(b[1:5], "big") != schema_id:
        return None
    pos, out = 5, []
    for kind in kinds:
        if kind == "int":
            acc, shift = 0, 0
            while True:
                if pos >= len(b) or shift > 28:
                    return None
                byte = b[pos]
                pos += 1
                acc |= (byte & 0x7F) << shift
                shift += 7
                if byte < 128:
                    break
            if acc > 0xFFFFFFFF:
                return None
            out.append((acc >> 1) ^ -(acc & 1))
        else:
            if pos + 4 > len(b):
                return None
            out.append(struct.unpack("<f", b[pos:pos + 4])[0])
            pos += 4
    return out if pos == len(b) else None


def test_encode_avro_bytes():
    from tripflow.functions.avro import encode_records
    enc = encode_records([np.array([1]), np.array([0]), np.array([1.5]), np.array([-3]), np.array([2.0])],
                         ["int", "int", "float", "int", "float"], 102)
    assert enc[0].as_py() == b"\x00\x00\x00\x00\x66" + b"\x02\x00" + struct.pack("<f", 1.5) + b"\x05" + \
        struct.pack("<f", 2.0)
