"""Scalar column expressions used by the trip models.

Everything here builds a native Spark ``Column``: the work stays inside the
JVM and whole-stage code generation, with no Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

# Payment type codes and their descriptions; anything else reads 'EMPTY'.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Text written in place of a null field inside a surrogate key.
NULL_MARKER = "_null_"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_cast(c: ColumnOrName, to: str = "bigint", default=None) -> Column:
    """Lenient cast: text that is not a value of ``to`` gives ``default``.

    Integer targets accept optionally signed decimal digits with surrounding
    spaces; '1.0', 'Y' and out-of-range numbers give the default.
    """
    cast = _col(c).try_cast(to)
    if default is None:
        return cast
    return F.coalesce(cast, F.lit(default).cast(to))


def strict_cast(c: ColumnOrName, to: str) -> Column:
    """Cast that fails the job on bad input (ANSI semantics).

    Timestamps parse as 'yyyy-MM-dd HH:mm:ss'.
    """
    if to.lower() == "timestamp":
        return F.to_timestamp(_col(c), TIMESTAMP_TEXT)
    return _col(c).cast(to)


def parse_timestamp(c: ColumnOrName, fmt: str = TIMESTAMP_TEXT) -> Column:
    """Lenient timestamp parse: text not matching ``fmt`` gives null."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def payment_description(c: ColumnOrName) -> Column:
    """Describe a payment type code in words ('EMPTY' for unknown or null)."""
    code = _col(c)
    expr = None
    for value, text in PAYMENT_TYPES.items():
        expr = F.when(code == value, text) if expr is None else expr.when(code == value, text)
    return expr.otherwise("EMPTY")


def as_key_text(c: ColumnOrName, data_type: T.DataType | None = None) -> Column:
    """Text form of a key field: timestamps as 'yyyy-MM-dd HH:mm:ss' (UTC)."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(_col(c), TIMESTAMP_TEXT)
    return _col(c).cast("string")


def surrogate_key(fields: Iterable[Column]) -> Column:
    """MD5 (lower-case hex) of the fields as text joined by '-', nulls marked.

    Pass the fields already turned into text (see ``as_key_text``).
    """
    return F.md5(F.concat_ws("-", *[F.coalesce(f, F.lit(NULL_MARKER)) for f in fields]))


def trip_id(vendor: ColumnOrName, pickup: ColumnOrName) -> Column:
    """Trip id from vendor and pickup time: md5('<vendor>-<yyyy-MM-dd HH:mm:ss>')."""
    return surrogate_key([_col(vendor).cast("string"), F.date_format(_col(pickup), TIMESTAMP_TEXT)])


# Outer white space of every kind: Java white space, Unicode separators and NEL.
_OUTER_SPACE = r"^[\p{javaWhitespace}\p{Z}\x{85}]+|[\p{javaWhitespace}\p{Z}\x{85}]+$"


def strip_all(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of every kind (tabs, newlines too)."""
    return F.regexp_replace(_col(c), _OUTER_SPACE, "")


def hashed_identifier(c: ColumnOrName, suffix: str = "_", template: str = "{hash}") -> Column:
    """SHA-1 of the stripped, lower-cased text plus ``suffix``, put into ``template``.

    ``template`` holds '{hash}' where the hex digest goes.
    """
    digest = F.sha1(F.concat(F.lower(strip_all(c)), F.lit(suffix)).cast("binary"))
    return F.replace(F.lit(template), F.lit("{hash}"), digest)


def date_of(ts: ColumnOrName) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(ts))


def date_bucket(unit: str, ts: ColumnOrName) -> Column:
    """Truncate a timestamp to 'hour', 'day', 'month' or 'year' (UTC)."""
    return F.date_trunc(unit, _col(ts))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole seconds from ``start`` to ``end``; negative when end is earlier."""
    return F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))


def duration_hours(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Whole-second difference over 3600, as a double; outliers are kept."""
    return seconds_between(start, end).cast("double") / F.lit(3600.0)


def base_id(c: ColumnOrName) -> Column:
    """Coded base id from a dispatching base number such as 'B02884'.

    ``n`` is the number written after the first character (null unless all
    digits). The prefix is 's/' when 7 divides n, else 'a/' when 3 does, else
    'e/'; then n in lower-case hex, at least three digits ('B02884' -> 's/b44').
    """
    tail = F.substring(_col(c), 2, 1 << 30)
    n = F.when(tail.rlike(r"^[0-9]+$"), tail.try_cast("bigint"))
    prefix = F.when(n % 7 == 0, F.lit("s/")).when(n % 3 == 0, F.lit("a/")).otherwise(F.lit("e/"))
    return F.when(n.isNotNull(), F.concat(prefix, F.format_string("%03x", n)))


def _base_id_text(base: str | None) -> str | None:
    if base is None or len(base) < 2 or not re.fullmatch(r"[0-9]+", base[1:]):
        return None
    n = int(base[1:])
    if n >= 1 << 63:
        return None
    prefix = "s/" if n % 7 == 0 else "a/" if n % 3 == 0 else "e/"
    return f"{prefix}{n:03x}"


@F.pandas_udf(T.StringType())
def base_id_udf(bases: pd.Series) -> pd.Series:
    """The same coding as ``base_id`` as a vectorised user function.

    Kept as the template for callers who plug in their own Python coding;
    the native ``base_id`` is the one the jobs use.
    """
    return bases.map(_base_id_text)


_BOUNDARY_CAPS = re.compile(r"([A-Z]+)([A-Z][a-z])")
_BOUNDARY_LOWER = re.compile(r"([a-z])([A-Z])")


def snake_case(name: str) -> str:
    """Snake-case a column name: VendorID -> vendor_id, PULocationID -> pu_location_id."""
    name = _BOUNDARY_CAPS.sub(r"\1_\2", name)
    name = _BOUNDARY_LOWER.sub(r"\1_\2", name)
    return name.lower()
