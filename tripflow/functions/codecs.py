"""Message encode and decode as column expressions.

Messages are (key, value) pairs of bytes. Encoders turn typed trip columns
into text or JSON values; decoders turn values back into typed columns and
are lenient: a missing, empty, mistyped or unparsable field gives null
instead of failing the job. All of it is native Spark expressions, so the
same code serves batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripflow.functions.scalar import TIMESTAMP_TEXT, parse_timestamp

DELIMITER = ", "

# Ride fields carried by delimited text messages, in order.
DELIMITED_RIDE_FIELDS = [
    ("vendor_id", T.IntegerType()),
    ("tpep_pickup_datetime", T.TimestampType()),
    ("tpep_dropoff_datetime", T.TimestampType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.FloatType()),
    ("payment_type", T.IntegerType()),
    ("total_amount", T.FloatType()),
]

DELIMITED_SOURCE_COLUMNS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
                            "trip_distance", "payment_type", "total_amount"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field_text(c: Column | str, data_type: T.DataType) -> Column:
    """Text of one field: timestamps 'yyyy-MM-dd HH:mm:ss' (UTC), numbers in plain form, null as ''."""
    col = _col(c)
    text = F.date_format(col, TIMESTAMP_TEXT) if isinstance(data_type, T.TimestampType) else col.cast("string")
    return F.coalesce(text, F.lit(""))


def encode_delimited(df: DataFrame, value_columns: Sequence[str], key_column: str | None) -> DataFrame:
    """(key, value) text messages: fields joined by ', ', nulls as empty fields.

    Every value has exactly ``len(value_columns)`` fields; the key is the
    key column as text (null key when absent or null).
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    value = F.concat_ws(DELIMITER, *[field_text(c, types[c]) for c in value_columns])
    key = F.col(key_column).cast("string") if key_column else F.lit(None).cast("string")
    return df.select(key.alias("key"), value.alias("value"))


def lenient(text: Column, data_type: T.DataType, ts_format: str = TIMESTAMP_TEXT) -> Column:
    """Parse text as ``data_type``; empty or unparsable text gives null."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.TimestampType):
        return parse_timestamp(text, ts_format)
    return F.when(text != "", text.try_cast(data_type))


def decode_delimited(value: Column | str, fields: Sequence[tuple[str, T.DataType]] = DELIMITED_RIDE_FIELDS,
                     delimiter: str = DELIMITER) -> list[Column]:
    """Columns for each field of a delimited value (bytes or text); extra fields are ignored."""
    parts = F.split(_col(value).cast("string"), delimiter, -1)
    return [lenient(F.get(parts, i), t).alias(name) for i, (name, t) in enumerate(fields)]


# Bare non-numeric number tokens (NaN, Infinity) in JSON, which the whole-value check would reject.
_NON_NUMERIC = r"([:\[,]\s*)(NaN|-?Infinity)(\s*[,}\]])"


def is_json_object(text: Column) -> Column:
    """Whether a text is exactly one JSON object: put before a last item it makes an array of two."""
    items = F.concat(F.lit("["), F.regexp_replace(text, _NON_NUMERIC, "$1 0$3"), F.lit(',"end"]'))
    return F.ltrim(text).startswith("{") & (F.json_array_length(items) == 2) & (
        F.get_json_object(items, "$[1]") == "end")


def json_object(value: Column | str) -> Column:
    """The value as a map of field name to field text; null unless it is exactly one JSON object.

    Truncated text, junk, arrays, scalars and several objects in a row give
    null. Nested values keep their JSON text; bare NaN and Infinity count as
    numbers.
    """
    text = _col(value).cast("string")
    return F.when(is_json_object(text), F.from_json(text, T.MapType(T.StringType(), T.StringType())))


def json_field(obj: Column, name: str) -> Column:
    """Text of one field of a ``json_object`` map."""
    return F.element_at(obj, F.lit(name))


def typed_json(value: Column | str, fields: Sequence[tuple[str, T.DataType]]) -> Column:
    """The value as a struct of typed fields; null unless it is exactly one JSON object.

    Missing fields, JSON null and values of another type are null: a number
    sent as text ("50.5") is no number, and a fraction no integer. Text fields
    keep their text as sent.
    """
    text = _col(value).cast("string")
    return F.when(is_json_object(text), F.from_json(text, T.StructType([T.StructField(n, t) for n, t in fields])))


def first_item_or_text(text: Column) -> Column:
    """The first item of a JSON array text such as '["x"]', or the text itself when not an array."""
    return F.when(text.startswith("["), F.get(F.from_json(text, T.ArrayType(T.StringType())), 0)).otherwise(text)


def encode_json(df: DataFrame, value_columns: Sequence[str], key: Column | None) -> DataFrame:
    """(key, value) JSON messages: an object of ``value_columns`` in order, nulls written as null."""
    value = F.to_json(F.struct(*value_columns),
                      {"timestampFormat": TIMESTAMP_TEXT, "ignoreNullFields": "false"})
    k = key if key is not None else F.lit(None).cast("string")
    return df.select(k.alias("key"), value.alias("value"))
