"""Decoding of sensor message payloads.

A payload is UTF-8 JSON of one reading:
``{"event_id": text, "timestamp": epoch seconds, "device_id": integer, "reading_value": number}``.
Decoding is typed and per field: a field whose JSON type does not fit becomes null while the
other fields stay; a payload that is not a JSON object makes every field null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

READING_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("reading_value", T.DoubleType()),
    ]
)
READING_FIELDS = [f.name for f in READING_SCHEMA.fields]

_TYPED_SCHEMA = "message struct<event_id: variant, timestamp: bigint, device_id: bigint, reading_value: double>"

# Strict JSON apart from the bare NaN/Infinity tokens, which producers emit for readings.
_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
_STRING = r'"(?:[^"\\]|\\.)*+"'
# Everything up to a bare NaN: whole strings, and characters that don't begin one.
_BEFORE_BARE_NAN = rf'\G((?:[^"N]|N(?!aN)|{_STRING})*+)NaN'


def payload_text(value: Column) -> Column:
    return value.cast("string")


def decode_reading(value: Column) -> Column:
    """Struct of the four typed reading fields from a binary or string JSON payload.

    The payload must be one JSON object and nothing else (see ``_is_one_value``). Spark's JSON reader nulls integers with a fraction, quoted numbers in integer
    fields and integers beyond 64 bits, field by field. ``event_id`` is read with its JSON type,
    as Spark would render other values as text; so is a reading that is not finite, as Spark reads
    the quoted text "NaN" as a number. Of the bare words only NaN is a number.
    """
    text = payload_text(value)
    parsed = F.from_json(_as_message_field(text), _TYPED_SCHEMA, _JSON_OPTIONS)["message"]
    event_id, reading = parsed["event_id"], parsed["reading_value"]
    special = F.isnan(reading) | (F.abs(reading) == F.lit(float("inf")))
    typed = F.from_json(text, "reading_value variant", _JSON_OPTIONS)["reading_value"]
    return F.struct(
        F.when(F.schema_of_variant(event_id) == "STRING", event_id.cast("string")).alias("event_id"),
        parsed["timestamp"].alias("timestamp"),
        parsed["device_id"].alias("device_id"),
        F.when(~special, reading).when(F.schema_of_variant(typed) != "STRING", reading).alias("reading_value"),
    )


def _is_one_value(text: Column) -> Column:
    """Whether ``text`` is exactly one JSON value.

    Spark's reader stops at the end of the first value. So the text is also read as the value of a
    field, and as the elements of an array: whatever may follow the value breaks one of the two. A text
    whose first closing brace is its last character can't hold more than one object and is not read here.
    """
    in_object = F.from_json(_in_message(text), "message string", _JSON_OPTIONS)["message"].isNotNull()
    in_array = F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", _JSON_OPTIONS)) == 1
    return F.when(F.instr(text, "}") == F.length(text), True).otherwise(in_object & in_array)


def _in_message(text: Column) -> Column:
    return F.concat(F.lit('{"message":'), text, F.lit("}"))


def _as_message_field(text: Column) -> Column:
    return F.when(_is_one_value(text) & ~_has_bare_infinity(text), _in_message(text))


def _has_bare_infinity(text: Column) -> Column:
    suspect = text.contains("Infinity") | text.contains("INF")
    return F.when(suspect, F.regexp_replace(text, _STRING, "").rlike("Infinity|INF")).otherwise(F.lit(False))


def object_keys(value: Column) -> Column:
    """Top-level key names of a JSON object payload, null when it is not a JSON object."""
    text = payload_text(value)
    without_nan = F.when(text.contains("NaN"), F.regexp_replace(text, _BEFORE_BARE_NAN, "$1null")).otherwise(text)
    return F.json_object_keys(F.when(_is_one_value(text), without_nan))


def is_null_or_empty(value: Column) -> Column:
    return value.isNull() | (F.length(value) == 0)


# A JSON number, with white space around it.
_NUMBER = r"^\s*-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\s*\z"


def repair_reading(value: Column) -> Column:
    """``decode_reading`` with wrongly typed numbers repaired.

    A number sent as quoted text counts as that number. A timestamp loses its fraction, and a
    device id may have one of zero. Whatever else doesn't fit its field stays null.
    """
    decoded = decode_reading(value)
    schema = "message struct<timestamp: variant, device_id: variant, reading_value: variant>"
    sent = F.from_json(_as_message_field(payload_text(value)), schema, _JSON_OPTIONS)["message"]

    def number(name: str) -> Column:
        text = F.try_variant_get(sent[name], "$", "string")
        return F.when(text.rlike(_NUMBER), F.regexp_replace(text, r"\s", ""))

    timestamp, device_id = (number(name).try_cast("decimal(38,18)") for name in ("timestamp", "device_id"))
    return F.struct(
        decoded["event_id"].alias("event_id"),
        F.coalesce(decoded["timestamp"], timestamp.try_cast("bigint")).alias("timestamp"),
        F.coalesce(decoded["device_id"], F.when(device_id % 1 == 0, device_id.try_cast("bigint"))).alias("device_id"),
        F.coalesce(decoded["reading_value"], number("reading_value").try_cast("double")).alias("reading_value"),
    )
