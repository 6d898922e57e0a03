"""JSON message decoding and encoding as native Spark expressions.

Decoding follows one rule for every message kind: a field that is absent,
JSON null, or of another JSON type than the schema asks for becomes null while
the other fields survive; text that is not a JSON object (or not UTF-8) gives
nulls everywhere. ``from_json`` does most of this; two gaps are closed here:

* a quoted ``"NaN"`` or ``"Infinity"`` would be read as a double, so
  non-numeric numbers are switched off;
* a string field receives the raw JSON text of a number, boolean or object,
  so string fields are parsed as VARIANT and kept only when the JSON value
  really is a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

JSON_OPTIONS = {"allowNonNumericNumbers": "false"}

# Tick message fields; volume is either a whole number or any JSON number.
TICK_PARSE_SCHEMA = {
    "bigint": "symbol:variant, price:double, volume:bigint, timestamp:bigint",
    "double": "symbol:variant, price:double, volume:double, timestamp:bigint",
}

# Feed frame fields. The list is read as texts first, so that an element that is no trade leaves the others whole.
FRAME_SCHEMA = "type:variant, data:array<string>"

# Fields of one trade; its volume is either any JSON number, whole numbers only,
# or the JSON value itself (to forward it in the feed's own number format).
TRADE_PARSE_SCHEMA = {
    "double": "s variant, p double, v double, t bigint",
    "bigint": "s variant, p double, v bigint, t bigint",
    "variant": "s variant, p double, v variant, t bigint",
}

# What a timestamp can hold: 64-bit microseconds. Python shows only the years 1 to 9999 of it.
MAX_EPOCH_MS = (2 ** 63 - 1) // 1000
MIN_EPOCH_MS = -MAX_EPOCH_MS


def json_string(variant: Column) -> Column:
    """The value of a VARIANT field when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(variant) == F.lit("STRING"), variant.cast("string"))


def parsed_objects(text: Column, fields: str) -> Column:
    """The text parsed within brackets: a list of one object exactly when the text is one complete JSON object.

    Text after the object, a second object or single quotes break the list or lengthen it.
    """
    return F.from_json(F.when(F.is_valid_utf8(text), F.concat(F.lit("["), text, F.lit("]"))), f"array<struct<{fields}>>",
                       JSON_OPTIONS | {"allowSingleQuotes": "false"})


def only_object(objects: Column) -> Column:
    """The object of such a list, or null when the text was anything else."""
    return F.when(F.size(objects) == 1, F.get(objects, F.lit(0)))


def json_number(variant: Column) -> Column:
    """The value of a VARIANT field as a double when it is a JSON number, else null."""
    kind = F.schema_of_variant(variant)
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, variant.cast("double"))


def json_integer(variant: Column) -> Column:
    """True when a VARIANT field holds a JSON integer (no fraction, no decimal point)."""
    return F.schema_of_variant(variant).isin("BIGINT", "INT", "SMALLINT", "TINYINT")


def event_time(epoch_ms: Column) -> Column:
    """Epoch milliseconds as a UTC timestamp (null when out of the representable range)."""
    return F.when(epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(epoch_ms))


def tick_message(symbol: Column, price: Column, volume: Column, timestamp: Column) -> Column:
    """A tick as JSON text with exactly four keys, nulls written explicitly."""
    return F.to_json(
        F.struct(symbol.alias("symbol"), price.alias("price"), volume.alias("volume"),
                 timestamp.alias("timestamp")),
        {"ignoreNullFields": "false"})
