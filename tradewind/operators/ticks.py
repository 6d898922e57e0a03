"""Topic records to ticks: decode, validate, and set aside what cannot be a tick.

A tick is valid when it has a non-empty symbol and a trade time. Symbols are
compared byte for byte: no trimming or case folding. Records keep their
arrival order columns (broker time, partition, offset), which break ties
between ticks that share a trade time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.messages import (
    JSON_OPTIONS, TICK_PARSE_SCHEMA, event_time, json_string, only_object, parsed_objects, tick_message)

# Arrival order of a record on the topic.
ARRIVAL = ("record_time", "partition", "offset")

REJECT_MALFORMED = "malformed"
REJECT_NO_SYMBOL = "no_symbol"
REJECT_NO_TIME = "no_time"


def decode_records(records: DataFrame, volume_type: str = "bigint") -> DataFrame:
    """One row per topic record with its decoded tick fields.

    Columns: partition, offset, record_time, value, well_formed, symbol, price,
    volume, timestamp, event_time.

    Each value is parsed once. The parsed fields come out of a generator, which
    keeps the optimizer from copying the parse into every predicate that later
    filters on a field.
    """
    keep = ["partition", "offset", "record_time", "value"]
    objects = parsed_objects(F.col("value").cast("string"), TICK_PARSE_SCHEMA[volume_type])
    listed = records.select("partition", "offset", F.col("timestamp").alias("record_time"), "value",
                            F.explode(F.array(objects)).alias("objects"))
    parsed = listed.select(*keep, only_object(F.col("objects")).alias("j")).withColumn("well_formed", F.col("j").isNotNull())
    fields = F.struct(json_string(F.col("j.symbol")).alias("symbol"), F.col("j.price").alias("price"),
                      F.col("j.volume").alias("volume"), F.col("j.timestamp").alias("timestamp"),
                      event_time(F.col("j.timestamp")).alias("event_time"))
    return parsed.select(*keep, "well_formed", F.inline(F.array(fields)))


def is_valid() -> Column:
    """A decoded record that can become a tick."""
    return F.col("symbol").isNotNull() & (F.col("symbol") != F.lit("")) & F.col("timestamp").isNotNull()


def valid_ticks(decoded: DataFrame) -> DataFrame:
    return decoded.filter(is_valid())


def reject_reason() -> Column:
    """Why a decoded record is not a tick, or null when it is one."""
    return (F.when(~F.col("well_formed"), F.lit(REJECT_MALFORMED))
            .when(F.col("symbol").isNull() | (F.col("symbol") == F.lit("")), F.lit(REJECT_NO_SYMBOL))
            .when(F.col("timestamp").isNull(), F.lit(REJECT_NO_TIME)))


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Records that cannot become ticks: partition, offset, reason, raw value bytes."""
    return (decoded.select("partition", "offset", reject_reason().alias("reason"),
                           F.col("value").alias("raw"))
            .filter(F.col("reason").isNotNull()))


def encoded_ticks(decoded: DataFrame) -> DataFrame:
    """Decodable records serialised back to UTF-8 JSON tick messages."""
    message = tick_message(F.col("symbol"), F.col("price"), F.col("volume"), F.col("timestamp"))
    return (decoded.filter(F.col("well_formed"))
            .select("partition", "offset", F.encode(message, "UTF-8").alias("message")))
