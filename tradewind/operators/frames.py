"""Captured feed frames to trades and ticks.

A frame is JSON text. Frames that are not a JSON object are quarantined; of
the rest only frames typed exactly ``trade`` carry trades, one per element of
their ``data`` list, kept in list order (``pos`` from 0). Arrival order of a
trade is (frame_id, pos).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.messages import (
    FRAME_SCHEMA, JSON_OPTIONS, TRADE_PARSE_SCHEMA, event_time, json_integer, json_number, json_string,
    only_object, parsed_objects, tick_message)

TRADE_TYPE = "trade"


def _are_objects(frame: Column) -> Column:
    """For each element of the list whether it is an object.

    Read as text, a string that holds the JSON of a trade looks like that trade.
    """
    data = F.get(parsed_objects(frame, "data:array<variant>"), F.lit(0))["data"]
    return F.transform(data, lambda e: F.schema_of_variant(e).startswith("OBJECT"))


def _parsed(frames: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns, the parsed frame ``j``, and ``valid``: whether its text is a JSON object."""
    frame = F.col("frame")
    # Only a frame with a backslash can hold a string with quotes in it.
    both = F.struct(parsed_objects(frame, FRAME_SCHEMA).alias("objects"),
                    F.when(F.contains(frame, F.lit("\\")), _are_objects(frame)).alias("are_objects"))
    listed = frames.select(*keep, F.inline(F.array(both)))
    j = only_object(F.col("objects"))
    trades = F.when(F.col("are_objects").isNull(), j["data"]).otherwise(
        F.transform(j["data"], lambda e, i: F.when(F.get("are_objects", i), e)))
    fields = F.struct(j["type"].alias("type"), trades.alias("data"))
    return listed.select(*keep, F.when(j.isNotNull(), fields).alias("j")).withColumn("valid", F.col("j").isNotNull())


def parse_frames(frames: DataFrame, volume_type: str = "double",
                 keep: Sequence[str] = ("frame_id", "received_at")) -> DataFrame:
    """``keep`` columns plus type, data (list of s, p, v, t) and valid (text is a JSON object).

    The frame is parsed once; parsed fields leave through a generator so later
    filters do not repeat the parse.
    """
    keep = list(keep)
    parsed = _parsed(frames, keep)
    elements = F.transform(F.col("j.data"), lambda e: F.from_json(e, TRADE_PARSE_SCHEMA[volume_type], JSON_OPTIONS))
    trades = F.transform(elements, lambda e: F.struct(
        json_string(e["s"]).alias("s"), e["p"].alias("p"), e["v"].alias("v"), e["t"].alias("t")))
    fields = F.struct(json_string(F.col("j.type")).alias("type"), trades.alias("data"))
    return parsed.select(*keep, F.inline(F.array(fields)), "valid")


def rejected_frames(frames: DataFrame) -> DataFrame:
    """Frames whose text is not a JSON object, kept whole for inspection."""
    return _parsed(frames, REJECT_COLUMNS).filter(~F.col("valid")).select(*REJECT_COLUMNS)


def trade_frames(parsed: DataFrame) -> DataFrame:
    """Frames typed exactly ``trade`` with their number of trades (0 when the list is absent)."""
    return (parsed.filter(F.col("type") == F.lit(TRADE_TYPE))
            .select("frame_id", "received_at", F.coalesce(F.size("data"), F.lit(0)).cast("int").alias("n_trades")))


def explode_trades(parsed: DataFrame) -> DataFrame:
    """One row per trade of a trade frame: frame_id, pos, s, p, v, t."""
    trades = parsed.filter(F.col("type") == F.lit(TRADE_TYPE)).select("frame_id", F.posexplode("data"))
    return trades.select("frame_id", F.col("pos").cast("int").alias("pos"), "col.s", "col.p", "col.v", "col.t")


def normalize_trades(trades: DataFrame) -> DataFrame:
    """Trades with tick column names: frame_id, pos, symbol, price, volume, timestamp."""
    return trades.select("frame_id", "pos", F.col("s").alias("symbol"), F.col("p").alias("price"),
                         F.col("v").alias("volume"), F.col("t").alias("timestamp"))


def subscribe(ticks: DataFrame, symbols: Sequence[str]) -> DataFrame:
    """Ticks of the listed symbols only (byte-for-byte match)."""
    return ticks.filter(F.col("symbol").isin(list(dict.fromkeys(symbols))))


def with_messages(ticks: DataFrame) -> DataFrame:
    """Ticks plus ``message``: the JSON tick message published for each."""
    return ticks.withColumn("message", tick_message(F.col("symbol"), F.col("price"),
                                                    F.col("volume"), F.col("timestamp")))


MESSAGE_COLUMNS = ["frame_id", "pos", "symbol", "price", "volume", "timestamp", "message"]
REJECT_COLUMNS = ["frame_id", "conn_id", "received_at", "frame"]


def messages_and_rejects(frames: DataFrame) -> DataFrame:
    """Tick messages and rejected frames from one parse, told apart by ``kind``.

    ``kind`` is ``topic`` for a message row (one per trade) and ``rejects`` for
    a frame that is not a JSON object (its raw text kept). Writing the result
    partitioned by ``kind`` produces both outputs from a single scan.

    The ``volume`` column is the trade volume as a double (fractions kept);
    the message forwards it in the feed's own number format, so a whole
    volume stays an integer on the topic and decodes as one.
    """
    keep = REJECT_COLUMNS
    parsed = _parsed(frames, keep)
    trades = F.transform(F.col("j.data"), lambda e: F.from_json(e, TRADE_PARSE_SCHEMA["variant"], JSON_OPTIONS))
    fields = F.struct(json_string(F.col("j.type")).alias("type"), trades.alias("data"))
    parsed = parsed.select(*keep, F.inline(F.array(fields)), "valid")
    rows = parsed.filter(~F.col("valid") | (F.col("type") == F.lit(TRADE_TYPE))).select(
        "frame_id", "conn_id", "received_at", F.when(~F.col("valid"), F.col("frame")).alias("frame"), "valid",
        F.posexplode_outer(F.when(F.col("valid"), F.col("data"))))
    rows = rows.filter(~F.col("valid") | F.col("pos").isNotNull())
    ticks = rows.select(
        "frame_id", F.col("pos").cast("int").alias("pos"), json_string(F.col("col.s")).alias("symbol"),
        F.col("col.p").alias("price"), json_number(F.col("col.v")).alias("volume"),
        F.when(json_integer(F.col("col.v")), F.col("col.v")).alias("whole_volume"),
        F.col("col.t").alias("timestamp"), "conn_id", "received_at", "frame", "valid")
    forwarded = F.coalesce(F.col("whole_volume"), F.col("volume").cast("variant"))
    message = F.when(F.col("valid"), tick_message(F.col("symbol"), F.col("price"), forwarded, F.col("timestamp")))
    return ticks.select(*MESSAGE_COLUMNS[:-1], message.alias("message"), "conn_id",
                        F.when(~F.col("valid"), F.col("received_at")).alias("received_at"), "frame",
                        F.when(F.col("valid"), F.lit("topic")).otherwise(F.lit("rejects")).alias("kind"))


def ticks_and_rejects(frames: DataFrame, volume_type: str) -> DataFrame:
    """Valid ticks and rejected frames from one parse, told apart by ``kind``.

    ``kind`` is ``table`` for a valid tick (non-empty symbol, a trade time)
    and ``rejects`` for a frame that is not a JSON object. Tick rows carry
    symbol, price, volume, timestamp, event_time and their arrival order
    (frame_id, pos); reject rows carry frame_id, conn_id, received_at and the
    raw frame.
    """
    parsed = parse_frames(frames, volume_type, keep=REJECT_COLUMNS)
    rows = parsed.filter(~F.col("valid") | (F.col("type") == F.lit(TRADE_TYPE))).select(
        "frame_id", "conn_id", "received_at", F.when(~F.col("valid"), F.col("frame")).alias("frame"), "valid",
        F.posexplode_outer(F.when(F.col("valid"), F.col("data"))))
    tick = (F.col("valid") & F.col("col.s").isNotNull() & (F.col("col.s") != F.lit(""))
            & F.col("col.t").isNotNull())
    kept = rows.filter(~F.col("valid") | tick)
    return kept.select(
        F.when(F.col("valid"), F.lit("table")).otherwise(F.lit("rejects")).alias("kind"),
        "frame_id", F.col("pos").cast("int").alias("pos"), F.col("col.s").alias("symbol"),
        F.col("col.p").alias("price"), F.col("col.v").alias("volume"), F.col("col.t").alias("timestamp"),
        event_time(F.col("col.t")).alias("event_time"), "conn_id",
        F.when(~F.col("valid"), F.col("received_at")).alias("received_at"), "frame")


def duplicate_frames(frames: DataFrame) -> DataFrame:
    """Groups of byte-identical trade frames with a non-empty list, seen two or more times.

    Frames meet by their SHA-256 digest, which moves 64 characters per frame through the shuffle instead of the text.
    """
    light = parse_frames(frames.select("frame_id", "received_at", F.sha2("frame", 256).alias("digest"), "frame"),
                         keep=("frame_id", "received_at", "digest"))
    groups = light.filter((F.col("type") == F.lit(TRADE_TYPE)) & (F.size("data") > 0)).groupBy("digest").agg(
        F.min("frame_id").alias("first_frame_id"), F.count(F.lit(1)).alias("copies"),
        F.min("received_at").alias("first_received"), F.max("received_at").alias("last_received"))
    return groups.filter(F.col("copies") >= 2).select("first_frame_id", "copies", "first_received", "last_received")
