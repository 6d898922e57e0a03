"""Explicit schemas for every table and message the library reads or writes.

Nothing is inferred: files are read with these schemas so that a malformed
file fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

# A feed frame as the websocket delivers it: a type tag and, for trades, a
# list of trades with symbol (s), price (p), volume (v) and epoch-ms time (t).
TRADE = T.StructType([
    T.StructField("s", T.StringType()),
    T.StructField("p", T.DoubleType()),
    T.StructField("v", T.DoubleType()),
    T.StructField("t", T.LongType()),
])
FRAME = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("data", T.ArrayType(TRADE)),
])

# One tick message on the topic.
TICK = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("timestamp", T.LongType()),
])

# A topic record as Spark's Kafka source returns it.
TOPIC_RECORD = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Captured feed frames, one row per received frame.
FEED_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("conn_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("frame", T.StringType()),
])

PRICE = T.DecimalType(28, 10)

# Stored tick table, one row per write; key (symbol, timestamp). Rows from the
# topic carry the record's broker time as written_at, and its place there.
TICK_ROWS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("price", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
])

# Stored 5-second bar table, one row per write; key (symbol, window_start). Streamed
# bars also keep their mean and change as computed, before rounding.
BAR_ROWS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_price", PRICE),
    T.StructField("total_volume", T.LongType()),
    T.StructField("price_change", PRICE),
    T.StructField("written_at", T.TimestampType()),
    T.StructField("exact_avg_price", T.DoubleType()),
    T.StructField("exact_price_change", T.DoubleType()),
])

# Symbol catalogue, one row per published entry.
INSTRUMENTS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
])

# Bars as the aggregation produces them (prices still double).
BAR = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("total_volume", T.LongType()),
    T.StructField("price_change", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "tick_records": TOPIC_RECORD,
    "feed_frames": FEED_FRAMES,
    "tick_rows": TICK_ROWS,
    "bar_rows": BAR_ROWS,
    "instruments": INSTRUMENTS,
}
