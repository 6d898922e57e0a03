"""Jobs over captured feed frames: parsing, publishing ticks and backfills."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import frames as fr
from tradewind.operators.bars import bar_measures, price_change, window_end, window_start
from tradewind.operators.compaction import BAR_KEY, TICK_KEY, last_write_wins
from tradewind.plans.topic import EXACT_MEAN_SQL
from tradewind.schemas import PRICE
from tradewind.session import new_run_dir
from tradewind.sources.tables import read_table
from tradewind.sources.topic import kafka_publish

# The symbols the feed subscribes to.
SUBSCRIBED_SYMBOLS = ("AAPL", "AMZN", "BINANCE:BTCUSDT", "IC MARKETS:1")

FRAME_COLUMNS = ["frame_id", "conn_id", "received_at", "frame"]


def _frames(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "feed_frames", FRAME_COLUMNS)


def parse_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Every frame parsed to its type and trade list, with whether it was a JSON object."""
    return fr.parse_frames(_frames(spark, tables)).select("frame_id", "type", "data", "valid")


def trade_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Frames typed exactly ``trade``, with their number of trades."""
    return fr.trade_frames(fr.parse_frames(_frames(spark, tables)))


def explode_trades(spark: SparkSession, tables: str) -> DataFrame:
    """One row per trade in list order."""
    return fr.explode_trades(fr.parse_frames(_frames(spark, tables)))


def normalize_trades(spark: SparkSession, tables: str) -> DataFrame:
    """Trades renamed to tick columns."""
    return fr.normalize_trades(explode_trades(spark, tables))


def subscribe_symbols(spark: SparkSession, tables: str,
                      symbols: Sequence[str] = SUBSCRIBED_SYMBOLS) -> DataFrame:
    """Ticks of the subscribed symbols only."""
    return fr.subscribe(normalize_trades(spark, tables), symbols)


def rejected_frames(spark: SparkSession, tables: str) -> DataFrame:
    """Frames set aside because their text is not a JSON object."""
    return fr.rejected_frames(_frames(spark, tables))


def frame_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Trade frames captured more than once (reconnect replays), one row per group."""
    return fr.duplicate_frames(_frames(spark, tables))


def feed_to_topic(spark: SparkSession, tables: str, destination: str | None = None,
                  kafka_servers: str | None = None, kafka_topic: str | None = None) -> DataFrame:
    """Publish one JSON tick message per trade; return what was published.

    Messages go to ``<destination>/kind=topic`` and frames that are not JSON
    objects to ``<destination>/kind=rejects``, both from one scan of the
    frames. ``destination`` defaults to a fresh folder under the shared
    checkpoint root. With ``kafka_servers`` and ``kafka_topic`` the messages
    also go to Kafka, keyed by symbol so one symbol's ticks stay in one
    partition, in order.
    """
    out = destination or new_run_dir(spark, "feed_to_topic")
    rows = fr.messages_and_rejects(_frames(spark, tables))
    rows.write.partitionBy("kind").parquet(out)
    # The folder of a kind is missing when nothing was of that kind.
    published = spark.read.schema(rows.schema).parquet(out).filter("kind = 'topic'").select(*fr.MESSAGE_COLUMNS)
    if kafka_servers and kafka_topic:
        kafka_publish(published, kafka_servers, kafka_topic)
    return published


def _write_with_rejects(result: DataFrame, destination: str, batch_id: int) -> DataFrame:
    """Write a backfill's table rows and its rejected frames in one pass; return the table rows of all batches.

    ``result`` holds both, told apart by ``kind``; they land in ``<destination>/batch_id=<n>/kind=table`` and
    ``.../kind=rejects``. A rerun replaces that batch as a whole, rejects that no longer occur included.
    """
    (result.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("kind")
     .parquet(f"{destination.rstrip('/')}/batch_id={int(batch_id)}"))
    schema = result.withColumn("batch_id", F.lit(0)).schema
    return result.sparkSession.read.schema(schema).parquet(destination).filter("kind = 'table'")


def frames_to_tick_table(spark: SparkSession, tables: str, destination: str | None = None,
                         batch_id: int = 0) -> DataFrame:
    """Backfill the stored tick table from frames: one row per (symbol, trade time), last trade wins.

    Only whole-number volumes are kept. Rejected frames and the table rows
    come from one scan and one keyed aggregation (rejects keyed by frame). The
    backfill is one batch of a keyed table, so rerunning it with the same
    ``batch_id`` changes nothing. Returns the table's current rows.
    """
    out = destination or new_run_dir(spark, "frames_to_tick_table")
    rows = fr.ticks_and_rejects(_frames(spark, tables), volume_type="bigint")
    table_key = F.when(F.col("kind") == "rejects", F.col("frame_id"))
    values = F.struct(F.col("price").try_cast(PRICE).alias("price"), "volume", "conn_id", "received_at", "frame")
    reduced = (rows.groupBy("kind", "symbol", F.col("event_time").alias("timestamp"), table_key.alias("reject_id"))
               .agg(F.max_by(values, F.struct("frame_id", "pos")).alias("_v")))
    result = reduced.select("kind", "symbol", "timestamp", "_v.price", "_v.volume",
                            F.col("reject_id").alias("frame_id"), "_v.conn_id", "_v.received_at", "_v.frame")
    table = _write_with_rejects(result, out, batch_id)
    return last_write_wins(table, TICK_KEY, ["batch_id", "price", "volume"]).drop("batch_id")


def frames_to_bars(spark: SparkSession, tables: str, destination: str | None = None,
                   width: str = "5 seconds", batch_id: int = 0) -> DataFrame:
    """Backfill 5-second bars straight from frames into a keyed bar table; return its current rows.

    Rejected frames ride along in the bars' aggregation, keyed by frame, so the
    frames are scanned once.
    """
    out = destination or new_run_dir(spark, "frames_to_bars")
    rows = fr.ticks_and_rejects(_frames(spark, tables), volume_type="bigint")
    is_tick = F.col("kind") == "table"
    start = F.when(is_tick, window_start(F.col("event_time"), width))
    reject_id = F.when(~is_tick, F.col("frame_id"))
    raw = F.max_by(F.struct("conn_id", "received_at", "frame"), "frame_id").alias("_r")
    reduced = (rows.filter(~is_tick | F.col("event_time").isNotNull())
               .groupBy("kind", "symbol", start.alias("window_start"), reject_id.alias("reject_id"))
               .agg(*bar_measures(("event_time", "frame_id", "pos")), raw))
    result = reduced.select("kind", "symbol", "window_start", window_end(F.col("window_start"), width).alias("window_end"),
                            "avg_price", "total_volume", price_change(), F.col("reject_id").alias("frame_id"),
                            "_r.conn_id", "_r.received_at", "_r.frame")
    table = _write_with_rejects(result, out, batch_id)
    measures = ["window_end", "avg_price", "total_volume", "price_change"]
    return last_write_wins(table, BAR_KEY, ["batch_id", *measures]).drop("batch_id")


# -- DuckDB statements of the same rules -------------------------------------------------

# Frames parsed: type when it is a JSON string; the trade list only when every
# element is an object (or null), as Spark's parser keeps or drops it whole.
PARSED_FRAMES_SQL = """
texts AS (
  SELECT frame_id, conn_id, received_at, frame, CASE WHEN json_valid(frame) THEN frame END AS obj
  FROM feed_frames),
checked AS (
  SELECT frame_id, conn_id, received_at, frame, coalesce(json_type(obj) = 'OBJECT', false) AS valid,
         CASE WHEN json_type(obj) = 'OBJECT' THEN obj END AS obj
  FROM texts),
parsed AS (
  SELECT frame_id, received_at, frame, valid,
         CASE WHEN json_type(obj, '$.type') = 'VARCHAR' THEN obj->>'$.type' END AS type,
         CASE WHEN json_type(obj, '$.data') = 'ARRAY'
               AND coalesce(list_bool_and(list_transform(CAST(json_extract(obj, '$.data') AS JSON[]),
                                                         lambda x: json_type(x) IN ('OBJECT', 'NULL'))), true)
              THEN CAST(json_extract(obj, '$.data') AS JSON[]) END AS data
  FROM checked),
trades AS (
  SELECT frame_id, CAST(u.pos - 1 AS INTEGER) AS pos, u.e
  FROM parsed, LATERAL (SELECT unnest(data) AS e, generate_subscripts(data, 1) AS pos) u
  WHERE type = 'trade'),
typed AS (
  SELECT frame_id, pos,
         CASE WHEN json_type(e, '$.s') = 'VARCHAR' THEN e->>'$.s' END AS s,
         CASE WHEN json_type(e, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e->>'$.p' AS DOUBLE) END AS p,
         CASE WHEN json_type(e, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e->>'$.v' AS DOUBLE) END AS v,
         CASE WHEN json_type(e, '$.v') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e->>'$.v' AS BIGINT) END AS v_whole,
         CASE WHEN json_type(e, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e->>'$.t' AS BIGINT) END AS t
  FROM trades)
"""

EXPLODE_TRADES_SQL = f"WITH {PARSED_FRAMES_SQL} SELECT frame_id, pos, s, p, v, t FROM typed"

TRADE_FRAMES_SQL = f"""
WITH {PARSED_FRAMES_SQL}
SELECT frame_id, received_at, CAST(coalesce(len(data), 0) AS INTEGER) AS n_trades
FROM parsed WHERE type = 'trade'
"""

FRAME_DUPLICATES_SQL = f"""
WITH {PARSED_FRAMES_SQL}
SELECT min(frame_id) AS first_frame_id, count(*) AS copies,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM parsed WHERE type = 'trade' AND len(data) > 0
GROUP BY frame HAVING count(*) >= 2
"""

FRAMES_TO_BARS_SQL = f"""
WITH {PARSED_FRAMES_SQL},
ticks AS (SELECT *, t - ((t % 5000) + 5000) % 5000 AS start_ms FROM typed
          WHERE s IS NOT NULL AND s <> '' AND t IS NOT NULL)
SELECT s AS symbol, make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 5000) * 1000) AS window_end,
       {EXACT_MEAN_SQL.format(x="p")} AS avg_price, sum(v_whole) AS total_volume,
       last(p ORDER BY t, frame_id, pos) - first(p ORDER BY t, frame_id, pos) AS price_change
FROM ticks GROUP BY s, start_ms
"""

FRAMES_TO_TICK_TABLE_SQL = f"""
WITH {PARSED_FRAMES_SQL}
SELECT s AS symbol, make_timestamp(t * 1000) AS "timestamp",
       CAST(CAST(last(p ORDER BY frame_id, pos) AS VARCHAR) AS DECIMAL(28,10)) AS price,
       last(v_whole ORDER BY frame_id, pos) AS volume
FROM typed WHERE s IS NOT NULL AND s <> '' AND t IS NOT NULL
GROUP BY s, t
"""

NORMALIZE_TRADES_SQL = f"""
WITH {PARSED_FRAMES_SQL}
SELECT frame_id, pos, s AS symbol, p AS price, v AS volume, t AS "timestamp" FROM typed
"""

SUBSCRIBE_SYMBOLS_SQL = f"""
WITH {PARSED_FRAMES_SQL}
SELECT frame_id, pos, s AS symbol, p AS price, v AS volume, t AS "timestamp" FROM typed
WHERE s IN ('AAPL', 'AMZN', 'BINANCE:BTCUSDT', 'IC MARKETS:1')
"""

REJECTED_FRAMES_SQL = f"""
WITH {PARSED_FRAMES_SQL}
SELECT frame_id, conn_id, received_at, frame FROM checked WHERE NOT valid
"""

PARSE_FRAMES_SQL = f"""
WITH {PARSED_FRAMES_SQL}
SELECT frame_id, type,
       list_transform(data, lambda e: CASE WHEN json_type(e) = 'NULL' THEN NULL ELSE struct_pack(
         s := CASE WHEN json_type(e, '$.s') = 'VARCHAR' THEN e->>'$.s' END,
         p := CASE WHEN json_type(e, '$.p') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e->>'$.p' AS DOUBLE) END,
         v := CASE WHEN json_type(e, '$.v') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(e->>'$.v' AS DOUBLE) END,
         t := CASE WHEN json_type(e, '$.t') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(e->>'$.t' AS BIGINT) END)
       END) AS data,
       valid
FROM parsed
"""
