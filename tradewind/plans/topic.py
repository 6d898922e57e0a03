"""Jobs over the tick topic (``tick_records``): decoding, quarantine and bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators import lateness
from tradewind.operators.bars import bar_aggregates
from tradewind.operators.compaction import current_bars, current_catalogue
from tradewind.operators.ticks import decode_records, encoded_ticks, rejected_records, valid_ticks
from tradewind.schemas import PRICE
from tradewind.sources.tables import read_table, written_once

RECORD_COLUMNS = ["value", "partition", "offset", "timestamp"]


def _decoded(spark: SparkSession, tables: str, volume_type: str = "bigint") -> DataFrame:
    return decode_records(read_table(spark, tables, "tick_records", RECORD_COLUMNS), volume_type)


def decode_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Every topic record with its tick fields lifted to columns and its UTC event time."""
    return _decoded(spark, tables).select(
        "partition", "offset", "symbol", "price", "volume", "timestamp", "event_time")


def rejected_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Records that cannot become ticks, with the reason and the raw bytes."""
    return rejected_records(_decoded(spark, tables))


def encode_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Decodable records written back as UTF-8 JSON tick messages, nulls explicit."""
    return encoded_ticks(_decoded(spark, tables))


def bars(spark: SparkSession, tables: str, width: str = "5 seconds") -> DataFrame:
    """Per-symbol bars of the given width over every valid tick on the topic."""
    return bar_aggregates(valid_ticks(_decoded(spark, tables)), width)


def bars_hourly(spark: SparkSession, tables: str) -> DataFrame:
    """One-hour bars."""
    return bars(spark, tables, "1 hour")


def bars_daily(spark: SparkSession, tables: str) -> DataFrame:
    """One-day bars; days start at midnight UTC."""
    return bars(spark, tables, "1 day")


def bars_fractional_volume(spark: SparkSession, tables: str, width: str = "5 seconds") -> DataFrame:
    """Bars that keep fractional trade volumes (crypto pairs) instead of dropping them."""
    ticks = valid_ticks(_decoded(spark, tables, volume_type="double"))
    return bar_aggregates(ticks, width, volume_type="double")


def _arrivals(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ticks with their arrival order, decoded once: the watermark needs them more than once."""
    ticks = valid_ticks(_decoded(spark, tables)).select("partition", "offset", "record_time", "symbol", "timestamp",
                                                        "event_time")
    return written_once(ticks, "arrivals")


def late_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ticks a 10-second watermark keeps out of 5-second bars, one record per micro-batch."""
    return lateness.late_ticks(_arrivals(spark, tables)).drop("lag_ms")


def late_tick_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol: late ticks, all valid ticks and the greatest lag behind the watermark."""
    return lateness.late_counts(_arrivals(spark, tables))


def late_tick_share(spark: SparkSession, tables: str) -> DataFrame:
    """Per symbol and hour: valid ticks, ticks a 10-second watermark drops, and their share."""
    return lateness.late_share(_arrivals(spark, tables))


def same_ms_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Valid ticks that share symbol and millisecond: all count in bars, one survives in the tick table."""
    return lateness.same_ms_collisions(valid_ticks(_decoded(spark, tables)))


def approx_distinct_symbols(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """Per UTC day of trade time: estimated distinct symbols (HyperLogLog++) and exact tick count."""
    ticks = valid_ticks(_decoded(spark, tables)).filter(F.col("event_time").isNotNull())
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    return (ticks.groupBy(day.alias("day"))
            .agg(F.approx_count_distinct("symbol", rsd).alias("n_symbols"), F.count(F.lit(1)).alias("n_ticks")))


def _catalogue(spark: SparkSession, tables: str) -> DataFrame:
    return current_catalogue(read_table(spark, tables, "instruments"))


def uncatalogued_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Symbols of valid ticks with no catalogue entry, with their tick counts."""
    counts = valid_ticks(_decoded(spark, tables)).groupBy("symbol").agg(F.count(F.lit(1)).alias("n_ticks"))
    return counts.join(_catalogue(spark, tables).select("symbol"), "symbol", "left_anti")


def bars_with_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """5-second bars with the symbol's current name, market, currency and status."""
    cat = _catalogue(spark, tables).select("symbol", "name", "market", "currency", "status")
    return bars(spark, tables).join(cat, "symbol", "left")


def bar_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Keys where the stored bar table and bars recomputed from the topic disagree.

    status is ``missing`` (recomputed only), ``extra`` (stored only) or
    ``mismatch`` (values differ once the recomputed doubles are rounded half
    up to the stored 10 decimals; nulls equal nulls).
    """
    stored = current_bars(read_table(spark, tables, "bar_rows")).select(
        "symbol", "window_start", F.col("avg_price").alias("s_avg"), F.col("total_volume").alias("s_vol"),
        F.col("price_change").alias("s_chg"), F.lit(True).alias("s_in"))
    fresh = bars(spark, tables).select(
        "symbol", "window_start", F.col("avg_price").try_cast(PRICE).alias("r_avg"),
        F.col("total_volume").alias("r_vol"), F.col("price_change").try_cast(PRICE).alias("r_chg"),
        F.lit(True).alias("r_in"))
    both = stored.join(fresh, ["symbol", "window_start"], "full_outer")
    same = (F.col("s_avg").eqNullSafe(F.col("r_avg")) & F.col("s_vol").eqNullSafe(F.col("r_vol"))
            & F.col("s_chg").eqNullSafe(F.col("r_chg")))
    status = (F.when(F.col("s_in").isNull(), F.lit("missing"))
              .when(F.col("r_in").isNull(), F.lit("extra"))
              .when(~same, F.lit("mismatch")))
    return both.select("symbol", "window_start", status.alias("status")).filter(F.col("status").isNotNull())


# DuckDB statement of the decoding rules, shared by the DuckDB SQL below:
# one row per topic record with its tick fields, null where the JSON type is wrong.
DECODED_TICKS_SQL = """
rec AS (
  SELECT "partition", "offset", "timestamp" AS record_time, value,
         CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
              AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS j
  FROM tick_records),
decoded AS (
  SELECT "partition", "offset", record_time, value, j IS NOT NULL AS well_formed,
         CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN j->>'$.symbol' END AS symbol,
         CASE WHEN json_type(j, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(j->>'$.price' AS DOUBLE) END AS price,
         CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j->>'$.volume' AS BIGINT) END AS volume,
         CASE WHEN json_type(j, '$.volume') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN CAST(j->>'$.volume' AS DOUBLE) END AS any_volume,
         CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j->>'$.timestamp' AS BIGINT) END AS "timestamp"
  FROM rec),
valid AS (
  SELECT * FROM decoded WHERE symbol IS NOT NULL AND symbol <> '' AND "timestamp" IS NOT NULL)
"""


# Mean as the bars compute it: each double at its shortest decimal text, summed
# exactly, then divided by the count.
EXACT_MEAN_SQL = "CAST(sum(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) / count({x})"


def bars_cte(width_ms: int, kept: str = "kept AS (SELECT * FROM valid)") -> str:
    """DuckDB CTEs ending in ``bars``: the bars of one width over the topic's valid ticks, or those ``kept`` selects."""
    return f"""{DECODED_TICKS_SQL},
{kept},
bucketed AS (
  SELECT *, "timestamp" - (("timestamp" % {width_ms}) + {width_ms}) % {width_ms} AS start_ms FROM kept),
bars AS (
  SELECT symbol,
         make_timestamp(start_ms * 1000) AS window_start,
         make_timestamp((start_ms + {width_ms}) * 1000) AS window_end,
         {EXACT_MEAN_SQL.format(x="price")} AS avg_price,
         sum(volume) AS total_volume,
         last(price ORDER BY "timestamp", record_time, "partition", "offset")
           - first(price ORDER BY "timestamp", record_time, "partition", "offset") AS price_change
  FROM bucketed GROUP BY symbol, start_ms)
"""


def bars_sql(width_ms: int) -> str:
    """DuckDB SQL for the bars of one width over the topic."""
    return f"WITH {bars_cte(width_ms)} SELECT * FROM bars"


BARS_SQL = bars_sql(5_000)
BARS_HOURLY_SQL = bars_sql(3_600_000)
BARS_DAILY_SQL = bars_sql(86_400_000)

DECODE_TICKS_SQL = f"""
WITH {DECODED_TICKS_SQL}
SELECT "partition", "offset", symbol, price, volume, "timestamp",
       make_timestamp("timestamp" * 1000) AS event_time
FROM decoded
"""

REJECTED_TICKS_SQL = f"""
WITH {DECODED_TICKS_SQL}
SELECT "partition", "offset",
       CASE WHEN NOT well_formed THEN 'malformed'
            WHEN symbol IS NULL OR symbol = '' THEN 'no_symbol'
            ELSE 'no_time' END AS reason,
       value AS raw
FROM decoded
WHERE NOT well_formed OR symbol IS NULL OR symbol = '' OR "timestamp" IS NULL
"""

LATE_TICKS_SQL = f"""
WITH {DECODED_TICKS_SQL},
marked AS (
  SELECT *, max(CASE WHEN symbol IS NOT NULL AND symbol <> '' AND "timestamp" IS NOT NULL
                     THEN "timestamp" END)
            OVER (ORDER BY record_time, "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm
  FROM decoded)
SELECT "partition", "offset", symbol, make_timestamp("timestamp" * 1000) AS event_time,
       make_timestamp(wm * 1000) AS watermark
FROM marked
WHERE symbol IS NOT NULL AND symbol <> '' AND "timestamp" IS NOT NULL AND wm IS NOT NULL
  AND "timestamp" - (("timestamp" % 5000) + 5000) % 5000 + 5000 <= wm
"""

SAME_MS_COLLISIONS_SQL = f"""
WITH {DECODED_TICKS_SQL}
SELECT symbol, "timestamp", count(*) AS n_ticks,
       count(DISTINCT (coalesce(CAST(price AS VARCHAR), '<null>'), coalesce(CAST(volume AS VARCHAR), '<null>'))) AS n_distinct,
       last(price ORDER BY record_time, "partition", "offset") AS kept_price
FROM valid GROUP BY symbol, "timestamp" HAVING count(*) >= 2
"""

UNCATALOGUED_SYMBOLS_SQL = f"""
WITH {DECODED_TICKS_SQL}
SELECT symbol, count(*) AS n_ticks FROM valid
WHERE symbol NOT IN (SELECT symbol FROM instruments WHERE symbol IS NOT NULL)
GROUP BY symbol
"""

BAR_RECONCILIATION_SQL = f"""
WITH {bars_cte(5_000)},
current_bars AS (
  SELECT * FROM bar_rows
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start
    ORDER BY written_at DESC, price_change DESC NULLS LAST, avg_price DESC NULLS LAST,
             total_volume DESC NULLS LAST, window_end DESC NULLS LAST) = 1)
SELECT coalesce(s.symbol, f.symbol) AS symbol, coalesce(s.window_start, f.window_start) AS window_start,
       CASE WHEN s.symbol IS NULL THEN 'missing' WHEN f.symbol IS NULL THEN 'extra' ELSE 'mismatch' END AS status
FROM current_bars s FULL OUTER JOIN bars f ON s.symbol = f.symbol AND s.window_start = f.window_start
WHERE s.symbol IS NULL OR f.symbol IS NULL
   OR s.avg_price IS DISTINCT FROM CAST(CAST(f.avg_price AS VARCHAR) AS DECIMAL(28,10))
   OR s.total_volume IS DISTINCT FROM f.total_volume
   OR s.price_change IS DISTINCT FROM CAST(CAST(f.price_change AS VARCHAR) AS DECIMAL(28,10))
"""

BARS_FRACTIONAL_VOLUME_SQL = f"""
WITH {DECODED_TICKS_SQL},
bucketed AS (SELECT *, "timestamp" - (("timestamp" % 5000) + 5000) % 5000 AS start_ms FROM valid)
SELECT symbol, make_timestamp(start_ms * 1000) AS window_start,
       make_timestamp((start_ms + 5000) * 1000) AS window_end,
       {EXACT_MEAN_SQL.format(x="price")} AS avg_price,
       CAST(sum(CAST(CAST(any_volume AS VARCHAR) AS DECIMAL(38,18))) AS DOUBLE) AS total_volume,
       last(price ORDER BY "timestamp", record_time, "partition", "offset")
         - first(price ORDER BY "timestamp", record_time, "partition", "offset") AS price_change
FROM bucketed GROUP BY symbol, start_ms
"""

CURRENT_CATALOGUE_SQL = """
catalogue AS (
  SELECT * FROM instruments
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, status DESC NULLS LAST,
    name DESC NULLS LAST, market DESC NULLS LAST, currency DESC NULLS LAST) = 1)
"""

BARS_WITH_CATALOGUE_SQL = f"""
WITH {bars_cte(5_000)}, {CURRENT_CATALOGUE_SQL}
SELECT b.*, c.name, c.market, c.currency, c.status
FROM bars b LEFT JOIN catalogue c ON b.symbol = c.symbol
"""

MARKED_SQL = f"""{DECODED_TICKS_SQL},
marked AS (
  SELECT *, max(CASE WHEN symbol IS NOT NULL AND symbol <> '' AND "timestamp" IS NOT NULL
                     THEN "timestamp" END)
            OVER (ORDER BY record_time, "partition", "offset"
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS wm
  FROM decoded),
flagged AS (
  SELECT *, coalesce(wm IS NOT NULL AND "timestamp" - (("timestamp" % 5000) + 5000) % 5000 + 5000 <= wm, false)
            AS late
  FROM marked WHERE symbol IS NOT NULL AND symbol <> '' AND "timestamp" IS NOT NULL)
"""

LATE_TICK_COUNTS_SQL = f"""
WITH {MARKED_SQL}
SELECT symbol, count(*) FILTER (WHERE late) AS n_late, count(*) AS n_valid,
       max(wm - "timestamp") FILTER (WHERE late) AS max_lag_ms
FROM flagged GROUP BY symbol HAVING count(*) FILTER (WHERE late) > 0
"""

LATE_TICK_SHARE_SQL = f"""
WITH {MARKED_SQL}
SELECT symbol, make_timestamp(("timestamp" - (("timestamp" % 3600000) + 3600000) % 3600000) * 1000) AS hour,
       count(*) AS n_valid, count(*) FILTER (WHERE late) AS n_late,
       count(*) FILTER (WHERE late) / count(*) AS late_share
FROM flagged GROUP BY ALL
"""
