"""Reports for those who run and watch the market data: halted symbols, delays, movers, and repaired bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradewind.operators.asof import in_force
from tradewind.operators.compaction import (
    BAR_KEY, CATALOGUE_ORDER, current_catalogue, last_write_wins)
from tradewind.operators.ordering import positions
from tradewind.operators.ticks import decode_records, valid_ticks
from tradewind.plans.store import stored_bars, stored_ticks
from tradewind.plans.topic import DECODED_TICKS_SQL, bars, bars_cte
from tradewind.schemas import BAR_ROWS, PRICE
from tradewind.session import new_run_dir
from tradewind.sources import catalog
from tradewind.sources.tables import read_table, table_path, written_once
from tradewind.sources.versions import replace_rows

ARRIVAL = ("event_time", "record_time", "partition", "offset")
DELAY_SHARES = (0.5, 0.95, 0.99)
ONE_UNIT = "1e-10BD"  # of the tenth decimal


def create_tables(spark: SparkSession, tables: str, namespace: str | None = None) -> DataFrame:
    """Create the two named tables if absent, load the stored rows into them, and report what each holds per UTC day.

    Without ``namespace`` a new one is made in a fresh shared folder.
    """
    location = None
    if namespace is None:
        location = new_run_dir(spark, "named_tables")
        namespace = f"market_{location.rsplit('/', 1)[1]}"
    catalog.create_tables(spark, namespace, location)
    catalog.load_rows(stored_ticks(spark, tables), namespace, catalog.TICK_TABLE)
    catalog.load_rows(stored_bars(spark, tables), namespace, catalog.BAR_TABLE)
    return catalog.rows_per_day(spark, namespace)


def halted_trading(spark: SparkSession, tables: str) -> DataFrame:
    """Catalogue entries that said ``halted`` or ``delisted`` while their symbol was traded, with those trades summed up."""
    instruments = read_table(spark, tables, "instruments")
    entries = last_write_wins(instruments, ["symbol", "updated_at"], [c for c in CATALOGUE_ORDER if c != "updated_at"])
    ticks = in_force(stored_ticks(spark, tables).select("symbol", "timestamp", "volume"),
                     entries.select("symbol", "updated_at", "status"), "timestamp", "updated_at")
    status = F.lower("entry.status")
    return (ticks.where(status.isin("halted", "delisted"))
            .groupBy("symbol", F.col("entry.updated_at").alias("since"), status.alias("status"))
            .agg(F.count(F.lit(1)).alias("n_ticks"), F.min("timestamp").alias("first_trade"),
                 F.max("timestamp").alias("last_trade"), F.try_sum("volume").alias("total_volume")))


def visibility_delay(spark: SparkSession, tables: str) -> DataFrame:
    """Per UTC hour, how long trades took to reach the stored tick table: their number, quantiles and the longest delay.

    Quantiles come from mergeable summaries and are delays that occur; their rank is off by a thousandth at most.
    """
    first = read_table(spark, tables, "tick_rows", ["symbol", "timestamp", "written_at"]).groupBy("symbol", "timestamp").agg(
        F.min("written_at").alias("seen"))
    micros = F.unix_micros("timestamp")
    delays = first.select(F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000))).alias("hour"),
                          ((F.unix_micros("seen") - micros) / F.lit(1000.0)).alias("delay"))
    summary = delays.groupBy("hour").agg(
        F.count(F.lit(1)).alias("n_trades"), F.percentile_approx("delay", list(DELAY_SHARES), 1000).alias("p"),
        F.max("delay").alias("max_ms"))
    return summary.select("hour", "n_trades", *[F.col("p")[i].alias(f"p{round(100 * s)}_ms") for i, s in enumerate(DELAY_SHARES)],
                          "max_ms")


def daily_movers(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol's close and volume per UTC day, its move since its last earlier close, and its rank in its market.

    Symbols are ranked within stretches of similar moves, so that no task holds a whole market.
    """
    ticks = valid_ticks(decode_records(read_table(spark, tables, "tick_records"))).where("event_time is not null")
    priced = F.when(F.col("price").isNotNull(), F.struct(*ARRIVAL, "price"))
    days = ticks.groupBy(catalog.utc_day("event_time").alias("day"), "symbol").agg(
        F.max(priced)["price"].alias("close"), F.try_sum("volume").alias("total_volume"))
    earlier = Window.partitionBy("symbol").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    moved = days.withColumn("prev_close", F.last("close", ignorenulls=True).over(earlier))
    names = current_catalogue(read_table(spark, tables, "instruments")).select("symbol", "name", "market")
    ratio = F.try_divide("close", "prev_close")
    report = written_once(moved.join(names, "symbol", "left").select(
        "day", "symbol", "name", "market", "close", "prev_close", (100 * (ratio - 1)).alias("change_pct"), "total_volume",
        (-ratio).alias("fall"), F.col("market").isNull().alias("unlisted"), F.coalesce("market", F.lit("")).alias("group")),
        "daily_movers")
    ranked = positions(report.where("fall is not null"), ["day", "unlisted", "group"], ["fall", "symbol"],
                       F.rint(F.col("fall") * 10_000), name="move_rank")
    still = report.where("fall is null").withColumn("move_rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(still).select("day", "symbol", "name", "market", "close", "prev_close", "change_pct",
                                            "total_volume", F.col("move_rank").cast("bigint").alias("move_rank"))


def bar_repair(spark: SparkSession, tables: str, root: str | None = None) -> DataFrame:
    """Correct the stored bars from the whole topic and return them with what was done to each.

    ``action`` is ``added``, ``corrected`` or ``kept``. The corrected table replaces the stored one below ``root``, for
    readers in one step; without ``root`` it is written to a fresh shared folder.
    """
    stored = stored_bars(spark, tables)
    fresh = bars(spark, tables).select("symbol", "window_start", F.struct(
        "window_end", F.col("avg_price").try_cast(PRICE).alias("avg_price"), "total_volume",
        F.col("price_change").try_cast(PRICE).alias("price_change")).alias("new"))
    both = stored.select(*BAR_KEY, F.struct("window_end", "avg_price", "total_volume", "price_change").alias("old"), "written_at").join(
        fresh, list(BAR_KEY), "full_outer")
    old, new = F.col("old"), F.col("new")
    # The last decimal of a mean may turn out otherwise when it is computed again.
    same_mean = old["avg_price"].eqNullSafe(new["avg_price"]) | F.coalesce(
        F.abs(old["avg_price"] - new["avg_price"]) <= F.expr(ONE_UNIT), F.lit(False))
    same = same_mean & old["total_volume"].eqNullSafe(new["total_volume"]) & old["price_change"].eqNullSafe(new["price_change"])
    action = F.when(old.isNull(), "added").when(new.isNull() | same, "kept").otherwise("corrected")
    repaired = written_once(both.select(*BAR_KEY, F.inline(F.array(F.coalesce(new, old))), "written_at", action.alias("action")),
                            "bar_repair")
    written = F.when(F.col("action") == "kept", F.col("written_at")).otherwise(F.current_timestamp())
    unrounded = [F.lit(None).cast("double").alias(c) for c in ("exact_avg_price", "exact_price_change")]
    rows = repaired.withColumn("written_at", written).select("*", *unrounded).select(*[f.name for f in BAR_ROWS.fields])
    replace_rows(rows, table_path(root or new_run_dir(spark, "repaired_bars"), "bar_rows"), BAR_KEY, "window_start")
    return repaired.select("symbol", "window_start", "window_end", "avg_price", "total_volume", "price_change", "action")


# -- DuckDB statements of the same rules ---------------------------------------------

CURRENT_TICKS_SQL = """
current_ticks AS (
  SELECT * FROM tick_rows
  QUALIFY row_number() OVER (PARTITION BY symbol, "timestamp" ORDER BY written_at DESC, price DESC NULLS LAST,
                             volume DESC NULLS LAST) = 1)
"""

CURRENT_BARS_SQL = """
current_bars AS (
  SELECT * FROM bar_rows
  QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY written_at DESC, price_change DESC NULLS LAST,
                             avg_price DESC NULLS LAST, total_volume DESC NULLS LAST) = 1)
"""

NAMED_TABLES_SQL = f"""
WITH {CURRENT_TICKS_SQL}, {CURRENT_BARS_SQL}
SELECT '{catalog.TICK_TABLE}' AS table_name, CAST("timestamp" AS DATE) AS day, count(*) AS n_rows,
       count(DISTINCT symbol) AS n_symbols, min("timestamp") AS first_time, max("timestamp") AS last_time
FROM current_ticks GROUP BY day
UNION ALL
SELECT '{catalog.BAR_TABLE}', CAST(window_start AS DATE) AS day, count(*), count(DISTINCT symbol), min(window_start),
       max(window_start)
FROM current_bars GROUP BY day
"""

HALTED_TRADING_SQL = f"""
WITH {CURRENT_TICKS_SQL},
entries AS (
  SELECT * FROM instruments
  QUALIFY row_number() OVER (PARTITION BY symbol, updated_at ORDER BY status DESC NULLS LAST, name DESC NULLS LAST,
                             market DESC NULLS LAST, currency DESC NULLS LAST) = 1)
SELECT t.symbol, e.updated_at AS since, lower(e.status) AS status, count(*) AS n_ticks, min(t."timestamp") AS first_trade,
       max(t."timestamp") AS last_trade, CAST(sum(t.volume) AS BIGINT) AS total_volume
FROM current_ticks t ASOF JOIN entries e ON t.symbol = e.symbol AND t."timestamp" >= e.updated_at
WHERE lower(e.status) IN ('halted', 'delisted')
GROUP BY t.symbol, e.updated_at, lower(e.status)
"""

DAILY_MOVERS_SQL = f"""
WITH {DECODED_TICKS_SQL},
days AS (
  SELECT CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, symbol,
         last(price ORDER BY "timestamp", record_time, "partition", "offset") FILTER (price IS NOT NULL) AS close,
         CAST(sum(volume) AS BIGINT) AS total_volume
  FROM valid GROUP BY ALL),
moved AS (
  SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY symbol ORDER BY day
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_close FROM days),
catalogue AS (
  SELECT * FROM instruments
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, status DESC NULLS LAST, name DESC NULLS LAST,
                             market DESC NULLS LAST, currency DESC NULLS LAST) = 1),
rated AS (
  SELECT day, m.symbol, name, market, close, prev_close, CASE WHEN prev_close <> 0 THEN close / prev_close END AS ratio,
         total_volume
  FROM moved m LEFT JOIN catalogue c ON m.symbol = c.symbol)
SELECT day, symbol, name, market, close, prev_close, 100 * (ratio - 1) AS change_pct, total_volume,
       CASE WHEN ratio IS NOT NULL THEN row_number() OVER (PARTITION BY day, market, ratio IS NULL ORDER BY ratio DESC, symbol)
       END AS move_rank
FROM rated
"""

BAR_REPAIR_SQL = f"""
WITH {bars_cte(5_000)}, {CURRENT_BARS_SQL},
fresh AS (
  SELECT symbol, window_start, window_end, CAST(CAST(avg_price AS VARCHAR) AS DECIMAL(28,10)) AS avg_price,
         CAST(total_volume AS BIGINT) AS total_volume, CAST(CAST(price_change AS VARCHAR) AS DECIMAL(28,10)) AS price_change
  FROM bars)
SELECT coalesce(f.symbol, s.symbol) AS symbol, coalesce(f.window_start, s.window_start) AS window_start,
       coalesce(f.window_end, s.window_end) AS window_end,
       CASE WHEN f.symbol IS NULL THEN s.avg_price ELSE f.avg_price END AS avg_price,
       CASE WHEN f.symbol IS NULL THEN s.total_volume ELSE f.total_volume END AS total_volume,
       CASE WHEN f.symbol IS NULL THEN s.price_change ELSE f.price_change END AS price_change,
       CASE WHEN s.symbol IS NULL THEN 'added'
            WHEN f.symbol IS NULL THEN 'kept'
            WHEN s.total_volume IS NOT DISTINCT FROM f.total_volume AND s.price_change IS NOT DISTINCT FROM f.price_change
                 AND (s.avg_price IS NOT DISTINCT FROM f.avg_price OR abs(s.avg_price - f.avg_price) <= 0.0000000001) THEN 'kept'
            ELSE 'corrected' END AS action
FROM fresh f FULL OUTER JOIN current_bars s ON f.symbol = s.symbol AND f.window_start = s.window_start
"""
