"""Jobs over the stored tick and bar tables and the symbol catalogue.

The stored tables hold every write; each job first reduces them to current
rows (latest write wins) and then filters, orders or aggregates. Filters on
``symbol`` are pushed below the reduction and reach the Parquet scan.

Lookbacks take ``as_of`` (a UTC timestamp) and ``hours``. When ``as_of`` is
not given, the store's latest write time stands in for "now", which keeps a
replay of a stored day meaningful and the result reproducible.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.functions.labels import metric_labels
from tradewind.functions.timefns import lookback_cutoff, timestamp_literal, utc_label, utc_text
from tradewind.operators import serving
from tradewind.operators.compaction import (
    current_bars, current_catalogue, current_ticks, latest_bars, latest_ticks, write_clustered)
from tradewind.operators.ordering import positions, time_chunk
from tradewind.operators.rolling import bar_gaps as _bar_gaps, with_cumulative_volume, with_moving_average
from tradewind.operators.trends import with_forecast, with_trend
from tradewind.operators.symbols import (
    DEFAULT_SYMBOLS, EXCLUDED_SYMBOL, default_symbol as _default_symbol,
    other_symbols as _other_symbols, preferred_symbols as _preferred_symbols,
    symbol_list as _symbol_list)
from tradewind.session import new_run_dir
from tradewind.sources.tables import read_table, written_once

TICK_COLUMNS = ["symbol", "timestamp", "price", "volume"]
BAR_COLUMNS = ["symbol", "window_start", "avg_price", "price_change", "total_volume"]

# Chunk widths for per-symbol numbering: one second of a hot symbol's ticks, or
# one hour of 5-second bars (at most 720), is what one window task holds.
TICK_CHUNK_SECONDS = 1
BAR_CHUNK_SECONDS = 3600


def stored_ticks(spark: SparkSession, tables: str) -> DataFrame:
    """Current rows of the stored tick table."""
    return current_ticks(read_table(spark, tables, "tick_rows"))


def stored_bars(spark: SparkSession, tables: str) -> DataFrame:
    """Current rows of the stored bar table."""
    return current_bars(read_table(spark, tables, "bar_rows"))


def _as_of(spark: SparkSession, tables: str, as_of: dt.datetime | str | None, table: str = "tick_rows") -> Column:
    if as_of is not None:
        return timestamp_literal(as_of)
    return read_table(spark, tables, table, ["written_at"]).select(F.max("written_at")).scalar()


def _written(df: DataFrame, destination: str | None, spark: SparkSession, job: str,
             cluster: Sequence[str]) -> DataFrame:
    path = destination or new_run_dir(spark, job)
    write_clustered(df, path, cluster)
    return spark.read.parquet(path)


# -- compaction -------------------------------------------------------------

def tick_table_compaction(spark: SparkSession, tables: str, destination: str | None = None) -> DataFrame:
    """Write the tick table's current rows to a new location and return them.

    Running it again on its own output gives the same rows.
    """
    return _written(stored_ticks(spark, tables), destination, spark, "tick_table_compaction", ["symbol", "timestamp"])


def bar_table_compaction(spark: SparkSession, tables: str, destination: str | None = None) -> DataFrame:
    """Write the bar table's current rows to a new location and return them."""
    return _written(stored_bars(spark, tables), destination, spark, "bar_table_compaction", ["symbol", "window_start"])


def catalogue_load(spark: SparkSession, tables: str) -> DataFrame:
    """One current catalogue row per symbol, values as stored."""
    return current_catalogue(read_table(spark, tables, "instruments"))


def newest_first(spark: SparkSession, tables: str, destination: str | None = None) -> DataFrame:
    """Write current ticks clustered by symbol, newest trade first, with their rank; return them."""
    ranked = positions(stored_ticks(spark, tables).select(*TICK_COLUMNS), ["symbol"], ["timestamp"],
                       time_chunk("timestamp", TICK_CHUNK_SECONDS), name="rank", descending=True)
    path = destination or new_run_dir(spark, "newest_first")
    (ranked.repartitionByRange(F.col("symbol"), F.col("rank"))
           .sortWithinPartitions("symbol", "rank").write.parquet(path))
    return spark.read.parquet(path)


# -- tick reads -------------------------------------------------------------

def table_scan(spark: SparkSession, tables: str,
               columns: Sequence[str] = ("symbol", "timestamp", "price", "volume")) -> DataFrame:
    """Chosen columns of current ticks; the key columns are always returned."""
    wanted = ["symbol", "timestamp"] + [c for c in TICK_COLUMNS[2:] if c in columns]
    return stored_ticks(spark, tables).select(*wanted)


def tick_history(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """All current ticks of a symbol (or of all symbols)."""
    return serving.for_symbol(stored_ticks(spark, tables), symbol).select(*TICK_COLUMNS)


def tick_lookback(spark: SparkSession, tables: str, symbol: str | None = None,
                  as_of: dt.datetime | str | None = None, hours: int = 24) -> DataFrame:
    """Current ticks of a symbol at or after ``as_of - hours``."""
    cutoff = lookback_cutoff(_as_of(spark, tables, as_of), hours)
    return serving.since(tick_history(spark, tables, symbol), "timestamp", cutoff)


def latest_tick(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """Each symbol's most recent current tick."""
    return latest_ticks(serving.for_symbol(read_table(spark, tables, "tick_rows"), symbol))


def distinct_symbols(spark: SparkSession, tables: str) -> DataFrame:
    """Symbols present in the stored tick table, without null or empty ones."""
    return serving.nonempty_symbols(read_table(spark, tables, "tick_rows", ["symbol"]))


def tick_series(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """Price and volume of current ticks as (symbol, time, metric, value) rows."""
    return serving.long_series(tick_history(spark, tables, symbol), "timestamp", ["price", "volume"])


def ticks_by_time(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """Current ticks with their position, oldest first, per symbol."""
    return positions(tick_history(spark, tables, symbol), ["symbol"], ["timestamp"],
                     time_chunk("timestamp", TICK_CHUNK_SECONDS), name="pos")


# -- bar reads --------------------------------------------------------------

def bar_history(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """All current bars of a symbol (or of all symbols), without window_end."""
    return serving.for_symbol(stored_bars(spark, tables), symbol).select(*BAR_COLUMNS)


def bar_lookback(spark: SparkSession, tables: str, symbol: str | None = None,
                 as_of: dt.datetime | str | None = None, hours: int = 24) -> DataFrame:
    """Current bars starting at or after ``as_of - hours``; a straddling bar is left out."""
    cutoff = lookback_cutoff(_as_of(spark, tables, as_of, "bar_rows"), hours)
    return serving.since(bar_history(spark, tables, symbol), "window_start", cutoff)


def latest_bar(spark: SparkSession, tables: str) -> DataFrame:
    """Each symbol's newest current bar."""
    return latest_bars(read_table(spark, tables, "bar_rows"))


def bar_series(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """Mean price, change and volume of current bars as (symbol, time, metric, value) rows."""
    return serving.long_series(bar_history(spark, tables, symbol), "window_start",
                               ["avg_price", "price_change", "total_volume"])


def bars_by_time(spark: SparkSession, tables: str, symbol: str | None = None) -> DataFrame:
    """Current bars with their position, oldest first, per symbol."""
    return positions(bar_history(spark, tables, symbol), ["symbol"], ["window_start"],
                     time_chunk("window_start", BAR_CHUNK_SECONDS), name="pos")


def key_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Display labels of each symbol's latest current bar."""
    return serving.key_metrics(latest_bar(spark, tables))


def moving_average(spark: SparkSession, tables: str, n: int = 12) -> DataFrame:
    """Each current bar with the mean price of the symbol's last ``n`` bars."""
    cur = stored_bars(spark, tables).select("symbol", "window_start", "avg_price")
    return with_moving_average(cur, n)


def cumulative_volume(spark: SparkSession, tables: str) -> DataFrame:
    """Each current bar with the symbol's running total volume."""
    return with_cumulative_volume(stored_bars(spark, tables).select("symbol", "window_start", "total_volume"))


def bar_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Runs of empty 5-second windows between each symbol's consecutive current bars."""
    return _bar_gaps(stored_bars(spark, tables))


# -- both tables ------------------------------------------------------------

def row_counts(spark: SparkSession, tables: str, as_of: dt.datetime | str | None = None,
               hours: int | None = None) -> DataFrame:
    """Per symbol, current ticks and bars in the selected range and whether the range has no ticks."""
    cutoff = lookback_cutoff(_as_of(spark, tables, as_of), hours) if hours is not None else None
    return serving.range_counts(stored_ticks(spark, tables), stored_bars(spark, tables), cutoff).select(
        "symbol", "raw_rows", "bar_rows", "is_empty")


def dashboard_snapshot(spark: SparkSession, tables: str, symbol: str | None = None,
                       as_of: dt.datetime | str | None = None, hours: int | None = None,
                       defaults: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """One dashboard refresh: counts in range and the key metrics of the newest bar in range.

    ``symbol`` defaults to the selector's first symbol; ``as_of`` to the latest
    tick write. One row (none when no symbol is available), with null labels
    when there is no bar in range.
    """
    when = _as_of(spark, tables, as_of)
    cutoff = lookback_cutoff(when, hours) if hours is not None else None
    if symbol is None:
        # One value: resolve it first so the symbol filter reaches the scans.
        head = _default_symbol(distinct_symbols(spark, tables), defaults, EXCLUDED_SYMBOL).first()
        symbol = head.symbol if head is not None else None
    if symbol is None:
        return spark.createDataFrame([], "symbol string, raw_rows bigint, bar_rows bigint, avg_label string, "
                                         "change_label string, change_dollar_label string, volume_label string, "
                                         "as_of_label string")
    chosen = spark.createDataFrame([(symbol,)], "symbol string")
    tick_part = serving.since(tick_history(spark, tables, symbol), "timestamp", cutoff)
    bar_part = serving.for_symbol(serving.since(stored_bars(spark, tables), "window_start", cutoff), symbol)
    tick_counts = tick_part.groupBy("symbol").agg(F.count(F.lit(1)).alias("raw_rows"))
    bar_counts = bar_part.groupBy("symbol").agg(F.count(F.lit(1)).alias("bar_rows"))
    newest = serving.latest_per_symbol(bar_part, "window_start").select(
        "symbol", *metric_labels(F.col("avg_price"), F.col("price_change"), F.col("total_volume")))
    label = utc_label(as_of) if as_of is not None else None
    out = (chosen.join(tick_counts, "symbol", "left").join(bar_counts, "symbol", "left")
           .join(newest, "symbol", "left"))
    as_of_label = F.lit(label) if label else utc_text(when)
    return out.select("symbol", F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
                      F.coalesce("bar_rows", F.lit(0)).alias("bar_rows"),
                      "avg_label", "change_label", "change_dollar_label", "volume_label",
                      as_of_label.alias("as_of_label"))


# -- symbol selector --------------------------------------------------------

def preferred_symbols(spark: SparkSession, tables: str, defaults: Sequence[str] = DEFAULT_SYMBOLS) -> DataFrame:
    """Default symbols that have data, in defaults order."""
    return _preferred_symbols(distinct_symbols(spark, tables), defaults)


def other_symbols(spark: SparkSession, tables: str, defaults: Sequence[str] = DEFAULT_SYMBOLS,
                  excluded: str | None = EXCLUDED_SYMBOL) -> DataFrame:
    """Available symbols that are neither defaults nor the bare exchange name, by byte order."""
    return _other_symbols(distinct_symbols(spark, tables), defaults, excluded)


def symbol_list(spark: SparkSession, tables: str, defaults: Sequence[str] = DEFAULT_SYMBOLS,
                excluded: str | None = EXCLUDED_SYMBOL) -> DataFrame:
    """The selector's list: available defaults, then others only if a default is missing."""
    return _symbol_list(written_once(distinct_symbols(spark, tables), "symbols"), defaults, excluded)


def default_symbol(spark: SparkSession, tables: str, defaults: Sequence[str] = DEFAULT_SYMBOLS,
                   excluded: str | None = EXCLUDED_SYMBOL) -> DataFrame:
    """The symbol the selector starts on."""
    return _default_symbol(written_once(distinct_symbols(spark, tables), "symbols"), defaults, excluded)


# -- DuckDB statements of the same rules -------------------------------------------------

CURRENT_TICKS_SQL = """
current_ticks AS (
  SELECT symbol, "timestamp", price, volume, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, "timestamp"
      ORDER BY written_at DESC, price DESC NULLS LAST, volume DESC NULLS LAST) AS rn
    FROM tick_rows) WHERE rn = 1)
"""

CURRENT_BARS_SQL = """
current_bars AS (
  SELECT symbol, window_start, window_end, avg_price, total_volume, price_change, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, window_start
      ORDER BY written_at DESC, price_change DESC NULLS LAST, avg_price DESC NULLS LAST,
               total_volume DESC NULLS LAST, window_end DESC NULLS LAST) AS rn
    FROM bar_rows) WHERE rn = 1)
"""

TICK_TABLE_COMPACTION_SQL = f"WITH {CURRENT_TICKS_SQL} SELECT * FROM current_ticks"

TICK_HISTORY_SQL = f'WITH {CURRENT_TICKS_SQL} SELECT symbol, "timestamp", price, volume FROM current_ticks'

BAR_TABLE_COMPACTION_SQL = f"WITH {CURRENT_BARS_SQL} SELECT * FROM current_bars"

BAR_HISTORY_SQL = (f"WITH {CURRENT_BARS_SQL} SELECT symbol, window_start, avg_price, price_change, total_volume "
                   "FROM current_bars")

CATALOGUE_LOAD_SQL = """
SELECT symbol, name, market, currency, status, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY updated_at DESC, status DESC NULLS LAST,
    name DESC NULLS LAST, market DESC NULLS LAST, currency DESC NULLS LAST) AS rn
  FROM instruments) WHERE rn = 1
"""

DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM tick_rows WHERE symbol IS NOT NULL AND symbol <> ''"

LATEST_TICK_SQL = f"""
WITH {CURRENT_TICKS_SQL}
SELECT symbol, "timestamp", price, volume FROM current_ticks
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) = 1
"""

LATEST_BAR_SQL = f"""
WITH {CURRENT_BARS_SQL}
SELECT symbol, window_start, window_end, avg_price, total_volume, price_change FROM current_bars
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) = 1
"""

TICKS_BY_TIME_SQL = f"""
WITH {CURRENT_TICKS_SQL}
SELECT symbol, "timestamp", price, volume,
       row_number() OVER (PARTITION BY symbol ORDER BY "timestamp") AS pos
FROM current_ticks
"""

NEWEST_FIRST_SQL = f"""
WITH {CURRENT_TICKS_SQL}
SELECT symbol, "timestamp", price, volume,
       row_number() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC) AS rank
FROM current_ticks
"""

BARS_BY_TIME_SQL = f"""
WITH {CURRENT_BARS_SQL}
SELECT symbol, window_start, avg_price, price_change, total_volume,
       row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS pos
FROM current_bars
"""

MOVING_AVERAGE_SQL = f"""
WITH {CURRENT_BARS_SQL}
SELECT symbol, window_start, avg_price,
       CAST(sum(CAST(avg_price AS DECIMAL(38,18))) OVER w AS DOUBLE) / count(avg_price) OVER w AS moving_avg
FROM current_bars
WINDOW w AS (PARTITION BY symbol ORDER BY window_start ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""

CUMULATIVE_VOLUME_SQL = f"""
WITH {CURRENT_BARS_SQL}
SELECT symbol, window_start, total_volume,
       sum(total_volume) OVER (PARTITION BY symbol ORDER BY window_start
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_volume
FROM current_bars
"""

TICK_SERIES_SQL = f"""
WITH {CURRENT_TICKS_SQL}
SELECT symbol, "timestamp" AS time, 'price' AS metric, CAST(price AS DOUBLE) AS value FROM current_ticks
UNION ALL
SELECT symbol, "timestamp", 'volume', CAST(volume AS DOUBLE) FROM current_ticks
"""

BAR_SERIES_SQL = f"""
WITH {CURRENT_BARS_SQL}
SELECT symbol, window_start AS time, 'avg_price' AS metric, CAST(avg_price AS DOUBLE) AS value FROM current_bars
UNION ALL SELECT symbol, window_start, 'price_change', CAST(price_change AS DOUBLE) FROM current_bars
UNION ALL SELECT symbol, window_start, 'total_volume', CAST(total_volume AS DOUBLE) FROM current_bars
"""

KEY_METRICS_SQL = f"""
WITH {CURRENT_BARS_SQL},
latest AS (SELECT * FROM current_bars
           QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) = 1)
SELECT symbol, window_start,
       CASE WHEN avg_price IS NULL THEN 'N/A'
            ELSE '$' || CAST(round_even(avg_price, 2) AS VARCHAR) END AS avg_label,
       CASE WHEN price_change IS NULL THEN 'N/A'
            ELSE CAST(round_even(price_change, 4) AS VARCHAR) END AS change_label,
       CASE WHEN price_change IS NULL THEN 'N/A'
            ELSE '$' || CAST(round_even(price_change, 4) AS VARCHAR) END AS change_dollar_label,
       CASE WHEN total_volume IS NULL THEN 'N/A' ELSE CAST(total_volume AS VARCHAR) END AS volume_label
FROM latest
"""

ROW_COUNTS_SQL = f"""
WITH {CURRENT_TICKS_SQL}, {CURRENT_BARS_SQL},
t AS (SELECT symbol, count(*) AS raw_rows FROM current_ticks GROUP BY symbol),
b AS (SELECT symbol, count(*) AS bar_rows FROM current_bars GROUP BY symbol)
SELECT coalesce(t.symbol, b.symbol) AS symbol, coalesce(raw_rows, 0) AS raw_rows,
       coalesce(bar_rows, 0) AS bar_rows, coalesce(raw_rows, 0) = 0 AS is_empty
FROM t FULL OUTER JOIN b ON t.symbol = b.symbol
"""

OTHER_SYMBOLS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS position, symbol FROM (
  SELECT DISTINCT symbol FROM tick_rows
  WHERE symbol IS NOT NULL AND symbol <> ''
    AND symbol NOT IN ('IC MARKETS:1', 'BINANCE:BTCUSDT', 'AAPL') AND symbol <> 'BINANCE')
"""


# -- trends ---------------------------------------------------------------------

def trend_detection(spark: SparkSession, tables: str) -> DataFrame:
    """Per current bar: short and long moving averages, fitted slope, and an up/down/flat trend."""
    return with_trend(stored_bars(spark, tables).select("symbol", "window_start", "avg_price"))


def price_anticipation(spark: SparkSession, tables: str) -> DataFrame:
    """Per current bar: the next bar's price anticipated from the last 12 bars, and its direction."""
    return with_forecast(stored_bars(spark, tables).select("symbol", "window_start", "avg_price"))

BAR_GAPS_SQL = f"""
WITH {CURRENT_BARS_SQL},
ordered AS (SELECT symbol, window_start,
                   lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS prev
            FROM current_bars)
SELECT symbol, prev + INTERVAL 5 SECOND AS gap_start, window_start AS gap_end,
       CAST((epoch_us(window_start) - epoch_us(prev)) // 5000000 - 1 AS BIGINT) AS missing_bars
FROM ordered WHERE prev IS NOT NULL AND window_start > prev + INTERVAL 5 SECOND
"""

TICK_LOOKBACK_SQL = f"""
WITH {CURRENT_TICKS_SQL}
SELECT symbol, "timestamp", price, volume FROM current_ticks
WHERE "timestamp" >= (SELECT max(written_at) FROM tick_rows) - INTERVAL 24 HOUR
"""

BAR_LOOKBACK_SQL = f"""
WITH {CURRENT_BARS_SQL}
SELECT symbol, window_start, avg_price, price_change, total_volume FROM current_bars
WHERE window_start >= (SELECT max(written_at) FROM bar_rows) - INTERVAL 24 HOUR
"""

# The selector over the default symbols, listed with their order.
SELECTOR_SQL = """
defaults(rank, symbol) AS (VALUES (1, 'IC MARKETS:1'), (2, 'BINANCE:BTCUSDT'), (3, 'AAPL')),
available AS (SELECT DISTINCT symbol FROM tick_rows WHERE symbol IS NOT NULL AND symbol <> ''),
preferred AS (
  SELECT CAST(row_number() OVER (ORDER BY rank) AS INTEGER) AS position, symbol
  FROM defaults WHERE symbol IN (SELECT symbol FROM available)),
others AS (
  SELECT CAST(row_number() OVER (ORDER BY symbol) AS INTEGER) AS position, symbol FROM available
  WHERE symbol NOT IN (SELECT symbol FROM defaults) AND symbol <> 'BINANCE'),
listed AS (
  SELECT position, symbol FROM preferred
  UNION ALL
  SELECT position + (SELECT count(*) FROM preferred), symbol FROM others
  WHERE (SELECT count(*) FROM preferred) < 3)
"""

PREFERRED_SYMBOLS_SQL = f"WITH {SELECTOR_SQL} SELECT position, symbol FROM preferred"

SYMBOL_LIST_SQL = f"WITH {SELECTOR_SQL} SELECT CAST(position AS INTEGER) AS position, symbol FROM listed"

DEFAULT_SYMBOL_SQL = f"WITH {SELECTOR_SQL} SELECT symbol FROM listed WHERE position = 1"

DASHBOARD_SNAPSHOT_SQL = f"""
WITH {SELECTOR_SQL}, {CURRENT_TICKS_SQL}, {CURRENT_BARS_SQL},
chosen AS (SELECT symbol FROM listed WHERE position = 1),
newest AS (SELECT * FROM current_bars WHERE symbol = (SELECT symbol FROM chosen)
           QUALIFY row_number() OVER (ORDER BY window_start DESC) = 1)
SELECT c.symbol,
       (SELECT count(*) FROM current_ticks t WHERE t.symbol = c.symbol) AS raw_rows,
       (SELECT count(*) FROM current_bars b WHERE b.symbol = c.symbol) AS bar_rows,
       CASE WHEN n.window_start IS NULL THEN NULL WHEN n.avg_price IS NULL THEN 'N/A'
            ELSE '$' || CAST(round_even(n.avg_price, 2) AS VARCHAR) END AS avg_label,
       CASE WHEN n.window_start IS NULL THEN NULL WHEN n.price_change IS NULL THEN 'N/A'
            ELSE CAST(round_even(n.price_change, 4) AS VARCHAR) END AS change_label,
       CASE WHEN n.window_start IS NULL THEN NULL WHEN n.price_change IS NULL THEN 'N/A'
            ELSE '$' || CAST(round_even(n.price_change, 4) AS VARCHAR) END AS change_dollar_label,
       CASE WHEN n.window_start IS NULL THEN NULL WHEN n.total_volume IS NULL THEN 'N/A'
            ELSE CAST(n.total_volume AS VARCHAR) END AS volume_label,
       strftime((SELECT max(written_at) FROM tick_rows) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS as_of_label
FROM chosen c LEFT JOIN newest n ON n.symbol = c.symbol
"""
