"""Keyed tables stored as a log of writes, reduced to their current rows.

The stored tables keep every write. The current row of a key is the write that
wins under the table's order (latest write time first, then a fixed tie-break
on the values, nulls lowest). Reduction is an aggregation of ``max`` over a
struct of (order, values): Spark compares structs field by field with nulls
lowest, which is exactly the tie-break, and the partial aggregation collapses
repeated writes of a hot key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TICK_KEY = ("symbol", "timestamp")
# A row's place on the topic decides between writes of the same time; rows that did not come from there have none.
TICK_ORDER = ("written_at", "partition", "offset", "price", "volume")

BAR_KEY = ("symbol", "window_start")
BAR_ORDER = ("written_at", "price_change", "avg_price", "total_volume", "window_end")

CATALOGUE_KEY = ("symbol",)
CATALOGUE_ORDER = ("updated_at", "status", "name", "market", "currency")


def last_write_wins(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row greatest by ``order`` (nulls lowest). Columns: keys then order."""
    winner = F.max(F.struct(*order)).alias("_w")
    return rows.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order])


def current_ticks(tick_rows: DataFrame) -> DataFrame:
    """The stored tick table's current rows: symbol, timestamp, price, volume, written_at."""
    cur = last_write_wins(tick_rows, TICK_KEY, TICK_ORDER)
    return cur.select("symbol", "timestamp", "price", "volume", "written_at")


def latest_ticks(tick_rows: DataFrame) -> DataFrame:
    """Each symbol's most recent current tick, straight from the writes in one aggregation."""
    newest = last_write_wins(tick_rows, ["symbol"], ["timestamp", *TICK_ORDER])
    return newest.select("symbol", "timestamp", "price", "volume")


def latest_bars(bar_rows: DataFrame) -> DataFrame:
    """Each symbol's newest current bar, straight from the writes in one aggregation."""
    newest = last_write_wins(bar_rows, ["symbol"], ["window_start", *BAR_ORDER])
    return newest.select("symbol", "window_start", "window_end", "avg_price", "total_volume", "price_change")


def current_bars(bar_rows: DataFrame) -> DataFrame:
    """The stored bar table's current rows, in table column order."""
    cur = last_write_wins(bar_rows, BAR_KEY, BAR_ORDER)
    return cur.select("symbol", "window_start", "window_end", "avg_price", "total_volume",
                      "price_change", "written_at")


def current_catalogue(instruments: DataFrame) -> DataFrame:
    """One catalogue row per symbol: the latest published entry."""
    cur = last_write_wins(instruments, CATALOGUE_KEY, CATALOGUE_ORDER)
    return cur.select("symbol", "name", "market", "currency", "status", "updated_at")


def write_clustered(df: DataFrame, path: str, cluster: Sequence[str], mode: str = "errorifexists") -> None:
    """Write a table range-partitioned and sorted on ``cluster``.

    Each file then covers a narrow key range, so Parquet min/max statistics let
    a reader skip files and row groups for a symbol or time predicate. Range
    partitioning also splits a hot symbol across many files by its later keys.
    """
    (df.repartitionByRange(*cluster).sortWithinPartitions(*cluster)
       .write.mode(mode).parquet(path))
