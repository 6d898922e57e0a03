"""Rolling statistics over a symbol's bars in time order.

A symbol's bars grow with its history, so they are never ordered in one
window partition: moving averages run over fixed-size blocks of positions
with a halo of the previous block's last rows, and running totals add
per-chunk offsets (see :mod:`tradewind.operators.ordering`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import Window

from tradewind.operators.ordering import block_window, blocked, running_total, time_chunk

MOVING_AVERAGE_BARS = 12
# Bars are at most one per 5 seconds; a day of them is at most 17,280 rows.
BAR_CHUNK_SECONDS = 86_400


def with_moving_average(bars: DataFrame, n: int = MOVING_AVERAGE_BARS, value: str = "avg_price",
                        name: str = "moving_avg") -> DataFrame:
    """Mean of the non-null ``value`` over the symbol's last ``n`` bars, this one included."""
    laid = blocked(bars, ["symbol"], ["window_start"], time_chunk("window_start", BAR_CHUNK_SECONDS), n)
    last_n = block_window(["symbol"], n)
    exact = F.col(value).try_cast("decimal(38,18)")
    mean = F.try_sum(exact).over(last_n).cast("double") / F.count(exact).over(last_n)
    out = laid.withColumn(name, mean.cast("double")).filter(~F.col("_halo"))
    return out.select(*bars.columns, name)


def with_cumulative_volume(bars: DataFrame, value: str = "total_volume", name: str = "cum_volume") -> DataFrame:
    """Running sum of volume over the symbol's bars so far; null until the first non-null."""
    out = running_total(bars, ["symbol"], ["window_start"], time_chunk("window_start", BAR_CHUNK_SECONDS),
                        value, name)
    return out.select(*bars.columns, name)


def bar_gaps(bars: DataFrame, width_seconds: int = 5) -> DataFrame:
    """Runs of missing windows between a symbol's consecutive bars.

    One row per bar that does not directly follow the previous one: the gap
    runs from the previous bar's end to this bar's start and holds
    ``missing_bars`` empty windows.
    """
    laid = blocked(bars.select("symbol", "window_start"), ["symbol"], ["window_start"],
                   time_chunk("window_start", BAR_CHUNK_SECONDS), 2)
    previous = F.lag("window_start").over(Window.partitionBy("symbol", "_block").orderBy("_pos"))
    with_prev = laid.withColumn("_prev", previous).filter(~F.col("_halo") & F.col("_prev").isNotNull())
    gap_start = F.timestamp_micros(F.unix_micros("_prev") + F.lit(width_seconds * 1_000_000))
    missing = (F.unix_micros("window_start") - F.unix_micros("_prev")) / F.lit(width_seconds * 1_000_000) - 1
    return (with_prev.select("symbol", gap_start.alias("gap_start"), F.col("window_start").alias("gap_end"),
                             missing.cast("bigint").alias("missing_bars"))
            .filter(F.col("missing_bars") > 0))
