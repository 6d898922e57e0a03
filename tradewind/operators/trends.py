"""Trend detection and next-bar anticipation from a symbol's recent bars.

Both fit a least-squares line to the last ``n`` bar prices of a symbol, with
the bar's place in the sequence as x (bars are counted as rows, not time).
The fit needs only windowed sums (count, sum x, sum y, sum xy, sum x^2), so it
runs as ordinary window aggregates with no Python. x is the bar's place within
its block of positions, which keeps the sums small however long the history is.

Bar prices often move like a random walk, where no fit of past bars tells the
next one better than the current price does. So each symbol's share of right
calls so far stands beside every anticipated direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.ordering import BLOCK_ROWS, block_window, blocked, time_chunk

SHORT_BARS = 5
LONG_BARS = 20
SLOPE_BARS = 12
# A slope of at least this fraction of the price per bar counts as a trend.
TREND_THRESHOLD = 0.0005


def _fit(n: int) -> tuple[Column, Column, Column]:
    """(count, slope, intercept at the current bar) of the line through the last ``n`` prices."""
    frame = block_window(["symbol"], n)
    x = F.col("_i").cast("double")
    y = F.col("_y")
    present = y.isNotNull()
    k = F.count(y).over(frame)
    sx = F.sum(F.when(present, x)).over(frame)
    sy = F.sum(y).over(frame)
    sxy = F.sum(x * y).over(frame)
    sxx = F.sum(F.when(present, x * x)).over(frame)
    cur = F.col("_i").cast("double")
    # Shift x so the current bar is at 0: sums of (x - cur).
    sx0 = sx - k * cur
    sxy0 = sxy - cur * sy
    sxx0 = sxx - 2 * cur * sx + k * cur * cur
    denom = k * sxx0 - sx0 * sx0
    slope = F.when((k >= 2) & (denom != 0), (k * sxy0 - sx0 * sy) / denom)
    intercept = F.when(k >= 1, (sy - F.coalesce(slope, F.lit(0.0)) * sx0) / k)
    return k, slope, intercept


# Bars of one symbol per chunk when numbering them.
BAR_CHUNK_SECONDS = 86_400


def _indexed(bars: DataFrame, frame_rows: int) -> DataFrame:
    """Bars laid out in position blocks (with halo rows) for windows over ``frame_rows`` rows."""
    laid = blocked(bars, ["symbol"], ["window_start"], time_chunk("window_start", BAR_CHUNK_SECONDS), frame_rows)
    return laid.withColumn("_i", F.col("_pos") - F.col("_block") * BLOCK_ROWS).withColumn("_y", F.col("avg_price").cast("double"))


def with_trend(bars: DataFrame, short: int = SHORT_BARS, long: int = LONG_BARS, n: int = SLOPE_BARS,
               threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Per bar: short and long moving averages, the fitted slope and a trend label.

    ``up`` when the slope is at least ``threshold`` of the price per bar and the
    short average is above the long one; ``down`` for the mirror case; ``flat``
    otherwise (also while fewer than two prices are known).
    """
    df = _indexed(bars, max(short, long, n))
    _, slope, _ = _fit(n)
    df = df.select("symbol", "window_start", "_y", "_halo",
                   F.avg("_y").over(block_window(["symbol"], short)).alias("sma_short"),
                   F.avg("_y").over(block_window(["symbol"], long)).alias("sma_long"),
                   slope.alias("slope")).filter(~F.col("_halo"))
    rel = F.try_divide(F.col("slope"), F.abs(F.col("sma_long")))
    trend = (F.when((rel >= threshold) & (F.col("sma_short") > F.col("sma_long")), F.lit("up"))
             .when((rel <= -threshold) & (F.col("sma_short") < F.col("sma_long")), F.lit("down"))
             .otherwise(F.lit("flat")))
    return df.select("symbol", "window_start", F.col("_y").alias("avg_price"), "sma_short", "sma_long",
                     "slope", trend.alias("trend"))


def with_forecast(bars: DataFrame, n: int = SLOPE_BARS, threshold: float = TREND_THRESHOLD) -> DataFrame:
    """Per bar: the price the fitted line gives for the next bar, the expected direction and how far to trust it.

    ``hit_rate`` is the share of the symbol's ``up`` and ``down`` calls so far after which the next bar moved that
    way, up to this bar; null when there were none. At 0.5 and below they are worth no more than a coin.
    """
    df = _indexed(bars, n + 1)
    k, slope, intercept = _fit(n)
    predicted = intercept + F.coalesce(slope, F.lit(0.0))
    df = df.select("symbol", "window_start", "_halo", "_block", "_pos", F.col("_y").alias("avg_price"), k.alias("n_bars"),
                   slope.alias("slope"), predicted.alias("predicted_next"))
    change = F.col("predicted_next") - F.col("avg_price")
    rel = F.try_divide(change, F.abs(F.col("avg_price")))
    direction = (F.when(rel >= threshold, F.lit("up")).when(rel <= -threshold, F.lit("down"))
                 .when(change.isNotNull(), F.lit("flat")))
    df = df.withColumn("expected_change", change).withColumn("direction", direction)
    before = Window.partitionBy("symbol", "_block").orderBy("_pos")
    called, moved = F.lag("direction").over(before), F.col("avg_price") - F.lag("avg_price").over(before)
    hit = F.when(called == "up", moved > 0).when(called == "down", moved < 0)
    df = df.withColumn("_hit", hit.cast("int")).filter(~F.col("_halo"))
    so_far = before.rowsBetween(Window.unboundedPreceding, 0)
    df = df.withColumn("_hits", F.sum("_hit").over(so_far)).withColumn("_calls", F.count("_hit").over(so_far))
    blocks = df.groupBy("symbol", "_block").agg(F.sum("_hit").alias("h"), F.count("_hit").alias("c"))
    earlier = Window.partitionBy("symbol").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = blocks.select("symbol", "_block", F.sum("h").over(earlier).alias("h"), F.sum("c").over(earlier).alias("c"))
    none = F.lit(0)
    rate = F.try_divide(F.coalesce("h", none) + F.coalesce("_hits", none), F.coalesce("c", none) + F.col("_calls"))
    return (df.join(sums, ["symbol", "_block"]).withColumn("hit_rate", rate)
            .drop("_halo", "_block", "_pos", "_hit", "_hits", "_calls", "h", "c"))
