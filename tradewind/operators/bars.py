"""Per-symbol event-time bars.

Ticks are grouped by symbol and epoch-aligned tumbling window ``[start, end)``.
Each bar holds the plain mean of its non-null prices, the sum of volumes and the
price change (last minus first price by event time, then arrival order). The
same aggregation runs on batch and streaming frames.

The mean is computed from an exact decimal sum so that bars do not depend on
how ticks are partitioned or ordered; a floating-point sum would differ in the
last bits from run to run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewind.functions.timefns import width_ms

EXACT_SUM = "decimal(38,18)"


def exact_mean(x: Column) -> Column:
    """Mean of non-null doubles from an exact decimal sum; null when there are none.

    Values a decimal cannot hold (NaN, infinities, above 1e20), or a sum that
    overflows it, fall back to the floating-point mean.
    """
    exact = x.try_cast(EXACT_SUM)
    n = F.count(x)
    total = F.try_sum(exact)
    # What the cast leaves over below 1e-18, summed as exactly.
    rest = F.try_sum((x - exact.cast("double")).try_cast("decimal(38,38)"))
    by_decimal = (total.cast("double") + F.coalesce(rest.cast("double"), F.lit(0.0))) / n
    fits = (F.count(exact) == n) & total.isNotNull()
    return F.when(n == 0, F.lit(None).cast("double")).when(fits, by_decimal).otherwise(F.avg(x))


def exact_sum(x: Column) -> Column:
    """Order-independent sum of doubles (null when all are null)."""
    exact = x.try_cast(EXACT_SUM)
    total = F.try_sum(exact)
    fits = (F.count(exact) == F.count(x)) & (total.isNotNull() | (F.count(x) == 0))
    return F.when(fits, total.cast("double")).otherwise(F.sum(x))


def bar_measures(order: Sequence[str] = ("event_time", "record_time", "partition", "offset"),
                 volume_type: str = "bigint") -> list[Column]:
    """The aggregates of a bar: avg_price, total_volume, first_price, last_price."""
    seq = F.struct(*order)
    # A whole-number total that does not fit a bigint is null rather than an error.
    volume = exact_sum(F.col("volume")) if volume_type == "double" else F.try_sum("volume")
    return [exact_mean(F.col("price")).alias("avg_price"),
            volume.alias("total_volume"),
            F.min_by("price", seq).alias("first_price"),
            F.max_by("price", seq).alias("last_price")]


def price_change() -> Column:
    """Last minus first price, from the columns :func:`bar_measures` produces."""
    return (F.col("last_price") - F.col("first_price")).alias("price_change")


def window_start(event_time: Column, width: str) -> Column:
    """Start of the epoch-aligned window of ``width`` holding the event time."""
    micros = F.unix_micros(event_time)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width_ms(width) * 1000)))


def window_end(start: Column, width: str) -> Column:
    return F.timestamp_micros(F.unix_micros(start) + F.lit(width_ms(width) * 1000))


def bar_aggregates(ticks: DataFrame, width: str = "5 seconds",
                   order: Sequence[str] = ("event_time", "record_time", "partition", "offset"),
                   volume_type: str = "bigint") -> DataFrame:
    """Bars of valid ticks: symbol, window_start, window_end, avg_price, total_volume, price_change.

    ``order`` is the tick order that decides first and last price: event time,
    then arrival. The ticks need columns symbol, price, volume, event_time and
    the ``order`` columns. Works on a streaming frame (with a watermark on
    event_time) as well as a batch one.
    """
    measures = bar_measures(order, volume_type)
    if ticks.isStreaming:
        # A streaming aggregation must group by a window of the watermarked column.
        agg = ticks.groupBy("symbol", F.window("event_time", width).alias("window")).agg(*measures)
        return agg.select("symbol", F.col("window.start").alias("window_start"),
                          F.col("window.end").alias("window_end"), "avg_price", "total_volume", price_change())
    # Batch: group by the window start itself, so the result is hash-partitioned on
    # (symbol, window_start), the key other jobs join bars on.
    agg = (ticks.filter(F.col("event_time").isNotNull())
           .groupBy("symbol", window_start(F.col("event_time"), width).alias("window_start")).agg(*measures))
    return agg.select("symbol", "window_start", window_end(F.col("window_start"), width).alias("window_end"),
                      "avg_price", "total_volume", price_change())
