"""Read queries behind the dashboard, over current tick and bar rows.

All of them are filters, projections and small aggregations that the optimizer
pushes toward the scan: a symbol predicate reaches the Parquet reader, and
latest-row queries keep only the top row per symbol on both sides of the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.labels import metric_labels


def for_symbol(df: DataFrame, symbol: str | None) -> DataFrame:
    """Rows of one symbol (byte-for-byte match), or all rows when ``symbol`` is None."""
    return df if symbol is None else df.filter(F.col("symbol") == F.lit(symbol))


def since(df: DataFrame, time_col: str, cutoff: Column | None) -> DataFrame:
    """Rows at or after the cutoff (inclusive, no upper bound); all rows when there is none."""
    return df if cutoff is None else df.filter(F.col(time_col) >= cutoff)


def latest_per_symbol(df: DataFrame, time_col: str) -> DataFrame:
    """Each symbol's row with the greatest ``time_col`` (unique per symbol)."""
    newest = Window.partitionBy("symbol").orderBy(F.col(time_col).desc())
    return df.withColumn("_rn", F.row_number().over(newest)).filter(F.col("_rn") == 1).drop("_rn")


def nonempty_symbols(df: DataFrame) -> DataFrame:
    """Distinct symbols, dropping null and empty ones."""
    return (df.select("symbol").filter(F.col("symbol").isNotNull() & (F.col("symbol") != F.lit("")))
            .distinct())


def long_series(df: DataFrame, time_col: str, metrics: list[str]) -> DataFrame:
    """Unpivot metric columns to (symbol, time, metric, value) rows; nulls stay as rows."""
    values = df.select("symbol", F.col(time_col).alias("time"),
                       *[F.col(m).cast("double").alias(m) for m in metrics])
    return values.unpivot(["symbol", "time"], metrics, "metric", "value")


def key_metrics(latest: DataFrame) -> DataFrame:
    """Display labels of each symbol's latest bar, given those bars."""
    return latest.select("symbol", "window_start",
                         *metric_labels(F.col("avg_price"), F.col("price_change"), F.col("total_volume")))


def range_counts(ticks: DataFrame, bars: DataFrame, cutoff: Column | None) -> DataFrame:
    """Per symbol, current ticks and bars at or after the cutoff, and whether there are no ticks."""
    tagged = (since(ticks, "timestamp", cutoff).select("symbol", F.lit(True).alias("is_tick"))
              .unionByName(since(bars, "window_start", cutoff).select("symbol", F.lit(False).alias("is_tick"))))
    counts = tagged.groupBy("symbol").agg(F.count_if(F.col("is_tick")).alias("raw_rows"),
                                          F.count_if(~F.col("is_tick")).alias("bar_rows"))
    return counts.withColumn("is_empty", F.col("raw_rows") == 0)


def symbol_overview(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Per symbol with current ticks: their number, the last trade, the number of bars and the newest bar's labels."""
    traded = ticks.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("raw_rows"), F.max("timestamp").alias("last_trade"),
        F.max_by("price", "timestamp").alias("last_price"))
    newest = F.max(F.struct("window_start", "avg_price", "price_change", "total_volume")).alias("b")
    barred = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("bar_rows"), newest)
    labels = metric_labels(F.col("b.avg_price"), F.col("b.price_change"), F.col("b.total_volume"))
    shown = barred.select("symbol", "bar_rows", "b.window_start", labels[0], labels[1], labels[3])
    return traded.join(shown, "symbol", "left").select(
        "symbol", "raw_rows", F.coalesce("bar_rows", F.lit(0)).alias("bar_rows"), "last_trade", "last_price", "window_start",
        "avg_label", "change_label", "volume_label")
