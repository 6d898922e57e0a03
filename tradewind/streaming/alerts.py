"""Price alerts: a bar whose mean price is far from that of the symbol's bar before it.

Bars reach this job as they close. Each micro-batch is written down first, as the bars'
symbol, start and price; its alerts and each symbol's last price so far are then worked out
from that and from the last prices of the micro-batch before. All three are folders per
micro-batch, so one that is repeated after a failure writes the same again, and a restart
goes on from the last prices it finds.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewind.operators.ordering import blocked, time_chunk
from tradewind.operators.rolling import BAR_CHUNK_SECONDS
from tradewind.schemas import PRICE
from tradewind.session import new_run_dir
from tradewind.sources.keyed import read_all, write_batch
from tradewind.sources.tables import batch_ids, stream_table
from tradewind.streaming.jobs import BAR_STREAM_SQL, start_batches, await_all, closed_bars, require_checkpoint

MIN_MOVE = 0.01
ALERT_COLUMNS = ["symbol", "window_start", "avg_price", "prev_start", "prev_price", "change_pct"]
ALERTS = ("symbol string, window_start timestamp, avg_price double, prev_start timestamp, prev_price double, "
          "change_pct double")


def price_jumps(bars: DataFrame, min_move: float = MIN_MOVE) -> DataFrame:
    """Bars that are at least ``min_move`` away from the symbol's bar before, with that bar's start and price.

    Prices are compared exactly, as decimals. Bars without a price, or with one that a stored price can't hold, are
    passed over.
    """
    share = Fraction(str(min_move))
    priced = bars.select("symbol", "window_start", "avg_price", F.col("avg_price").try_cast(PRICE).alias("exact")).where(
        "exact is not null")
    rows = blocked(priced, ["symbol"], ["window_start"], time_chunk("window_start", BAR_CHUNK_SECONDS), frame_rows=2)
    before = Window.partitionBy("symbol", "_block").orderBy("_pos")
    pairs = rows.withColumn("_before", F.lag(F.struct("window_start", "avg_price", "exact")).over(before)).where("not _halo")
    move, level = F.abs(F.col("exact") - F.col("_before.exact")), F.abs("_before.exact")
    whole = lambda n: F.expr(f"{n}BD")
    jumped = pairs.where((level > 0) & (move * whole(share.denominator) >= level * whole(share.numerator)))
    price, last = F.col("avg_price"), F.col("_before.avg_price")
    return jumped.select("symbol", "window_start", price, F.col("_before.window_start").alias("prev_start"),
                         last.alias("prev_price"), (100 * (price - last) / F.abs(last)).alias("change_pct"))


def price_alerts(records: DataFrame, alerts: str, state: str, checkpoint: str, min_move: float = MIN_MOVE,
                 trigger: str | None = None) -> StreamingQuery:
    """Write an alert to ``alerts`` as soon as a bar closes that is at least ``min_move`` away from the one before.

    ``state`` keeps the last price of every symbol. Alerts are given once and never change.
    """
    spark = records.sparkSession
    require_checkpoint(spark, checkpoint, [alerts, state])

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.where("avg_price is not null").select("symbol", "window_start", "avg_price"), f"{state}/bars", batch_id)
        bars = spark.read.parquet(f"{state}/bars/batch_id={batch_id}")
        earlier = [b for b in batch_ids(spark, f"{state}/last") if b < batch_id]
        both = bars
        if earlier:
            last = spark.read.parquet(f"{state}/last/batch_id={earlier[-1]}")
            moved = last.join(bars.select("symbol").distinct(), "symbol", "left_semi")
            write_batch(price_jumps(bars.unionByName(moved), min_move), alerts, batch_id)
            both = bars.unionByName(last)
        else:
            write_batch(price_jumps(bars, min_move), alerts, batch_id)
        newest = both.where(F.col("avg_price").try_cast(PRICE).isNotNull()).groupBy("symbol").agg(
            F.max(F.struct("window_start", "avg_price")).alias("b"))
        write_batch(newest.select("symbol", "b.*"), f"{state}/last", batch_id)

    return start_batches(closed_bars(records), write, checkpoint, trigger, "price_alerts")


def price_alerts_run(spark: SparkSession, tables: str) -> DataFrame:
    """Run the alerts over the whole topic as one micro-batch; return them."""
    run = new_run_dir(spark, "price_alerts")
    await_all(spark, [price_alerts(stream_table(spark, tables, "tick_records"), f"{run}/alerts", f"{run}/state",
                                   f"{run}/checkpoint")])
    if not batch_ids(spark, f"{run}/alerts"):
        return spark.createDataFrame([], ALERTS)
    return read_all(spark, f"{run}/alerts", ALERT_COLUMNS)


PRICE_ALERTS_SQL = f"""
WITH emitted AS ({BAR_STREAM_SQL}),
priced AS (
  SELECT symbol, window_start, avg_price, CAST(CAST(avg_price AS VARCHAR) AS DECIMAL(28,10)) AS exact
  FROM emitted WHERE avg_price IS NOT NULL),
pairs AS (
  SELECT *, lag(window_start) OVER w AS prev_start, lag(avg_price) OVER w AS prev_price, lag(exact) OVER w AS prev_exact
  FROM priced WINDOW w AS (PARTITION BY symbol ORDER BY window_start))
SELECT symbol, window_start, avg_price, prev_start, prev_price,
       100 * (avg_price - prev_price) / abs(prev_price) AS change_pct
FROM pairs WHERE prev_exact <> 0 AND abs(exact - prev_exact) * 100 >= abs(prev_exact)
"""
