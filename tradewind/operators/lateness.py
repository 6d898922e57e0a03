"""Which ticks a streaming watermark keeps out of the bars.

With one record per micro-batch, the watermark in force when a record arrives
is the greatest valid event time of all earlier records, minus the delay. A
tick is late when its window has already closed under that watermark.

The running maximum runs over the whole topic in arrival order. Rather than
one unpartitioned window over every record, records are bucketed by broker
second: small tables of per-second and per-hour maxima give each bucket the
maximum of all earlier buckets, and a window within the bucket adds the
earlier records of the same second.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.functions.timefns import width_ms, window_end_ms
from tradewind.operators.ticks import is_valid

WATERMARK_DELAY = "10 seconds"


def with_watermark_before(decoded: DataFrame, delay: str = WATERMARK_DELAY, bucket_seconds: int = 1) -> DataFrame:
    """Decoded records plus ``watermark_ms``: the watermark in force when each record arrived.

    The maximum over all earlier records is assembled from three levels:
    earlier records of the same broker second (a window per second), earlier
    seconds of the same hour (a window per hour over per-second maxima) and
    earlier hours (one small window over per-hour maxima, one row per hour of
    the topic's span).
    """
    recs = decoded.withColumn("_vt", F.when(is_valid(), F.unix_millis("event_time"))).withColumn(
        "_bucket", F.floor(F.unix_micros("record_time") / F.lit(bucket_seconds * 1_000_000)))
    seconds = (recs.groupBy("_bucket").agg(F.max("_vt").alias("_bmax"))
               .withColumn("_hour", F.floor(F.col("_bucket") * F.lit(bucket_seconds) / F.lit(3600))))
    hours = seconds.groupBy("_hour").agg(F.max("_bmax").alias("_hmax"))
    earlier_hours = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hour_prior = hours.select("_hour", F.max("_hmax").over(earlier_hours).alias("_hprior"))
    earlier_seconds = Window.partitionBy("_hour").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = (seconds.withColumn("_sprior", F.max("_bmax").over(earlier_seconds)).join(hour_prior, "_hour")
              .select("_bucket", F.greatest("_hprior", "_sprior").alias("_prior")))
    in_bucket = (Window.partitionBy("_bucket").orderBy("record_time", "partition", "offset")
                 .rowsBetween(Window.unboundedPreceding, -1))
    running = recs.withColumn("_earlier", F.max("_vt").over(in_bucket))
    joined = running.join(prefix, "_bucket")
    prior = F.greatest(F.col("_prior"), F.col("_earlier"))
    return (joined.withColumn("watermark_ms", prior - F.lit(width_ms(delay)))
            .drop("_vt", "_bucket", "_prior", "_earlier"))


def late_ticks(decoded: DataFrame, width: str = "5 seconds", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Valid ticks whose window had closed when they arrived.

    Columns: partition, offset, symbol, event_time, watermark, lag_ms.
    """
    marked = with_watermark_before(decoded, delay)
    event_ms = F.unix_millis("event_time")
    late = marked.filter(is_valid() & F.col("watermark_ms").isNotNull()
                         & (window_end_ms(event_ms, width) <= F.col("watermark_ms")))
    return late.select("partition", "offset", "symbol", "event_time",
                       F.timestamp_millis("watermark_ms").alias("watermark"),
                       (F.col("watermark_ms") - event_ms).alias("lag_ms"))


def late_counts(decoded: DataFrame, width: str = "5 seconds", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per symbol with late ticks: n_late, n_valid and the greatest lag in ms.

    Valid and late ticks are counted in the same pass over the marked records.
    """
    marked = with_watermark_before(decoded, delay).filter(is_valid())
    event_ms = F.unix_millis("event_time")
    late = F.col("watermark_ms").isNotNull() & (window_end_ms(event_ms, width) <= F.col("watermark_ms"))
    counts = marked.groupBy("symbol").agg(
        F.count_if(late).alias("n_late"), F.count(F.lit(1)).alias("n_valid"),
        F.max(F.when(late, F.col("watermark_ms") - event_ms)).alias("max_lag_ms"))
    return counts.filter(F.col("n_late") > 0).select("symbol", "n_late", "n_valid", "max_lag_ms")


def same_ms_collisions(valid: DataFrame) -> DataFrame:
    """(symbol, timestamp) pairs held by two or more valid ticks.

    n_ticks counts repeats; n_distinct counts distinct (price, volume) pairs,
    a null being a value; kept_price is the price of the last tick to arrive,
    the one the tick table keeps.
    """
    arrival = F.struct("record_time", "partition", "offset")
    agg = valid.groupBy("symbol", "timestamp").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count_distinct(F.struct("price", "volume")).alias("n_distinct"),
        F.max_by("price", arrival).alias("kept_price"))
    return agg.filter(F.col("n_ticks") >= 2)


def late_share(decoded: DataFrame, width: str = "5 seconds", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per symbol and UTC hour of trade time: valid ticks, late ticks and the late share.

    A high share says the watermark delay is too short for that symbol's feed.
    """
    event_ms = F.unix_millis("event_time")
    hour = F.timestamp_millis(event_ms - F.pmod(event_ms, F.lit(3_600_000)))
    marked = (with_watermark_before(decoded, delay).filter(is_valid() & F.col("event_time").isNotNull())
              .withColumn("hour", hour))
    late = F.col("watermark_ms").isNotNull() & (window_end_ms(event_ms, width) <= F.col("watermark_ms"))
    counts = marked.groupBy("symbol", "hour").agg(F.count(F.lit(1)).alias("n_valid"),
                                                  F.count_if(late).alias("n_late"))
    return counts.withColumn("late_share", F.col("n_late") / F.col("n_valid"))
