"""Replays a stored topic through the running streaming job, one micro-batch per UTC day.

Each day's records appear in the job's source folder at once, by renaming a
finished folder, while the job runs. It then works until every closed window is
out before the next day appears. The job can be stopped after any day and
started again from its checkpoints; its tables come out the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.plans.topic import bars_cte
from tradewind.schemas import TOPIC_RECORD
from tradewind.session import new_run_dir
from tradewind.sources.tables import read_table
from tradewind.streaming.jobs import read_bar_table, streaming_job


def _appear(spark: SparkSession, folder: str, name: str, source: str) -> None:
    """Moves one finished folder that this run wrote into the stream's source."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(f"{source}/{name}")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(target.getParent())
    if not fs.rename(hadoop.Path(f"{folder}/{name}"), target):
        raise OSError(f"could not move {name} into {source}")


def replay_days(spark: SparkSession, tables: str, stop_after: int | None = None) -> str:
    """Feeds ``tick_records`` day by day and returns the table folder that the job wrote.

    With ``stop_after`` the job is stopped once that many days are through and started again.
    Records without a broker time come first.
    """
    run = new_run_dir(spark, "replay")
    day = F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000))
    records = read_table(spark, tables, "tick_records").withColumn("day", F.coalesce(day, F.lit(-(1 << 40))))
    records.write.partitionBy("day").parquet(f"{run}/staged")
    days = [r.day for r in spark.read.parquet(f"{run}/staged").select("day").distinct().orderBy("day").collect()]
    source = f"{run}/source"

    def start():
        def stream() -> DataFrame:
            return spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(source)
        return streaming_job(stream, f"{run}/tables", f"{run}/checkpoints", trigger="0 seconds")

    queries = []
    try:
        for done, number in enumerate(days, start=1):
            _appear(spark, f"{run}/staged", f"day={number}", source)
            queries = queries or start()
            for query in queries:
                query.processAllAvailable()
            if done == stop_after:
                for query in queries:
                    query.stop()
                queries = []
    finally:
        for query in queries:
            query.stop()
    return f"{run}/tables"


def checkpoint_restart(spark: SparkSession, tables: str) -> DataFrame:
    """The bar table after replaying the topic with a stop and restart after its second day."""
    return read_bar_table(spark, replay_days(spark, tables, stop_after=2))


# The same bars in DuckDB: a tick counts unless its window had closed under the watermark of all earlier days.
_KEPT_SQL = """
days AS (
  SELECT epoch_ms(record_time) // 86400000 AS day, max("timestamp") AS latest FROM valid GROUP BY ALL),
watermarks AS (
  SELECT day, max(latest) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS watermark
  FROM days),
kept AS (
  SELECT valid.* FROM valid JOIN watermarks ON epoch_ms(record_time) // 86400000 = day
  WHERE watermark IS NULL OR "timestamp" - (("timestamp" % 5000) + 5000) % 5000 + 5000 > watermark)
"""

REPLAYED_BARS_SQL = f"""
WITH {bars_cte(5_000, _KEPT_SQL)}
SELECT * FROM bars
WHERE epoch_us(window_end) // 1000 <= (SELECT max("timestamp") FROM valid) - 10000
"""
