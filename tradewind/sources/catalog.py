"""The stored tables as named tables of a Spark catalog, for those who query them in SQL.

Both tables hold one row per key and are partitioned by the UTC day of their time. A load
replaces rows by key and writes only the days it touches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.operators.compaction import BAR_KEY, TICK_KEY

TICK_TABLE, BAR_TABLE = "raw_financial_data", "aggregated_financial_data"
COLUMNS = {
    TICK_TABLE: "symbol string, `timestamp` timestamp, price decimal(28,10), volume bigint, written_at timestamp",
    BAR_TABLE: "symbol string, window_start timestamp, window_end timestamp, avg_price decimal(28,10), total_volume bigint, "
               "price_change decimal(28,10), written_at timestamp",
}
KEYS = {TICK_TABLE: TICK_KEY, BAR_TABLE: BAR_KEY}


def create_tables(spark: SparkSession, namespace: str, location: str | None = None) -> list[str]:
    """Create ``namespace`` and its two stored tables if absent; returns their qualified names.

    With ``location``, the namespace and its tables live there (tables in
    ``<location>/<table>``); otherwise in the warehouse.
    """
    where_db = f" LOCATION '{location.rstrip('/')}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where_db}")
    for table, columns in COLUMNS.items():
        where = f" LOCATION '{location.rstrip('/')}/{table}'" if location else ""
        # A load reads the days that it replaces, which takes partitions overwritten one by one.
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` ({columns}, day date) USING parquet "
                  f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (day){where}")
    return [f"{namespace}.{table}" for table in COLUMNS]


def utc_day(time: str) -> F.Column:
    """The UTC day of a timestamp column, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def load_rows(rows: DataFrame, namespace: str, table: str, keys: Sequence[str] | None = None) -> None:
    """Puts rows into a named table: those on an existing key replace it, all others stay. Keys must not repeat in ``rows``."""
    spark, keys = rows.sparkSession, list(keys or KEYS[table])
    stored = spark.read.table(f"{namespace}.{table}")
    new = rows.withColumn("day", utc_day(keys[-1])).select(*stored.columns)
    days = [r.day for r in new.select("day").distinct().collect()]
    kept = stored.where(F.col("day").isin(days)).join(new.select(*keys), keys, "left_anti")
    both = new.unionByName(kept).repartitionByRange("day", *keys).sortWithinPartitions("day", *keys)
    both.write.insertInto(f"{namespace}.{table}", overwrite=True)


def rows_per_day(spark: SparkSession, namespace: str) -> DataFrame:
    """What both named tables hold: rows, symbols and first and last time per table and UTC day."""
    def summary(table: str) -> DataFrame:
        time = KEYS[table][-1]
        return spark.read.table(f"{namespace}.{table}").groupBy("day").agg(
            F.count(F.lit(1)).alias("n_rows"), F.count_distinct("symbol").alias("n_symbols"),
            F.min(time).alias("first_time"), F.max(time).alias("last_time")).select(F.lit(table).alias("table_name"), "*")
    return summary(TICK_TABLE).unionByName(summary(BAR_TABLE))
