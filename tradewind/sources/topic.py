"""The tick topic as a source and a sink.

On a cluster the topic is Kafka, read with Spark's Kafka source; offline it is
a table of records with the same columns (``tick_records``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_tick_records(spark: SparkSession, servers: str, topic: str,
                       starting_offsets: str = "earliest", min_partitions: int | None = None) -> DataFrame:
    """Subscribe to the tick topic; rows have the topic-record columns.

    The default starts from the earliest offset: a query that lost its
    checkpoint must not skip the gap by starting at the latest one.
    ``min_partitions`` splits topic partitions into more Spark tasks, so a
    topic with few partitions still decodes on every core.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load()


def kafka_publish(messages: DataFrame, servers: str, topic: str, checkpoint: str | None = None):
    """Publish ``key``/``value`` rows to Kafka, keyed by symbol so a symbol's ticks stay in order.

    Batch frames are written once; streaming frames start a query that needs a checkpoint.
    """
    out = messages.select(F.col("symbol").cast("binary").alias("key"),
                          F.col("message").cast("binary").alias("value"))
    if out.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming publish needs a checkpoint location")
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
