"""Captured feed frames stored as JSON lines.

A capture process writes one JSON object per received frame, with the frame's
capture number, connection, capture time and raw text:
``{"frame_id": 7, "conn_id": 0, "received_at": "2026-03-02T00:00:01.5Z", "frame": "{...}"}``.
These readers give the same columns as the ``feed_frames`` table, in batch or
as a stream that picks up new capture files as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewind.schemas import FEED_FRAMES

JSON_LINE_OPTIONS = {"mode": "PERMISSIVE", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}


def read_captured_frames(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of captured frame files."""
    return spark.read.schema(FEED_FRAMES).options(**JSON_LINE_OPTIONS).json(path)


def stream_captured_frames(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of captured frame files; each new file joins the next micro-batch."""
    reader = spark.readStream.schema(FEED_FRAMES).options(**JSON_LINE_OPTIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)
