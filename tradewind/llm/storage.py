"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradewind.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once and reads it back, so that later steps neither repeat its work nor depend on an executor."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
