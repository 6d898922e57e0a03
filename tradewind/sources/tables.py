"""Reading the market tables from a folder of Parquet tables.

A table folder holds one ``<name>.parquet`` per table (a file or a folder of
part files). Every read uses the table's explicit schema, and callers pass the
columns they need so the scan reads only those.

Tables that streams write to hold one folder per micro-batch. Once some of those
were merged (see ``versions``), a read takes the merged rows and the later
micro-batches.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradewind.schemas import TABLE_SCHEMAS
from tradewind.session import new_run_dir

VERSIONS = "_versions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def file_system(spark: SparkSession, path: str):
    """The cluster file system that holds a path, and the path in its terms."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path on the cluster file system is a folder."""
    fs, hpath = file_system(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, none if there is no such folder."""
    fs, hpath = file_system(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if is_directory(spark, folder) else []


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Micro-batches that a table holds folders of, in order."""
    return sorted(int(n.removeprefix("batch_id=")) for n in names_in(spark, table) if n.startswith("batch_id="))


def latest_version(spark: SparkSession, table: str) -> dict:
    """What the last merge left: its ``number``, the last micro-``batch`` in it, and the folder of each of its ``days``."""
    numbers = [int(n) for n in names_in(spark, f"{table}/{VERSIONS}") if n.isdigit()]
    if not numbers:
        return {"number": 0, "batch": -1, "days": {}}
    fs, hpath = file_system(spark, f"{table}/{VERSIONS}/{max(numbers)}")
    stream = fs.open(hpath)
    try:
        text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return json.loads(text)


def current_paths(spark: SparkSession, table: str) -> list[str]:
    """The folders to read a table from."""
    version = latest_version(spark, table)
    if not version["number"]:
        return [table]
    later = [f"{table}/batch_id={b}" for b in batch_ids(spark, table) if b > version["batch"]]
    return [f"{table}/{folder}" for folder in version["days"].values()] + later


def read_table(spark: SparkSession, folder: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Batch read of one table with its declared schema, optionally projected."""
    paths = current_paths(spark, table_path(folder, name))
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return df.select(*columns) if columns else df


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one table: new part files become new micro-batches.

    A table stored as a single file is streamed from its folder with a file
    name filter, so sibling tables are not picked up.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder.rstrip("/"))


def written_once(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and read it back, for steps that use it more than once."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
