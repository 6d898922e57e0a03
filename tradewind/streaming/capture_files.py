"""Takes in the feed from capture files of bare frames, one per line.

Such lines carry no number, so each gets a lasting one: the name of its file and the
number of bytes before it there. Spark reads a large file in several parts at once, and
knows for each line which part it came from. The place of a line is the length of the
file's earlier parts and of the lines before it in its own; both are sums over lines, so
the numbers don't depend on how a file is split, on micro-batches or on restarts.

Lines end with a line feed. Empty lines and lines that are no JSON objects are kept and
marked; the latter are also written to a folder of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradewind.operators.frames import TRADE_TYPE, parse_frames
from tradewind.sources.keyed import write_batch
from tradewind.streaming.jobs import require_checkpoint, start_batches

LINE_COLUMNS = ["file", "line_start", "frame", "valid", "n_trades"]


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of capture files as they arrive, with the file and the part of it that each came from."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select(F.col("value").alias("frame"), F.col("_metadata.file_name").alias("file"),
                                      F.col("_metadata.file_block_start").alias("part"))


def with_line_starts(lines: DataFrame) -> DataFrame:
    """Adds ``line_start`` to the lines of whole files, straight as they were read."""
    sized = lines.withColumn("_row", F.monotonically_increasing_id()).withColumn("_bytes", F.octet_length("frame") + 1)
    before = Window.partitionBy("file", "part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum(F.octet_length("frame") + 1).alias("_size"))
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("file", "part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    placed = sized.withColumn("_before", F.coalesce(F.sum("_bytes").over(before), F.lit(0))).join(offsets, ["file", "part"])
    return placed.select("file", (F.col("_offset") + F.col("_before")).alias("line_start"), "frame")


def capture_file_ingest(lines: DataFrame, table: str, rejects: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Write each line with its place, whether it is a JSON object, and how many trades it holds; set others aside."""
    require_checkpoint(lines.sparkSession, checkpoint, [table])

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_frames(with_line_starts(batch), keep=["file", "line_start", "frame"])
        trades = F.when(F.col("type") == TRADE_TYPE, F.size("data"))
        write_batch(parsed.withColumn("n_trades", F.coalesce(trades, F.lit(0)).cast("bigint")).select(*LINE_COLUMNS), table, batch_id)
        written = batch.sparkSession.read.parquet(f"{table}/batch_id={batch_id}")
        write_batch(written.where("not valid").select("file", "line_start", "frame"), rejects, batch_id)

    return start_batches(lines, write, checkpoint, trigger, "capture_file_ingest")
