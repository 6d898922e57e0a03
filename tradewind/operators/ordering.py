"""Positions within ordered groups, without sending a whole group to one task.

``row_number() OVER (PARTITION BY symbol ORDER BY ...)`` puts all of a symbol's
rows in one task, which does not scale when one symbol carries a large share
of the trades. Here each row also gets a *chunk*: a value that orders like the
row order (a time bucket, or a prefix of a string key). Rows are numbered
within (group, chunk) windows, a small table counts rows per (group, chunk),
and a running sum over that table gives each chunk the number of rows of its
group in earlier chunks. A row's position is that offset plus its number
within the chunk. The result is deterministic and a hot group spreads over as
many tasks as it has chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_chunk(col: str, chunk_seconds: int) -> Column:
    """Epoch-aligned bucket number of a timestamp column (orders like the timestamp)."""
    return F.floor(F.unix_micros(F.col(col)) / F.lit(chunk_seconds * 1_000_000))


def prefix_chunk(col: str, chars: int = 2) -> Column:
    """Leading characters of a string (orders like the string in byte order)."""
    return F.substring(F.col(col), 1, chars)


def _ordered(name: str, descending: bool) -> Column:
    return F.col(name).desc() if descending else F.col(name).asc()


def positions(df: DataFrame, group: Sequence[str], order: Sequence[str], chunk: Column,
              name: str = "pos", descending: bool = False) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group by ``order`` (descending if asked).

    ``chunk`` must be non-decreasing in ``order`` within a group, and ``order``
    unique within a group; group and chunk values must not be null. ``group``
    may be empty for one global numbering.
    """
    chunked = df.withColumn("_chunk", chunk)
    counts = chunked.groupBy(*group, "_chunk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = (Window.partitionBy(*group).orderBy(_ordered("_chunk", descending))
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group, "_chunk", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    local = Window.partitionBy(*group, "_chunk").orderBy(*[_ordered(o, descending) for o in order])
    numbered = chunked.withColumn("_local", F.row_number().over(local))
    # Plain equality keeps the join on the (group, chunk) partitioning the window
    # already produced, so only the small offsets table is shuffled.
    joined = numbered.join(offsets, [*group, "_chunk"], "inner")
    return (joined.withColumn(name, F.col("_before") + F.col("_local"))
            .drop("_chunk", "_local", "_before"))


BLOCK_ROWS = 4096


def blocked(df: DataFrame, group: Sequence[str], order: Sequence[str], chunk: Column, frame_rows: int,
            block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Rows laid out for row-frame windows over at most ``frame_rows`` rows, in bounded partitions.

    Adds ``_pos`` (position within the group), ``_block`` (``_pos`` in blocks
    of ``block_rows``) and ``_halo``. The last ``frame_rows - 1`` rows of each
    block appear a second time, as halo rows of the next block, so a window
    ``PARTITION BY group, _block ORDER BY _pos ROWS BETWEEN frame_rows - 1
    PRECEDING AND CURRENT ROW`` sees exactly the rows it would see over the
    whole group. Drop the halo rows after computing the window.
    """
    if frame_rows - 1 > block_rows:
        raise ValueError("block_rows must be at least frame_rows - 1")
    pos = positions(df, group, order, chunk, name="_pos")
    index = F.col("_pos") - 1
    in_tail = F.pmod(index, F.lit(block_rows)) >= F.lit(block_rows - (frame_rows - 1))
    shifts = F.when(in_tail & F.lit(frame_rows > 1), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    out = pos.select("*", F.explode(shifts).alias("_shift"))
    return (out.withColumn("_block", F.floor(index / F.lit(block_rows)) + F.col("_shift"))
            .withColumn("_halo", F.col("_shift") == 1).drop("_shift"))


def block_window(group: Sequence[str], frame_rows: int) -> Window:
    """The window over the last ``frame_rows`` rows for frames laid out by :func:`blocked`."""
    return Window.partitionBy(*group, "_block").orderBy("_pos").rowsBetween(1 - frame_rows, 0)


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[str], chunk: Column, value: str,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to this one (nulls skipped;
    null until the first non-null), without putting a whole group in one task."""
    chunked = df.withColumn("_chunk", chunk)
    # Sums that overflow become null instead of failing the job.
    sums = chunked.groupBy(*group, "_chunk").agg(F.try_sum(value).alias("_s"))
    earlier = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*group, "_chunk", F.try_sum("_s").over(earlier).alias("_before"))
    local = (Window.partitionBy(*group, "_chunk").orderBy(*[F.col(o) for o in order])
             .rowsBetween(Window.unboundedPreceding, 0))
    running = chunked.withColumn("_run", F.try_sum(value).over(local))
    joined = running.join(offsets, [*group, "_chunk"], "inner")
    total = (F.when(F.col("_before").isNull() & F.col("_run").isNull(), F.lit(None))
             .otherwise(F.try_add(F.coalesce("_before", F.lit(0)), F.coalesce("_run", F.lit(0)))))
    return joined.withColumn(name, total.cast(df.schema[value].dataType)).drop("_chunk", "_run", "_before")
