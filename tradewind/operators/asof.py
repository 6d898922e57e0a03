"""The entry in force at the time of each row, as when a catalogue changes while trading goes on.

For each symbol, rows and entries are dealt by time, so that a symbol with most of the
rows is worked on in many tasks. Within one stretch of time the latest entry so far is
carried forward; before the first one of the stretch, that of the last earlier stretch
with an entry holds. No row is compared with entries other than its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewind.operators.ordering import time_chunk

DAY_SECONDS = 86_400


def in_force(rows: DataFrame, entries: DataFrame, time: str, since: str, by: str = "symbol",
             stretch_seconds: int = DAY_SECONDS) -> DataFrame:
    """Adds ``entry``, the latest entry of the same ``by`` whose ``since`` is not after ``time``, null if there is none.

    Entries must be unique by (``by``, ``since``). Rows or entries without one of these values match nothing.
    """
    stretch = lambda column: time_chunk(column, stretch_seconds)
    changes = entries.where(F.col(by).isNotNull() & F.col(since).isNotNull()).select(
        F.col(by).alias("_by"), stretch(since).alias("_stretch"), F.col(since).alias("_at"), F.struct(*entries.columns).alias("entry"))
    dated = rows.select(F.col(by).alias("_by"), stretch(time).alias("_stretch"), F.col(time).alias("_at"),
                        F.struct(*rows.columns).alias("_row"))
    both = dated.withColumn("entry", F.lit(None).cast(changes.schema["entry"].dataType)).unionByName(
        changes.withColumn("_row", F.lit(None).cast(dated.schema["_row"].dataType)))
    # An entry holds from its very time on, so it comes before rows of that time.
    so_far = Window.partitionBy("_by", "_stretch").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    within = both.withColumn("entry", F.last("entry", ignorenulls=True).over(so_far)).where("_row is not null")
    last = changes.groupBy("_by", "_stretch").agg(F.max_by("entry", "_at").alias("last"))
    stretches = dated.select("_by", "_stretch").distinct().join(last, ["_by", "_stretch"], "full_outer")
    earlier = Window.partitionBy("_by").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    before = stretches.select("_by", "_stretch", F.last("last", ignorenulls=True).over(earlier).alias("before"))
    found = within.join(before, ["_by", "_stretch"], "left")
    return found.select("_row.*", F.coalesce("entry", "before").alias("entry"))
