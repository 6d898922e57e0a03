"""Chunked positions, blocked row frames and running totals against plain whole-group windows."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tradewind.operators.ordering import block_window, blocked, positions, prefix_chunk, running_total, time_chunk


@pytest.fixture(scope="module")
def rows(spark):
    """A hot symbol with many rows, a few small ones, null values, and gaps in time (made up)."""
    start = dt.datetime(2026, 1, 1)
    data = []
    for i in range(300):
        data.append(("HOT", start + dt.timedelta(seconds=7 * i + (i % 3)), None if i % 11 == 0 else float(i % 17)))
    for sym, n in (("a", 1), ("b", 2), ("c ", 9)):
        for i in range(n):
            data.append((sym, start + dt.timedelta(minutes=i * 13), float(i)))
    return spark.createDataFrame(data, "symbol string, ts timestamp, x double")


def test_positions_match_row_number(spark, rows):
    got = positions(rows, ["symbol"], ["ts"], time_chunk("ts", 60), name="pos")
    want = rows.withColumn("pos", F.row_number().over(Window.partitionBy("symbol").orderBy("ts")))
    assert sorted(got.collect()) == sorted(want.collect())
    desc = positions(rows, ["symbol"], ["ts"], time_chunk("ts", 60), name="pos", descending=True)
    want_desc = rows.withColumn("pos", F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("ts").desc())))
    assert sorted(desc.collect()) == sorted(want_desc.collect())


def test_global_positions_by_prefix(spark, rows):
    symbols = rows.select("symbol").distinct()
    got = positions(symbols, [], ["symbol"], prefix_chunk("symbol", 1), name="pos").collect()
    assert sorted((r.pos, r.symbol) for r in got) == list(enumerate(sorted(r.symbol for r in got), start=1))


@pytest.mark.parametrize("n, block", [(4, 7), (12, 11), (1, 5), (20, 64)])
def test_blocked_frames_equal_whole_group_frames(spark, rows, n, block):
    laid = blocked(rows, ["symbol"], ["ts"], time_chunk("ts", 300), n, block_rows=block)
    got = (laid.withColumn("s", F.sum("x").over(block_window(["symbol"], n)))
           .withColumn("c", F.count("x").over(block_window(["symbol"], n)))
           .filter(~F.col("_halo")).select("symbol", "ts", "x", "s", "c"))
    whole = Window.partitionBy("symbol").orderBy("ts").rowsBetween(1 - n, 0)
    want = rows.withColumn("s", F.sum("x").over(whole)).withColumn("c", F.count("x").over(whole))
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_total_equals_whole_group_sum(spark, rows):
    got = running_total(rows, ["symbol"], ["ts"], time_chunk("ts", 120), "x", "run")
    whole = Window.partitionBy("symbol").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    want = rows.withColumn("run", F.sum("x").over(whole))
    assert sorted(got.collect()) == sorted(want.collect())
