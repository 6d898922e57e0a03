"""Physical plans keep the properties the jobs rely on at scale."""

import re

from tests.conftest import data_dir
from tradewind.plans import ingest, store, topic


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def hash_exchanges(text: str) -> int:
    return len(re.findall(r"Exchange hashpartitioning", text))


def test_symbol_filter_reaches_the_scan(spark):
    text = plan(store.tick_history(spark, data_dir("sf0.01"), "T"))
    assert "EqualTo(symbol,T)" in text
    text = plan(store.bar_history(spark, data_dir("sf0.01"), "T"))
    assert "EqualTo(symbol,T)" in text


def test_scans_read_only_needed_columns(spark):
    text = plan(store.distinct_symbols(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<symbol:string>" in text
    text = plan(topic.bars(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<value:binary,partition:int,offset:bigint,timestamp:timestamp>" in text


def test_bars_shuffle_once_after_partial_aggregation(spark):
    text = plan(topic.bars(spark, data_dir("sf0.01")))
    assert hash_exchanges(text) == 1
    assert "partial_min_by" in text and "partial_max_by" in text


def test_reconciliation_joins_on_existing_partitioning(spark):
    text = plan(topic.bar_reconciliation(spark, data_dir("sf0.01")))
    assert hash_exchanges(text) == 2


def test_json_parsed_once_per_record(spark):
    text = plan(topic.decode_ticks(spark, data_dir("sf0.01")))
    assert text.count("from_json(") == 1
    text = plan(ingest.parse_frames(spark, data_dir("sf0.01")))
    # The frame, each trade in its list, and once more those few frames that may hold a string like a trade.
    assert text.count("from_json(") == 3


def test_only_hourly_maxima_use_a_single_partition(spark):
    lines = plan(topic.late_ticks(spark, data_dir("sf0.01"))).split("\n")
    single = [i for i, line in enumerate(lines) if "SinglePartition" in line]
    assert len(single) == 1
    above = "\n".join(lines[single[0] - 2: single[0]])
    assert "Window [max(_hmax" in above


def test_positions_never_partition_rows_by_symbol_alone(spark):
    text = plan(store.ticks_by_time(spark, data_dir("sf0.01")))
    windows = [line for line in text.split("\n") if "row_number()" in line]
    assert windows and all("_chunk" in line for line in windows)


def test_compaction_combines_before_the_shuffle(spark):
    text = plan(store.tick_history(spark, data_dir("sf0.01")))
    assert "partial_max(struct(written_at" in text
