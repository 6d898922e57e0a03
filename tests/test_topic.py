"""Topic decoding, quarantine and bars against DuckDB statements of the same rules."""

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tradewind.plans import topic

SETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("job, sql", [
    (topic.bars, topic.BARS_SQL),
    (topic.bars_hourly, topic.BARS_HOURLY_SQL),
    (topic.bars_daily, topic.BARS_DAILY_SQL),
])
def test_bars_match_duckdb_sql(spark, name, job, sql):
    folder = data_dir(name)
    assert_same_rows(job(spark, folder), duck(folder, sql), key=2)


@pytest.mark.parametrize("name", SETS)
def test_decode_ticks(spark, name):
    folder = data_dir(name)
    assert_same_rows(topic.decode_ticks(spark, folder), duck(folder, topic.DECODE_TICKS_SQL), key=2)


@pytest.mark.parametrize("name", SETS)
def test_rejected_ticks(spark, name):
    folder = data_dir(name)
    assert_same_rows(topic.rejected_ticks(spark, folder), duck(folder, topic.REJECTED_TICKS_SQL), key=2)


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("job, sql, key", [
    (topic.late_ticks, topic.LATE_TICKS_SQL, 2),
    (topic.same_ms_collisions, topic.SAME_MS_COLLISIONS_SQL, 2),
    (topic.uncatalogued_symbols, topic.UNCATALOGUED_SYMBOLS_SQL, 1),
    (topic.bar_reconciliation, topic.BAR_RECONCILIATION_SQL, 2),
])
def test_checks_match_duckdb_sql(spark, name, job, sql, key):
    folder = data_dir(name)
    assert_same_rows(job(spark, folder), duck(folder, sql), key=key)


def test_approx_distinct_within_tolerance(spark):
    folder = data_dir("sf0.01")
    exact = duck(folder, "WITH " + topic.DECODED_TICKS_SQL + """
        SELECT CAST(make_timestamp("timestamp" * 1000) AS DATE) AS day, count(DISTINCT symbol) AS n,
               count(*) AS t FROM valid GROUP BY 1""")
    want = {r.day: (r.n, r.t) for r in exact.itertuples()}
    got = {r.day: (r.n_symbols, r.n_ticks) for r in topic.approx_distinct_symbols(spark, folder).collect()}
    assert set(got) == set(want.keys()) or {str(k) for k in got} == {str(k)[:10] for k in want}
    by_day = {str(k)[:10]: v for k, v in want.items()}
    for day, (n, t) in got.items():
        en, et = by_day[str(day)]
        assert t == et and abs(n - en) <= 0.05 * en


def test_late_counts_agree_with_late_ticks(spark):
    folder = data_dir("odd")
    late = topic.late_ticks(spark, folder).groupBy("symbol").count()
    counts = topic.late_tick_counts(spark, folder)
    assert {(r.symbol, r["count"]) for r in late.collect()} == {(r.symbol, r.n_late) for r in counts.collect()}
    assert all(r.n_valid >= r.n_late and r.max_lag_ms >= 0 for r in counts.collect())


def test_bars_with_catalogue_keeps_every_bar(spark):
    folder = data_dir("odd")
    assert topic.bars_with_catalogue(spark, folder).count() == topic.bars(spark, folder).count()


def test_reconciliation_statuses(spark):
    folder = data_dir("sf0.01")
    rows = topic.bar_reconciliation(spark, folder).groupBy("status").count().collect()
    assert {r.status for r in rows} <= {"missing", "extra", "mismatch"}


def test_late_share_agrees_with_late_ticks(spark):
    folder = data_dir("odd")
    share = topic.late_tick_share(spark, folder)
    totals = share.groupBy("symbol").agg({"n_late": "sum", "n_valid": "sum"}).collect()
    late = {r.symbol: r.n_late for r in topic.late_tick_counts(spark, folder).collect()}
    for r in totals:
        assert r["sum(n_late)"] == late.get(r.symbol, 0)
    assert all(0 <= r.late_share <= 1 for r in share.collect())


@pytest.mark.parametrize("parts, seed", [(1, 1), (7, 2), (13, 3)])
def test_bars_do_not_depend_on_partitioning_or_order(spark, parts, seed):
    from pyspark.sql import functions as F

    from tradewind.operators.bars import bar_aggregates
    from tradewind.operators.ticks import decode_records, valid_ticks

    folder = data_dir("odd")
    records = spark.read.parquet(f"{folder}/tick_records.parquet")
    shuffled = records.orderBy(F.rand(seed)).repartition(parts)
    base = topic.bars(spark, folder).collect()
    again = bar_aggregates(valid_ticks(decode_records(shuffled)), "5 seconds").collect()
    assert sorted(base) == sorted(again)
