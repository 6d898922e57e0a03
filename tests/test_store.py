"""Stored-table jobs against DuckDB statements of the same rules."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tradewind.plans import store

SETS = ["sf0.01", "odd"]

CASES = [
    (store.tick_table_compaction, store.TICK_TABLE_COMPACTION_SQL, 2),
    (store.bar_table_compaction, store.BAR_TABLE_COMPACTION_SQL, 2),
    (store.catalogue_load, store.CATALOGUE_LOAD_SQL, 1),
    (store.distinct_symbols, store.DISTINCT_SYMBOLS_SQL, 1),
    (store.latest_tick, store.LATEST_TICK_SQL, 1),
    (store.latest_bar, store.LATEST_BAR_SQL, 1),
    (store.ticks_by_time, store.TICKS_BY_TIME_SQL, 2),
    (store.bars_by_time, store.BARS_BY_TIME_SQL, 2),
    (store.newest_first, store.NEWEST_FIRST_SQL, 2),
    (store.moving_average, store.MOVING_AVERAGE_SQL, 2),
    (store.cumulative_volume, store.CUMULATIVE_VOLUME_SQL, 2),
    (store.tick_series, store.TICK_SERIES_SQL, 3),
    (store.bar_series, store.BAR_SERIES_SQL, 3),
    (store.key_metrics, store.KEY_METRICS_SQL, 1),
    (store.row_counts, store.ROW_COUNTS_SQL, 1),
    (store.other_symbols, store.OTHER_SYMBOLS_SQL, 1),
]


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("job, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, name, job, sql, key):
    folder = data_dir(name)
    assert_same_rows(job(spark, folder), duck(folder, sql), key=key)


def test_compaction_is_idempotent(spark, tmp_path):
    folder = data_dir("odd")
    once = store.tick_table_compaction(spark, folder, str(tmp_path / "once"))
    # Lay the compacted rows out as a table folder and compact them again.
    once.write.parquet(str(tmp_path / "again" / "tick_rows.parquet"))
    twice = store.tick_table_compaction(spark, str(tmp_path / "again"), str(tmp_path / "twice"))
    assert_same_rows(twice, once, key=2)


def test_lookback_bounds(spark):
    folder = data_dir("sf0.01")
    as_of = dt.datetime(2026, 3, 5, 12, 0, 0)
    rows = store.tick_lookback(spark, folder, as_of=as_of, hours=6).collect()
    cutoff = as_of - dt.timedelta(hours=6)
    assert rows and all(r.timestamp >= cutoff for r in rows)
    everything = store.tick_history(spark, folder).filter(f"timestamp >= '{cutoff}'").count()
    assert len(rows) == everything
    with pytest.raises(ValueError):
        store.tick_lookback(spark, folder, as_of=as_of, hours=49)


def test_symbol_filter_is_byte_exact(spark):
    folder = data_dir("sf0.01")
    assert store.tick_history(spark, folder, "t").count() == 0
    assert store.tick_history(spark, folder, "T ").count() == 0
    assert store.tick_history(spark, folder, "T").count() > 0


def test_symbol_list_all_defaults_present(spark):
    """With every default available, only the defaults are listed, in defaults order."""
    folder = data_dir("sf0.01")
    defaults = ["T", "E", "T", "U"]
    rows = store.symbol_list(spark, folder, defaults=defaults).orderBy("position").collect()
    assert [(r.position, r.symbol) for r in rows] == [(1, "T"), (2, "E"), (3, "U")]
    assert [r.symbol for r in store.default_symbol(spark, folder, defaults=defaults).collect()] == ["T"]


def test_symbol_list_with_missing_default(spark):
    folder = data_dir("sf0.01")
    defaults = ["NOT A SYMBOL", "T"]
    rows = store.symbol_list(spark, folder, defaults=defaults).orderBy("position").collect()
    assert rows[0].symbol == "T" and rows[0].position == 1
    others = [r.symbol for r in rows[1:]]
    assert others == sorted(others, key=lambda s: s.encode()) and "T" not in others
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))


def test_dashboard_snapshot(spark):
    folder = data_dir("sf0.01")
    as_of = dt.datetime(2026, 3, 6, 0, 0, 0)
    row = store.dashboard_snapshot(spark, folder, symbol="T", as_of=as_of, hours=24).collect()
    assert len(row) == 1
    r = row[0]
    cutoff = as_of - dt.timedelta(hours=24)
    assert r.raw_rows == store.tick_history(spark, folder, "T").filter(f"timestamp >= '{cutoff}'").count()
    assert r.as_of_label == "2026-03-06 00:00:00"
    none = store.dashboard_snapshot(spark, folder, symbol="no such symbol", as_of=as_of).collect()
    assert len(none) == 1 and none[0].raw_rows == 0 and none[0].avg_label is None


def test_as_of_label_ignores_session_time_zone(spark):
    folder = data_dir("sf0.01")
    default = store.dashboard_snapshot(spark, folder, symbol="T").collect()[0].as_of_label
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = store.dashboard_snapshot(spark, folder, symbol="T").collect()[0].as_of_label
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert default == shifted == "2026-03-06 23:58:59"


@pytest.mark.parametrize("name", SETS)
def test_bar_gaps(spark, name):
    folder = data_dir(name)
    assert_same_rows(store.bar_gaps(spark, folder), duck(folder, store.BAR_GAPS_SQL), key=3)
