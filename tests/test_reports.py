"""Reports over ticks, bars and the catalogue, and price alerts."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tradewind.operators.asof import in_force
from tradewind.plans import reports, topic
from tradewind.schemas import TOPIC_RECORD
from tradewind.session import new_run_dir
from tradewind.sources import catalog
from tradewind.streaming import alerts

DAY = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql, key", [
    (reports.create_tables, reports.NAMED_TABLES_SQL, 2), (reports.halted_trading, reports.HALTED_TRADING_SQL, 2),
    (reports.daily_movers, reports.DAILY_MOVERS_SQL, 2), (reports.bar_repair, reports.BAR_REPAIR_SQL, 2),
    (alerts.price_alerts_run, alerts.PRICE_ALERTS_SQL, 2)])
def test_matches_sql(spark, tables, job, sql, key):
    assert_same_rows(job(spark, data_dir(tables)), duck(data_dir(tables), sql), key=key)


def at(hours, **more):
    return DAY + dt.timedelta(hours=hours, **more)


def test_entry_in_force(spark):
    entries = spark.createDataFrame([("A", at(0), "x"), ("A", at(30), "y"), ("B", at(5), "z"), (None, at(0), "n"), ("A", None, "n")],
                                    "symbol string, since timestamp, status string")
    rows = spark.createDataFrame([("A", at(-1), 1), ("A", at(0), 2), ("A", at(29, minutes=59), 3), ("A", at(30), 4), ("A", at(900), 5),
                                  ("A", at(900), 5), ("B", at(4), 6), ("C", at(9), 7), (None, at(9), 8), ("A", None, 9)],
                                 "symbol string, time timestamp, n int")
    found = in_force(rows, entries, "time", "since").select("n", "entry.status").collect()
    assert sorted(map(tuple, found)) == [(1, None), (2, "x"), (3, "x"), (4, "y"), (5, "y"), (5, "y"), (6, None), (7, None),
                                         (8, None), (9, None)]


def test_named_tables_keep_other_rows(spark):
    where = new_run_dir(spark, "test")
    name = f"test_{where[-8:]}"
    catalog.create_tables(spark, name, where)

    def load(*rows):
        ticks = spark.createDataFrame([(s, at(h), v, at(99)) for s, h, v in rows],
                                      "symbol string, timestamp timestamp, volume bigint, written_at timestamp")
        catalog.load_rows(ticks.selectExpr("symbol", "timestamp", "1BD AS price", "volume", "written_at"), name, catalog.TICK_TABLE)

    load(("A", 1, 10), ("B", 2, 20), ("A", 30, 30))
    load(("A", 1, 11), ("C", 3, 40))
    found = spark.sql(f"SELECT symbol, volume FROM {name}.{catalog.TICK_TABLE}").collect()
    assert sorted(map(tuple, found)) == [("A", 11), ("A", 30), ("B", 20), ("C", 40)]


def test_named_tables_are_the_same_after_a_second_run(spark):
    name = f"test_{new_run_dir(spark, 'test')[-8:]}"
    folder = data_dir("sf0.001")
    first = reports.create_tables(spark, folder, name).collect()
    assert sorted(first) == sorted(reports.create_tables(spark, folder, name).collect()) and first


def test_delay_quantiles_have_the_right_rank(spark):
    folder = data_dir("odd")
    delays = duck(folder, """SELECT date_trunc('hour', "timestamp") AS hour, (epoch_us(min(written_at)) - epoch_us("timestamp")) / 1000.0 AS d
                             FROM tick_rows GROUP BY symbol, "timestamp" """)
    delays["hour"] = delays["hour"].dt.tz_localize(None)
    by_hour = {h.to_pydatetime(): sorted(g["d"]) for h, g in delays.groupby("hour")}
    found = reports.visibility_delay(spark, folder).collect()
    assert {r.hour for r in found} == set(by_hour)
    for r in found:
        d = by_hour[r.hour]
        assert r.n_trades == len(d) and r.max_ms == d[-1] and r.p50_ms <= r.p95_ms <= r.p99_ms <= r.max_ms
        for share, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            ranks = [i for i, x in enumerate(d, start=1) if x == value]
            slack = max(1, 0.01 * len(d))
            assert ranks and ranks[0] - slack <= share * len(d) <= ranks[-1] + slack


def test_repaired_bars_need_no_further_repair(spark, tmp_path):
    folder, root = data_dir("sf0.001"), tmp_path / "repaired"
    root.mkdir()
    (root / "tick_records.parquet").symlink_to(f"{folder}/tick_records.parquet")
    first = {(r.symbol, r.window_start): r[2:6] for r in reports.bar_repair(spark, folder, str(root)).collect()}
    assert {r.status for r in topic.bar_reconciliation(spark, str(root)).collect()} <= {"extra"}
    again = reports.bar_repair(spark, str(root), str(root)).collect()
    assert {r.action for r in again} == {"kept"} and {(r.symbol, r.window_start): r[2:6] for r in again} == first


def test_price_jumps(spark):
    """Prices at and just below the limit, null and zero prices, and falls."""
    prices = [100.0, 101.0, None, 102.0099999999, 0.0, 5.0, 4.0, -4.0]
    bars = spark.createDataFrame([("A", at(i), p) for i, p in enumerate(prices)] + [("B", at(0), 1.0)],
                                 "symbol string, window_start timestamp, avg_price double")
    found = {r.window_start.hour: (r.prev_price, round(r.change_pct, 6)) for r in alerts.price_jumps(bars).collect()}
    assert found == {1: (100.0, 1.0), 4: (102.0099999999, -100.0), 6: (5.0, -20.0), 7: (4.0, -200.0)}


def test_alerts_go_on_after_a_restart(spark, tmp_path):
    """Bars in three micro-batches with a restart after each give each alert once, as in one piece."""
    source, run = tmp_path / "source", new_run_dir(spark, "test")
    source.mkdir()
    given = []
    for minute, price in enumerate([10, 20, 20, 40, 41]):
        value = f'{{"symbol":"A","price":{price},"volume":1,"timestamp":{1772409600000 + minute * 60000}}}'.encode()
        rows = spark.createDataFrame([(None, value, "t", 0, minute, at(minute), 0)], TOPIC_RECORD)
        rows.coalesce(1).write.parquet(str(source / f"part={minute}"))
        stream = spark.readStream.schema(TOPIC_RECORD).option("recursiveFileLookup", "true").parquet(str(source))
        alerts.await_all(spark, [alerts.price_alerts(stream, f"{run}/alerts", f"{run}/state", f"{run}/checkpoint")])
        given.append(spark.read.parquet(f"{run}/alerts").count() if (minute > 0) else 0)
    rows = spark.read.parquet(f"{run}/alerts").orderBy("window_start").collect()
    assert [(r.prev_price, r.avg_price) for r in rows] == [(10.0, 20.0), (20.0, 40.0)] and given == sorted(given)
