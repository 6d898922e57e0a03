"""Trend and anticipation fits against numpy least squares on made-up bars."""

import datetime as dt

import numpy as np

from tradewind.operators import ordering
from tradewind.operators.trends import with_forecast, with_trend


def _bars(spark, prices, symbol="S"):
    start = dt.datetime(2026, 1, 1)
    rows = [(symbol, start + dt.timedelta(seconds=5 * i), None if p is None else float(p)) for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "symbol string, window_start timestamp, avg_price double")


def test_forecast_matches_polyfit(spark):
    rng = np.random.default_rng(7)
    prices = list(100 + np.cumsum(rng.normal(0, 1, 40)))
    got = with_forecast(_bars(spark, prices), n=12).orderBy("window_start").collect()
    for i, row in enumerate(got):
        window = prices[max(0, i - 11): i + 1]
        if len(window) >= 2:
            slope, intercept = np.polyfit(np.arange(len(window)), window, 1)
            assert np.isclose(row.slope, slope, rtol=1e-9, atol=1e-9)
            assert np.isclose(row.predicted_next, intercept + slope * len(window), rtol=1e-9)


def test_forecast_skips_null_prices(spark):
    prices = [1.0, None, 3.0, 4.0]
    got = with_forecast(_bars(spark, prices), n=12).orderBy("window_start").collect()
    slope, intercept = np.polyfit([0, 2, 3], [1.0, 3.0, 4.0], 1)
    assert np.isclose(got[-1].slope, slope)
    assert np.isclose(got[-1].predicted_next, intercept + slope * 4)


def test_trend_labels(spark):
    up = [100 + i for i in range(30)]
    down = [100 - i for i in range(30)]
    flat = [100.0] * 30
    df = _bars(spark, up, "UP").unionByName(_bars(spark, down, "DOWN")).unionByName(_bars(spark, flat, "FLAT"))
    last = {r.symbol: r.trend for r in with_trend(df).filter("window_start = '2026-01-01 00:02:25'").collect()}
    assert last == {"UP": "up", "DOWN": "down", "FLAT": "flat"}


def test_anticipation_beats_chance_on_trending_bars(spark):
    """Held-out check: on noisy trends the next-bar direction is called right most of the time."""
    rng = np.random.default_rng(3)
    prices = list(100 + 0.5 * np.arange(200) + rng.normal(0, 0.3, 200))
    got = with_forecast(_bars(spark, prices)).orderBy("window_start").collect()
    hits = sum(1 for i in range(12, 199) if np.sign(got[i].predicted_next - prices[i]) == np.sign(prices[i + 1] - prices[i]))
    assert hits / (199 - 12) > 0.7
    calls = [(r.direction, after.avg_price - r.avg_price) for r, after in zip(got, got[1:]) if r.direction in ("up", "down")]
    assert np.isclose(got[-1].hit_rate, np.mean([(move > 0) if way == "up" else (move < 0) for way, move in calls]))


def test_hit_rate_knows_nothing_of_later_bars(spark, monkeypatch):
    """The first bars get the same rates without the later ones; blocks are short, so that the bars span several."""
    monkeypatch.setattr(ordering.blocked, "__defaults__", (16,))
    prices = list(100 + np.random.default_rng(5).normal(0, 1, 90).cumsum())
    rates = [[r.hit_rate for r in with_forecast(_bars(spark, p)).orderBy("window_start").collect()] for p in (prices, prices[:50])]
    assert rates[0][:50] == rates[1] and rates[0][0] is None and len(set(rates[0])) > 20


def test_zero_prices_do_not_fail(spark):
    """Zero and null prices (made up) give flat labels instead of a division error."""
    prices = [0.0, 0.0, None, 0.0, 0.0]
    trend = {r.trend for r in with_trend(_bars(spark, prices)).collect()}
    assert trend == {"flat"}
    directions = [r.direction for r in with_forecast(_bars(spark, prices)).orderBy("window_start").collect()]
    assert directions[0] == "flat" and directions[2] is None
