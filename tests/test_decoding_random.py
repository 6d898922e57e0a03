"""Spark's tick decoding against a plain-Python statement of the rules on generated messages."""

import json
import math
import random

import pytest

from tradewind.operators.ticks import decode_records, reject_reason
from tradewind.schemas import TOPIC_RECORD

LONG_MIN, LONG_MAX = -(2 ** 63), 2 ** 63 - 1


def _reject_constant(name):
    raise ValueError(name)


def expected(value: bytes | None):
    """(symbol, price, volume, timestamp, reason) by the decoding rules, in plain Python."""
    try:
        obj = json.loads(value.decode("utf-8"), parse_constant=_reject_constant)
    except (AttributeError, UnicodeDecodeError, ValueError):
        return None, None, None, None, "malformed"
    if not isinstance(obj, dict):
        return None, None, None, None, "malformed"

    def whole(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX else None

    symbol = obj.get("symbol") if isinstance(obj.get("symbol"), str) else None
    p = obj.get("price")
    price = float(p) if isinstance(p, (int, float)) and not isinstance(p, bool) else None
    volume, ts = whole(obj.get("volume")), whole(obj.get("timestamp"))
    reason = "no_symbol" if not symbol else ("no_time" if ts is None else None)
    return symbol, price, volume, ts, reason


# Made-up message parts for the generator: field values of every JSON type.
SYMBOLS = ["A", "T", "ORBIX:QZTUSDX", "NOVA MARKETS:17", "", "a b", "Ünï", "x\"y", 7, None, True, ["A"], {"s": 1}]
PRICES = [1.5, 0, 42, -3.25, 1e-7, 4426.06, "7.13", "x", "NaN", None, False, [1], 2 ** 70]
VOLUMES = [0, 3, 3.0, 0.25, -1, "5", None, True, 2 ** 63, 2 ** 63 - 1, 1e3]
TIMES = [1772425237455, 0, -5, 1.5e12, "1772425237455", None, 2 ** 64, 1772425237455.0]


def messages(seed: int, n: int) -> list[bytes | None]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        fields = {}
        for key, pool in (("symbol", SYMBOLS), ("price", PRICES), ("volume", VOLUMES), ("timestamp", TIMES)):
            if rng.random() < 0.9:
                fields[key] = rng.choice(pool)
        if rng.random() < 0.2:
            fields["conditions"] = ["1", "24"]
        keys = list(fields)
        rng.shuffle(keys)
        text = json.dumps({k: fields[k] for k in keys}, separators=rng.choice([(",", ":"), (", ", ": ")]))
        data = text.encode()
        roll = rng.random()
        if roll < 0.06:
            data = data[: rng.randrange(len(data))]
        elif roll < 0.09:
            i = rng.randrange(len(data))
            data = data[:i] + bytes([rng.choice([0xFF, 0xC3, 0x80])]) + data[i + 1:]
        elif roll < 0.11:
            data = rng.choice([b"", b"[]", b"null", b"\"str\"", b"42", b"oops", b"[{\"symbol\":\"A\"}]"])
        elif roll < 0.12:
            data = None
        out.append(data)
    return out


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("seed", [11, 12])
def test_spark_decoding_matches_plain_python(spark, seed):
    values = messages(seed, 1500)
    rows = [(None, v, "ticks", 0, i, None, 0) for i, v in enumerate(values)]
    decoded = decode_records(spark.createDataFrame(rows, TOPIC_RECORD)).withColumn("reason", reject_reason())
    got = {r.offset: (r.symbol, r.price, r.volume, r.timestamp, r.reason) for r in decoded.collect()}
    assert len(got) == len(values)
    for i, v in enumerate(values):
        want = expected(v)
        assert all(_same(a, b) for a, b in zip(got[i], want)), (v, got[i], want)


def expected_frame(text: str):
    """(valid, type, trades) of a frame by the parsing rules, in plain Python."""
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except ValueError:
        return False, None, None
    if not isinstance(obj, dict):
        return False, None, None
    kind = obj.get("type") if isinstance(obj.get("type"), str) else None
    data = obj.get("data")
    if not isinstance(data, list):
        return True, kind, None

    def num(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    def whole(v):
        return v if isinstance(v, int) and not isinstance(v, bool) and LONG_MIN <= v <= LONG_MAX else None

    trades = [(None, None, None, None) if not isinstance(e, dict) else
              (e.get("s") if isinstance(e.get("s"), str) else None, num(e.get("p")), num(e.get("v")), whole(e.get("t")))
              for e in data]
    return True, kind, trades


def frames(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        trades = []
        for _ in range(rng.choice([0, 1, 2, 5])):
            t = {k: rng.choice(pool) for k, pool in (("s", SYMBOLS), ("p", PRICES), ("v", VOLUMES), ("t", TIMES))
                 if rng.random() < 0.9}
            t["c"] = rng.choice([None, ["1", "2"]])
            trades.append(t)
        if trades and rng.random() < 0.05:
            trades.insert(rng.randrange(len(trades) + 1), rng.choice([None, 5, "x", json.dumps(trades[0]), [trades[0]]]))
        frame = rng.choice([{"type": "trade", "data": trades}, {"data": trades, "type": "trade"},
                            {"type": "ping"}, {"type": "trade"}, {"type": "Trade", "data": trades},
                            {"type": 3, "data": trades}, {"type": "trade", "data": "x"},
                            {"type": "error", "msg": "límite"}])
        text = json.dumps(frame, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.05:
            text = text[: rng.randrange(len(text))]
        out.append(text)
    return out


def test_frame_parsing_matches_plain_python(spark):
    from tradewind.operators.frames import explode_trades, parse_frames, trade_frames

    texts = frames(5, 1200)
    df = spark.createDataFrame([(i, 0, None, t) for i, t in enumerate(texts)],
                               "frame_id bigint, conn_id bigint, received_at timestamp, frame string")
    parsed = parse_frames(df).cache()
    got = {r.frame_id: (r.valid, r.type, None if r.data is None else [tuple(x) if x is not None else
                                                                         (None,) * 4 for x in r.data])
           for r in parsed.collect()}
    for i, text in enumerate(texts):
        want = expected_frame(text)
        valid, kind, trades = got[i]
        assert (valid, kind) == want[:2], (text, got[i])
        if want[2] is None:
            assert trades is None, (text, trades)
        else:
            assert len(trades) == len(want[2]) and all(
                all(_same(a, b) for a, b in zip(x, y)) for x, y in zip(trades, want[2])), (text, trades)
    counts = {r.frame_id: r.n_trades for r in trade_frames(parsed).collect()}
    assert counts == {i: len(t[2] or []) for i, t in ((i, expected_frame(x)) for i, x in enumerate(texts))
                      if t[1] == "trade"}
    exploded = explode_trades(parsed).count()
    assert exploded == sum(len(t[2] or []) for t in map(expected_frame, texts) if t[1] == "trade")


def test_published_trades_equal_parsed_trades(spark):
    from tradewind.operators.frames import explode_trades, messages_and_rejects, normalize_trades, parse_frames

    texts = frames(9, 800)
    df = spark.createDataFrame([(i, 0, None, t) for i, t in enumerate(texts)],
                               "frame_id bigint, conn_id bigint, received_at timestamp, frame string")
    published = messages_and_rejects(df).filter("kind = 'topic'").select(
        "frame_id", "pos", "symbol", "price", "volume", "timestamp")
    parsed = normalize_trades(explode_trades(parse_frames(df)))
    a = sorted(published.collect(), key=lambda r: (r.frame_id, r.pos))
    b = sorted(parsed.collect(), key=lambda r: (r.frame_id, r.pos))
    assert len(a) == len(b)
    assert all(all(_same(x, y) for x, y in zip(ra, rb)) for ra, rb in zip(a, b))
    rejected = messages_and_rejects(df).filter("kind = 'rejects'").count()
    assert rejected == sum(1 for t in texts if not expected_frame(t)[0])


def brute_force_bars(ticks, width_ms=5000):
    """Bars by the rules in plain Python: ticks are (symbol, price, volume, ms, record_ms, partition, offset)."""
    from decimal import Decimal

    groups = {}
    for t in ticks:
        symbol, ms = t[0], t[3]
        groups.setdefault((symbol, ms - ms % width_ms), []).append(t)
    out = {}
    for key, rows in groups.items():
        prices = [r[1] for r in rows if r[1] is not None]
        mean = float(sum(Decimal(repr(p)) for p in prices)) / len(prices) if prices else None
        vols = [r[2] for r in rows if r[2] is not None]
        ordered = sorted(rows, key=lambda r: (r[3], r[4], r[5], r[6]))
        first, last = ordered[0][1], ordered[-1][1]
        change = None if first is None or last is None else last - first
        out[key] = (mean, sum(vols) if vols else None, change)
    return out


@pytest.mark.parametrize("seed", [21, 22])
def test_bars_match_brute_force(spark, seed):
    from pyspark.sql import functions as F

    from tradewind.operators.bars import bar_aggregates
    from tradewind.operators.ticks import decode_records, valid_ticks

    rng = random.Random(seed)
    ticks = []
    for i in range(3000):
        # Made-up ticks: few symbols, clustered times so ties in trade time and arrival are common.
        ms = 1_700_000_000_000 + rng.randrange(0, 60_000, 7)
        price = rng.choice([None, round(rng.uniform(0.001, 5000), rng.choice([2, 4, 7]))])
        ticks.append((rng.choice(["A", "B", "C D"]), price, rng.choice([None, rng.randrange(0, 500)]), ms,
                      1_700_000_100_000 + rng.randrange(0, 5) * 1000, rng.randrange(3), i))
    rows = [(None, json.dumps({"symbol": s, "price": p, "volume": v, "timestamp": ms}).encode(), "t", part, off,
             rec, 0) for s, p, v, ms, rec, part, off in ticks]
    df = spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset bigint, "
                                     "rec bigint, timestampType int")
    df = df.withColumn("timestamp", F.timestamp_millis("rec")).drop("rec").repartition(7)
    bars = bar_aggregates(valid_ticks(decode_records(df)), "5 seconds").withColumn("start", F.unix_millis("window_start"))
    got = {(r.symbol, r.start): (r.avg_price, r.total_volume, r.price_change) for r in bars.collect()}
    assert got == brute_force_bars(ticks)
