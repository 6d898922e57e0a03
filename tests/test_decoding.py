"""Tick message decoding and display labels on hand-made values, including malformed ones."""

from decimal import Decimal

import pytest

from pyspark.sql import functions as F

from tradewind.functions.labels import metric_labels
from tradewind.operators.ticks import decode_records, encoded_ticks, rejected_records, valid_ticks
from tradewind.schemas import TOPIC_RECORD

# Message bytes made up for the test, with the fields they should decode to
# (symbol, price, volume, timestamp) and the quarantine reason, if any.
CASES = [
    (b'{"symbol":"A","price":1.5,"volume":0.25,"timestamp":1000}', ("A", 1.5, None, 1000), None),
    (b'{"symbol":"A","price":2,"volume":3.0,"timestamp":1000}', ("A", 2.0, None, 1000), None),
    (b'{"symbol":"A","price":"x","volume":3,"timestamp":1000}', ("A", None, 3, 1000), None),
    (b'{"symbol":"A","price":2,"timestamp":1000,"z":1}', ("A", 2.0, None, 1000), None),
    (b'{"symbol":"A","price":"NaN","volume":1,"timestamp":5}', ("A", None, 1, 5), None),
    (b'{"timestamp": 7, "volume": 2, "symbol" : "NOVA MARKETS:17"}', ("NOVA MARKETS:17", None, 2, 7), None),
    (b'{"symbol":"abc ","price":1,"volume":1,"timestamp":1e3}', ("abc ", 1.0, 1, None), "no_time"),
    (b'{"symbol":123,"price":1,"volume":1,"timestamp":9}', (None, 1.0, 1, 9), "no_symbol"),
    (b'{"symbol":"","price":1,"volume":1,"timestamp":9}', ("", 1.0, 1, 9), "no_symbol"),
    (b'{}', (None, None, None, None), "no_symbol"),
    (b'oops', (None, None, None, None), "malformed"),
    (b'[]', (None, None, None, None), "malformed"),
    (b'null', (None, None, None, None), "malformed"),
    (b'', (None, None, None, None), "malformed"),
    (None, (None, None, None, None), "malformed"),
    (b'{"symbol": "ORBIX:ZPELUSD", "price": ', (None, None, None, None), "malformed"),
    (b'\xff\xfe{"symbol":"A","timestamp":1}', (None, None, None, None), "malformed"),
    (b'{"symbol":"A","timestamp":1} trailing', (None, None, None, None), "malformed"),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(None, v, "ticks", 0, i, None, 0) for i, (v, _, _) in enumerate(CASES)]
    return decode_records(spark.createDataFrame(rows, TOPIC_RECORD)).cache()


def test_fields(decoded):
    got = {r.offset: (r.symbol, r.price, r.volume, r.timestamp) for r in decoded.collect()}
    for i, (_, want, _) in enumerate(CASES):
        assert got[i] == want, (i, CASES[i][0])


def test_reasons(decoded):
    got = {r.offset: r.reason for r in rejected_records(decoded).collect()}
    want = {i: reason for i, (_, _, reason) in enumerate(CASES) if reason}
    assert got == want
    assert {r.offset for r in valid_ticks(decoded).collect()} == {i for i, c in enumerate(CASES) if not c[2]}


def test_raw_bytes_are_kept(decoded):
    raw = {r.offset: r.raw for r in rejected_records(decoded).collect()}
    assert raw[16] == bytearray(b'\xff\xfe{"symbol":"A","timestamp":1}')


def test_event_time_is_utc_millis(decoded):
    row = [r for r in decoded.collect() if r.offset == 0][0]
    assert row.event_time.strftime("%Y-%m-%d %H:%M:%S.%f") == "1970-01-01 00:00:01.000000"


def test_encoding_round_trips(spark, decoded):
    encoded = encoded_ticks(decoded)
    again = decode_records(encoded.selectExpr("null as key", "message as value", "'t' as topic", "partition",
                                              "offset", "null as timestamp", "0 as timestampType"))
    before = {r.offset: (r.symbol, r.price, r.volume, r.timestamp) for r in decoded.filter("well_formed").collect()}
    after = {r.offset: (r.symbol, r.price, r.volume, r.timestamp) for r in again.collect()}
    assert before == after


def test_labels(spark):
    rows = [(Decimal("0.125"), Decimal("-1.5"), None), (Decimal("0"), Decimal("0"), 0),
            (Decimal("1234567.135"), Decimal("0.00005"), 123456789), (None, None, 5)]
    df = spark.createDataFrame(rows, "avg decimal(28,10), chg decimal(28,10), vol bigint")
    got = [tuple(r) for r in df.select(*metric_labels(df.avg, df.chg, df.vol)).collect()]
    assert got == [("$0.12", "-1.5000", "$-1.5000", "N/A"), ("$0.00", "0.0000", "$0.0000", "0"),
                   ("$1234567.14", "0.0000", "$0.0000", "123456789"), ("N/A", "N/A", "N/A", "5")]


def test_extreme_trade_times_do_not_fail(spark, tmp_path):
    """Valid ticks with trade times at the ends of the long range (made up) pass through every job."""
    from tradewind.plans import topic

    times = [2 ** 63 - 1, -(2 ** 63), 9_000_000_000_000_000, 1772425237455, 1772425237456, 1772425232000]
    rows = [(None, f'{{"symbol":"A","price":1,"volume":1,"timestamp":{t}}}'.encode(), "ticks", 0, i, None, 0)
            for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, TOPIC_RECORD).selectExpr(
        "key", "value", "topic", "partition", "offset", "timestamp_millis(1772425300000 + offset) AS timestamp",
        "timestampType")
    df.write.parquet(str(tmp_path / "tick_records.parquet"))
    folder = str(tmp_path)
    for job in (topic.bars, topic.late_ticks, topic.late_tick_counts, topic.late_tick_share,
                topic.approx_distinct_symbols, topic.same_ms_collisions, topic.decode_ticks):
        job(spark, folder).write.format("noop").mode("overwrite").save()  # Python can't show years above 9999
    assert topic.bars(spark, folder).count() == 3
    assert sorted(r.n_ticks for r in topic.approx_distinct_symbols(spark, folder).select("n_ticks").collect()) == [1, 3]


def test_only_one_whole_object_is_a_message(spark):
    """Made-up message texts around the edge of what JSON allows."""
    from pyspark.sql import functions as F

    from tradewind.functions.messages import only_object, parsed_objects

    texts = {'{"a":1}': True, ' {} ': True, '{"a":1} {"b":2}': False, '{"a":1},{"b":2}': False, '{"a":1} junk}': False,
             "{'a':1}": False, '{"a":"\t"}': False, "null": False, "[]": False, "": False, "5": False, '{"a":': False}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", only_object(parsed_objects(F.col("t"), "a:bigint")).isNotNull().alias("ok"))
    assert {r.t: r.ok for r in rows.collect()} == texts


def test_mean_keeps_small_prices(spark):
    from tradewind.operators.bars import exact_mean

    for price in (4e-19, 1.23456789012345e-8, 0.1):
        assert spark.createDataFrame([(price,)] * 2, "x double").agg(exact_mean(F.col("x"))).first()[0] == price


def test_sums_that_overflow_do_not_fail(spark):
    """Huge prices and volumes (made up) give a floating mean and a null volume total, not an error."""
    from tradewind.operators.bars import bar_aggregates

    rows = [(None, f'{{"symbol":"A","price":{p},"volume":{v},"timestamp":1000}}'.encode(), "t", 0, i, None, 0)
            for i, (p, v) in enumerate([(9e19, 2 ** 63 - 1), (9e19, 5), (9e19, 1)])]
    ticks = decode_records(spark.createDataFrame(rows, TOPIC_RECORD).selectExpr(
        "key", "value", "topic", "partition", "offset", "timestamp_millis(offset) AS timestamp", "timestampType"))
    bar = bar_aggregates(valid_ticks(ticks), "5 seconds").collect()[0]
    assert bar.avg_price == pytest.approx(9e19) and bar.total_volume is None
