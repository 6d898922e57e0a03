"""Feed-frame jobs against DuckDB statements of the same rules, plus hand-made frames."""

import json

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from tradewind.functions.messages import TICK_PARSE_SCHEMA
from tradewind.operators import frames as fr
from tradewind.plans import ingest
from tradewind.schemas import FEED_FRAMES

SETS = ["sf0.01", "odd"]

CASES = [
    (ingest.parse_frames, ingest.PARSE_FRAMES_SQL, 1),
    (ingest.explode_trades, ingest.EXPLODE_TRADES_SQL, 2),
    (ingest.trade_frames, ingest.TRADE_FRAMES_SQL, 1),
    (ingest.frame_duplicates, ingest.FRAME_DUPLICATES_SQL, 1),
    (ingest.frames_to_bars, ingest.FRAMES_TO_BARS_SQL, 2),
    (ingest.frames_to_tick_table, ingest.FRAMES_TO_TICK_TABLE_SQL, 2),
]


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("job, sql, key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, name, job, sql, key):
    folder = data_dir(name)
    assert_same_rows(job(spark, folder), duck(folder, sql), key=key)


def _frames(spark, texts):
    rows = [(i, 0, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "frame_id bigint, conn_id bigint, received_at timestamp, frame string")


def test_frame_cases(spark):
    frames = _frames(spark, [
        '{"type":"trade","data":[{"s":"AAPL","p":190.5,"v":3,"t":1704067200000},'
        '{"s":"IC MARKETS:1","p":1.1,"v":0,"t":1704067200001}]}',
        '{"type":"ping"}',
        '{"type":"trade","data":[]}',
        '{"type":"trade","data":[{"s":5,"p":"x","v":0.25,"t":7,"c":["1"]}]}',
        '{"data":[{"s":"A","p":1,"v":1,"t":1}],"type":"Trade"}',
        '{"type":"trade","data":[{"s":"A","p":1',
        'not json',
    ])
    parsed = fr.parse_frames(frames)
    valid = {r.frame_id: r.valid for r in parsed.collect()}
    assert valid == {0: True, 1: True, 2: True, 3: True, 4: True, 5: False, 6: False}
    ticks = fr.normalize_trades(fr.explode_trades(parsed)).orderBy("frame_id", "pos").collect()
    assert [(t.frame_id, t.pos, t.symbol, t.price, t.volume, t.timestamp) for t in ticks] == [
        (0, 0, "AAPL", 190.5, 3.0, 1704067200000),
        (0, 1, "IC MARKETS:1", 1.1, 0.0, 1704067200001),
        (3, 0, None, None, 0.25, 7),
    ]
    assert sorted(r.frame_id for r in fr.rejected_frames(frames).collect()) == [5, 6]
    counts = {r.frame_id: r.n_trades for r in fr.trade_frames(parsed).collect()}
    assert counts == {0: 2, 2: 0, 3: 1}


def test_a_string_that_holds_a_trade_is_no_trade(spark):
    frame = r'{"type":"trade","data":["{\"s\":\"A\",\"p\":1.0,\"v\":2,\"t\":5}",{"s":"B","p":1.50,"v":3.0,"t":6}]}'
    frames = spark.createDataFrame([(1, 0, None, frame)], FEED_FRAMES)
    assert [tuple(t) for t in fr.parse_frames(frames).first().data] == [(None,) * 4, ("B", 1.5, 3.0, 6)]
    messages = fr.messages_and_rejects(frames).orderBy("pos").select("symbol", "price", "volume", "timestamp").collect()
    assert [tuple(m) for m in messages] == [(None,) * 4, ("B", 1.5, 3.0, 6)]
    assert [r.symbol for r in fr.ticks_and_rejects(frames, "bigint").collect()] == ["B"]


def test_messages_round_trip(spark):
    frames = _frames(spark, ['{"type":"trade","data":[{"s":"A \\"q\\"","p":1e-7,"v":2.5,"t":9},{"s":null,"t":1}]}'])
    msgs = fr.with_messages(fr.normalize_trades(fr.explode_trades(fr.parse_frames(frames)))).collect()
    for m in msgs:
        decoded = json.loads(m.message)
        assert set(decoded) == {"symbol", "price", "volume", "timestamp"}
        assert (decoded["symbol"], decoded["price"], decoded["volume"], decoded["timestamp"]) == (
            m.symbol, m.price, m.volume, m.timestamp)
    assert "double" in TICK_PARSE_SCHEMA


def test_rejected_frames_are_the_invalid_ones(spark):
    folder = data_dir("odd")
    want = duck(folder, "WITH " + ingest.PARSED_FRAMES_SQL + " SELECT frame_id FROM parsed WHERE NOT valid")
    assert sorted(r.frame_id for r in ingest.rejected_frames(spark, folder).collect()) == sorted(want.frame_id)


def test_captured_frame_files_read_like_the_table(spark, tmp_path):
    from tradewind.sources.frames import read_captured_frames

    folder = data_dir("sf0.001")
    table = spark.read.parquet(f"{folder}/feed_frames.parquet")
    out = str(tmp_path / "captured")
    table.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(out)
    back = read_captured_frames(spark, out)
    assert_same_rows(back, table, key=1)
    assert_same_rows(fr.parse_frames(back).select("frame_id", "type", "data", "valid"),
                     ingest.parse_frames(spark, folder), key=1)


def test_feed_to_topic_writes_messages_and_rejects_in_one_pass(spark, tmp_path):
    folder = data_dir("odd")
    out = str(tmp_path / "published")
    published = ingest.feed_to_topic(spark, folder, out)
    assert_same_rows(published.drop("message"), ingest.normalize_trades(spark, folder), key=2)
    rejects = spark.read.parquet(f"{out}/kind=rejects").select("frame_id", "conn_id", "received_at", "frame")
    assert_same_rows(rejects, ingest.rejected_frames(spark, folder), key=1)
    for row in published.limit(50).collect():
        decoded = json.loads(row.message)
        assert (decoded["symbol"], decoded["price"], decoded["volume"], decoded["timestamp"]) == (
            row.symbol, row.price, row.volume, row.timestamp)


def test_backfills_scan_frames_once_and_keep_rejects(spark, tmp_path):
    folder = data_dir("odd")
    want = sorted(r.frame_id for r in ingest.rejected_frames(spark, folder).collect())
    for job in (ingest.frames_to_tick_table, ingest.frames_to_bars):
        out = str(tmp_path / job.__name__)
        first = job(spark, folder, out).toPandas()
        rejects = spark.read.parquet(out).filter("kind = 'rejects'")
        assert sorted(r.frame_id for r in rejects.select("frame_id").collect()) == want
        assert rejects.filter("frame is null or received_at is null").count() == 0
        # Rerunning the same batch replaces it: the table is unchanged.
        assert_same_rows(job(spark, folder, out), first, key=2)


def _frame_folder(frames, folder):
    frames.write.parquet(f"{folder}/feed_frames.parquet")
    return str(folder)


def test_frames_without_trades_give_empty_results(spark, tmp_path):
    folder = _frame_folder(_frames(spark, ['{"type":"ping"}', '{"type":"trade","data":[]}']), tmp_path)
    for job in (ingest.feed_to_topic, ingest.frames_to_tick_table, ingest.frames_to_bars):
        assert job(spark, folder).collect() == []


def test_rerun_drops_rejects_that_were_repaired(spark, tmp_path):
    trade = '{"type":"trade","data":[{"s":"A","p":1,"v":1,"t":1}]}'
    broken = _frame_folder(_frames(spark, [trade, trade[:-1]]), tmp_path / "broken")
    repaired = _frame_folder(_frames(spark, [trade, trade]), tmp_path / "repaired")
    out = str(tmp_path / "out")
    ingest.frames_to_bars(spark, broken, out)
    assert spark.read.parquet(out).filter("kind = 'rejects'").count() == 1
    assert [tuple(r)[3:] for r in ingest.frames_to_bars(spark, repaired, out).collect()] == [(1.0, 2, 0.0)]
    assert spark.read.parquet(out).filter("kind = 'rejects'").count() == 0


def test_backfill_jobs_plan_one_frame_scan(spark):
    from tradewind.operators import frames as fr2

    frames = spark.read.parquet(f"{data_dir('sf0.01')}/feed_frames.parquet")
    rows = fr2.ticks_and_rejects(frames, "bigint")
    text = rows.groupBy("kind").count()._jdf.queryExecution().executedPlan().toString()
    assert text.count("FileScan parquet") == 1


def test_messages_keep_the_feed_number_format(spark):
    from tradewind.operators.ticks import decode_records
    from tradewind.schemas import TOPIC_RECORD

    frames = _frames(spark, ['{"type":"trade","data":[{"s":"A","p":1,"v":3,"t":5},{"s":"A","p":1.5,"v":3.0,"t":6},'
                             '{"s":"A","p":2,"v":0.25,"t":7},{"s":"A","p":2,"v":"9","t":8},{"s":"A","p":2,"t":9}]}'])
    rows = fr.messages_and_rejects(frames).filter("kind = 'topic'").orderBy("pos").collect()
    assert [r.volume for r in rows] == [3.0, 3.0, 0.25, None, None]
    assert [json.loads(r.message)["volume"] for r in rows] == [3, 3.0, 0.25, None, None]
    assert '"volume":3,' in rows[0].message and '"volume":3.0,' in rows[1].message
    # Decoded as topic records, only the integer volume survives as a whole number.
    records = spark.createDataFrame([(None, r.message.encode(), "t", 0, r.pos, None, 0) for r in rows], TOPIC_RECORD)
    assert [r.volume for r in decode_records(records).orderBy("offset").collect()] == [3, None, None, None, None]


def test_frames_through_the_topic_give_the_backfilled_bars(spark, tmp_path):
    """Published messages, read back as topic records, aggregate to the same bars as the backfill."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from tradewind.plans import topic as topic_jobs

    folder = data_dir("sf0.01")
    published = ingest.feed_to_topic(spark, folder, str(tmp_path / "pub"))
    frames = spark.read.parquet(f"{folder}/feed_frames.parquet").select("frame_id", "received_at")
    # Lay the messages out as a keyed topic for the test: partition by symbol,
    # offsets in publication order, broker time = capture time of the frame.
    keyed = published.join(frames, "frame_id").withColumn(
        "partition", F.when(F.col("symbol").isNull(), 0).otherwise(F.pmod(F.hash("symbol"), F.lit(3))))
    records = keyed.select(
        F.col("symbol").cast("binary").alias("key"), F.col("message").cast("binary").alias("value"),
        F.lit("ticks").alias("topic"), "partition",
        (F.row_number().over(Window.partitionBy("partition").orderBy("frame_id", "pos")) - 1).alias("offset"),
        F.col("received_at").alias("timestamp"), F.lit(0).alias("timestampType"))
    tables = tmp_path / "tables"
    records.write.parquet(str(tables / "tick_records.parquet"))
    via_topic = topic_jobs.bars(spark, str(tables))
    backfill = ingest.frames_to_bars(spark, folder, str(tmp_path / "backfill"))
    assert_same_rows(via_topic, backfill, key=2)
