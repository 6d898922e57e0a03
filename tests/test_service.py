"""Stored tables that streams write, merges compact and the dashboard reads."""

import datetime as dt

import pytest
from tradewind.plans import store
from tradewind.sources.topic import kafka_tick_records

DAY = dt.datetime(2026, 3, 2)


def prices(spark, root):
    return {(r.symbol, r.timestamp.day): float(r.price) for r in store.stored_ticks(spark, root).collect()}


def test_broker_options():
    """The options of the broker source; no broker takes part."""
    class Reader(dict):
        readStream = property(lambda self: self)

        def format(self, name):
            return self.option("format", name)

        def option(self, key, value):
            self[key] = value
            return self

        def load(self):
            return self

    found = kafka_tick_records(Reader(), "b:9092", "trades", min_partitions=64)
    assert found == {"format": "kafka", "kafka.bootstrap.servers": "b:9092", "subscribe": "trades",
                     "startingOffsets": "earliest", "failOnDataLoss": "true", "minPartitions": 64}
