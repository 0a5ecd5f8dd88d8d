"""Connector helpers that can be checked without a broker or a socket."""

from __future__ import annotations

import datetime as dt

from rivulet.sources.broker import kafka_sink_options, kafka_source_options, replay_glob
from rivulet.sources.lines import DEFAULT_HOST, DEFAULT_PORT, socket_address
from rivulet.streaming.topics import with_time_header


def test_kafka_options():
    opts = kafka_source_options("b:9092", "shop-orders", group_id="g1", max_offsets_per_trigger=500)
    assert opts == {
        "kafka.bootstrap.servers": "b:9092", "subscribe": "shop-orders", "startingOffsets": "earliest",
        "failOnDataLoss": "true", "kafka.group.id": "g1", "maxOffsetsPerTrigger": "500",
    }
    assert "kafka.group.id" not in kafka_source_options("b:9092", "t")
    assert kafka_sink_options("b:9092", "book-titles") == {"kafka.bootstrap.servers": "b:9092", "topic": "book-titles"}


def test_socket_address_rule():
    assert socket_address([]) == (DEFAULT_HOST, DEFAULT_PORT) == ("127.0.0.1", 9000)
    assert socket_address(["feed.local", "4457"]) == ("feed.local", 4457)
    assert socket_address(["only-one"]) == ("127.0.0.1", 9000)
    assert socket_address(["a", "1", "b"]) == ("127.0.0.1", 9000)


def test_replay_glob():
    assert replay_glob("/data/topic.parquet") == "/data/topic.parque[t]"
    assert replay_glob("/data/segments/") == "/data/segment[s]"
    assert replay_glob("/data/seg-*") == "/data/seg-*"


def test_time_header(spark):
    t = dt.datetime(2025, 6, 2, 0, 0, 1, 500000, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(0, t, None, bytearray(b"x"))], "tick long, emitted_at timestamp, key binary, value binary")
    header = with_time_header(df).first().headers[0]
    assert header.key == "event_time_ms" and bytes(header.value).decode() == "1748822401500"

