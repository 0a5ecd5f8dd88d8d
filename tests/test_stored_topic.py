"""A stored topic replayed up to any instant loses and repeats nothing, nor do the streams that keep state over it."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from rivulet.plans import orders_sql
from rivulet.sources.broker import topic_stream
from rivulet.streaming import running_spend
from tests.conftest import assert_same_rows
from tests.oracle import duckdb_rows
from tests.streams import split_table

ARRIVAL = [("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")]


def replay(spark, topic, out, until_us=None):
    source = topic_stream(spark, stored_path=topic, until_us=until_us)
    source.writeStream.format("parquet").option("path", f"{out}/data").option(
        "checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{out}/data")


@pytest.mark.parametrize("time_type", ["INT96", "TIMESTAMP_MICROS", "TIMESTAMP_MILLIS"])
def test_replay_stops_and_resumes_at_any_instant(spark, odd_dir, tmp_path, time_type):
    stored = spark.read.parquet(f"{odd_dir}/order_messages.parquet")
    # One message in fifty has lost its time, and none is in order.
    stored = stored.withColumn("timestamp", F.when(F.col("offset") % 50 != 7, F.col("timestamp")))
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    spark.conf.set("spark.sql.parquet.outputTimestampType", time_type)
    try:
        stored.repartition(3).write.parquet(topic)
    finally:
        spark.conf.unset("spark.sql.parquet.outputTimestampType")
    at = F.unix_micros("timestamp")
    cuts = stored.agg(F.percentile(at, [0.3, 0.6])).first()[0]
    for cut in map(int, cuts):
        assert replay(spark, topic, out, cut).count() == stored.where(at.isNull() | (at < cut)).count()
    got = replay(spark, topic, out)
    assert got.count() == stored.count() == replay(spark, topic, out).count()
    assert got.exceptAll(stored).isEmpty()
    with pytest.raises(StreamingQueryException, match="already"):
        replay(spark, topic, out, int(cuts[0]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_running_spend_does_not_depend_on_batches_and_restarts(spark, data_dir, tmp_path, folder):
    root = f"{data_dir}/{folder}"
    path, _ = split_table(f"{root}/order_messages.parquet", ARRIVAL, 4)
    out = str(tmp_path)
    running_spend.run_running_spend(spark, out, replay_path=f"{path}/part-000[01].parquet", max_files_per_trigger=1)
    assert running_spend.running_spend_output(spark, out).count() > 0
    running_spend.run_running_spend(spark, out, replay_path=path, max_files_per_trigger=1)
    got = running_spend.running_spend_output(spark, out).collect()
    assert_same_rows(got, duckdb_rows(root, orders_sql.RUNNING_SPEND_PER_USER_SQL))
