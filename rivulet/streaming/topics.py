"""Topic streams: publish generated titles, replay a topic to a sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.topics import consume_topic
from rivulet.sources.broker import kafka_sink_options, topic_stream
from rivulet.sources.generators import indexed_vocabulary, rate_ticks, title_vocabulary, titles_from
from rivulet.streaming.runner import start


def with_time_header(records: DataFrame, time_col: str = "emitted_at") -> DataFrame:
    """Carry the event time as a record header (the sink sets its own record timestamp)."""
    millis = F.unix_millis(F.col(time_col)).cast("string")
    return records.withColumn("headers", F.array(F.struct(F.lit("event_time_ms").alias("key"), F.encode(millis, "UTF-8").alias("value"))))


def title_stream(spark: SparkSession, title_messages: DataFrame, seed: int = 0, topic: str = "book-titles",
                 rows_per_second: float = 0.5, time_header: bool = False, batch_seconds: float = 5.0) -> DataFrame:
    """An unbounded stream of records to publish, one per tick, for a trigger every ``batch_seconds``."""
    vocab, size = indexed_vocabulary(title_vocabulary(title_messages), "title")
    ticks = rate_ticks(spark, rows_per_second, "tick", batch_seconds)
    records = titles_from(ticks, vocab, size, seed, topic, keep=("emitted_at",))
    return with_time_header(records) if time_header else records.drop("emitted_at")


def run_publish(records: DataFrame, bootstrap_servers: str, topic: str, checkpoint_dir: str, interval: str = "5 seconds"):
    """Write records to the topic (at least once); offsets checkpoint every ``interval``."""
    cols = ["key", "value"] + (["headers"] if "headers" in records.columns else [])
    writer = records.select(*cols).writeStream.format("kafka").options(**kafka_sink_options(bootstrap_servers, topic)).option(
        "checkpointLocation", checkpoint_dir
    )
    return start(writer, interval, wait=False)


def run_consume(
    spark: SparkSession,
    out_dir: str,
    *,
    replay_path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    group_id: str | None = None,
    interval: str | None = "5 seconds",
    max_files_per_trigger: int | None = None,
):
    """Replay a topic from its earliest offset into ``out_dir/messages``, each message once."""
    source = topic_stream(spark, replay_path=replay_path, bootstrap_servers=bootstrap_servers, topic=topic,
                          group_id=group_id, max_files_per_trigger=max_files_per_trigger)
    writer = consume_topic(source).writeStream.format("parquet").option("path", f"{out_dir.rstrip('/')}/messages").option(
        "checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint"
    )
    return start(writer, interval)


def consumed(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/messages").select("partition", "offset", "arrival_ms", "title")
