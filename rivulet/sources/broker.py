"""Message-broker topics as DataFrames with the broker source schema.

Live topics are read with Spark's ``kafka`` source.  A stored dump of a topic
(Parquet files with the same schema) can be replayed as a stream, file by file,
which is how jobs are exercised without a broker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.schemas import BROKER_SCHEMA
from rivulet.sources.stored_topic import StoredTopic


def kafka_source_options(
    bootstrap_servers: str,
    topic: str,
    group_id: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Options for ``readStream.format("kafka")``: one topic from its earliest offset."""
    opts = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if group_id:
        opts["kafka.group.id"] = group_id
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return opts


def kafka_sink_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def replay_glob(path: str) -> str:
    """A glob that matches exactly ``path``, so a single stored file can be streamed.

    Paths that already hold glob characters are used as they are.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return path[:-1] + f"[{path[-1]}]"


def file_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay stored Parquet files as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(replay_glob(path))


def stored_topic_stream(spark: SparkSession, path: str, until_us: int | None = None) -> DataFrame:
    """A stored topic as a stream that ends before ``until_us`` (epoch microseconds), or with its last message.

    A later run with the same checkpoint goes on from there.
    """
    if until_us is None:
        last = spark.read.schema(BROKER_SCHEMA).parquet(path).agg(F.max(F.unix_micros("timestamp"))).first()[0]
        until_us = (last or 0) + 1
    spark.dataSource.register(StoredTopic)
    return spark.readStream.format("stored_topic").option("path", path).option("until_us", str(until_us)).load()


def topic_stream(
    spark: SparkSession,
    *,
    stored_path: str | None = None,
    until_us: int | None = None,
    replay_path: str | None = None,
    bootstrap_servers: str | None = None,
    topic: str | None = None,
    group_id: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a stream: a live broker topic, or a stored one.

    ``stored_path`` is replayed by arrival time, up to ``until_us`` if given;
    ``replay_path`` file by file.
    """
    if stored_path:
        return stored_topic_stream(spark, stored_path, until_us)
    if replay_path:
        return file_stream(spark, replay_path, BROKER_SCHEMA, max_files_per_trigger)
    if not (bootstrap_servers and topic):
        raise ValueError("give stored_path, replay_path, or bootstrap_servers and topic")
    return spark.readStream.format("kafka").options(**kafka_source_options(bootstrap_servers, topic, group_id)).load()
