"""Text lines as a stream: from a line socket, or replayed from stored files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.schemas import LINE_SCHEMA
from rivulet.sources.broker import file_stream

DEFAULT_HOST = "127.0.0.1"
DEFAULT_PORT = 9000

#: Orders the lines of replayed files: oldest file first, then the row within the file.
FILE_PLACE = ("file_modification_time", "file_path", "row_index")


def socket_address(args: Sequence[str]) -> tuple[str, int]:
    """Host and port from exactly two arguments, else the local default."""
    if len(args) == 2:
        return args[0], int(args[1])
    return DEFAULT_HOST, DEFAULT_PORT


def socket_lines(spark: SparkSession, host: str = DEFAULT_HOST, port: int = DEFAULT_PORT) -> DataFrame:
    """Lines read as a TCP client, as ``received_at`` and ``value``.

    A stream cannot number its rows; :class:`rivulet.streaming.lines.LineNumbers`
    does so batch by batch.  A socket cannot be replayed, so a restarted job sees
    only new lines; land them in a table for anything that must survive a restart.
    """
    raw = spark.readStream.format("socket").option("host", host).option("port", str(port)).option(
        "includeTimestamp", "true"
    ).load()
    return raw.select(F.col("timestamp").alias("received_at"), "value")


def replayed_values(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored lines without their numbers, as a socket delivers them, with each line's place in its file."""
    stored = file_stream(spark, path, LINE_SCHEMA, max_files_per_trigger)
    place = [F.col(f"_metadata.{name}").alias(name) for name in FILE_PLACE]
    return stored.select("value", *place)


def replayed_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return file_stream(spark, path, LINE_SCHEMA, max_files_per_trigger)
