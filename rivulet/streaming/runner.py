"""Starting streaming queries: live with a processing-time trigger, or to the end of stored input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def with_trigger(writer: DataStreamWriter, interval: str | None) -> DataStreamWriter:
    """``interval`` like ``'5 seconds'`` for a live job; ``None`` drains the available input and stops."""
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def start(writer: DataStreamWriter, interval: str | None, wait: bool | None = None) -> StreamingQuery:
    """Start the query; when it drains stored input (no interval), wait for it to finish."""
    query = with_trigger(writer, interval).start()
    if wait if wait is not None else interval is None:
        query.awaitTermination()
    return query


def read_output(spark, path: str, columns) -> DataFrame:
    return spark.read.parquet(path).select(*columns)
