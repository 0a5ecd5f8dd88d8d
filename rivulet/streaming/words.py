"""Streaming word counts over lines from a socket or replayed files.

``run_word_totals`` keeps one running total per lower-cased word in Spark's
state store and emits the changed totals each batch (update mode).
``run_running_counts`` emits a count for every word occurrence: the word's total
before the batch, kept as a table, plus its place among the batch's occurrences
in (line_no, position) order.  Each batch rewrites that table, one row per
distinct word.

Run as a program: ``python -m rivulet.streaming.words [host port] OUT_DIR``;
the socket is 127.0.0.1:9000 unless exactly two arguments precede OUT_DIR.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.plans.words import word_count_lower, word_count_running
from rivulet.sources.lines import socket_address
from rivulet.streaming.lines import LineNumbers, line_source
from rivulet.streaming.runner import start
from rivulet.streaming.state import BatchVersions


def run_word_totals(
    spark: SparkSession,
    out_dir: str,
    *,
    replay_path: str | None = None,
    host: str = "127.0.0.1",
    port: int = 9000,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Running total per word in update mode; each batch's changed totals are appended."""
    totals = word_count_lower(line_source(spark, replay_path, host, port, max_files_per_trigger))

    def append(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/totals/batch_id={batch_id}")

    writer = totals.writeStream.outputMode("update").foreachBatch(append).option(
        "checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint"
    )
    return start(writer, interval)


def final_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest total emitted for each word."""
    rows = spark.read.parquet(f"{out_dir.rstrip('/')}/totals")
    return rows.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


def run_running_counts(
    spark: SparkSession,
    out_dir: str,
    *,
    replay_path: str | None = None,
    host: str = "127.0.0.1",
    port: int = 9000,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """For every word occurrence, the word's count so far."""
    folder = out_dir.rstrip("/")
    numbers = LineNumbers(f"{folder}/_line_counts")
    totals = BatchVersions(f"{folder}/_totals")

    def count(batch: DataFrame, batch_id: int) -> None:
        before = totals.before(spark, batch_id)
        if before is None:
            before = spark.createDataFrame([], "word string, seen long")
        lines = numbers(batch, batch_id).persist()
        try:
            counted = word_count_running(lines).join(before, "word", "left")
            counted.select(
                "line_no", "position", "word", (F.col("count") + F.coalesce("seen", F.lit(0))).alias("count")
            ).write.mode("overwrite").parquet(f"{folder}/counts/batch_id={batch_id}")
            added = word_count_lower(lines).withColumnRenamed("count", "seen")
            totals.write(before.unionByName(added).groupBy("word").agg(F.sum("seen").alias("seen")), batch_id)
        finally:
            lines.unpersist()

    source = line_source(spark, replay_path, host, port, max_files_per_trigger)
    return start(source.writeStream.foreachBatch(count).option("checkpointLocation", f"{folder}/_checkpoint"), interval)


def main(argv: list[str]) -> None:
    *address, out_dir = argv
    host, port = socket_address(address)
    spark = SparkSession.builder.appName("running-word-count").getOrCreate()
    run_running_counts(spark, out_dir, host=host, port=port, interval="1 second").awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
