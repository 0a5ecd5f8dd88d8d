"""Numbering and landing the lines of a live socket.

Run as a program: ``python -m rivulet.streaming.lines [host port] OUT_DIR``.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.prefix import dense_index
from rivulet.sources.lines import FILE_PLACE, replayed_lines, replayed_values, socket_address, socket_lines
from rivulet.streaming.runner import start
from rivulet.streaming.state import BatchVersions

CHUNK_LINES = 100_000


def line_source(spark: SparkSession, replay_path: str | None, host: str, port: int, max_files_per_trigger: int | None) -> DataFrame:
    """Replayed files, which hold line numbers, or a live socket, which has none."""
    if replay_path:
        return replayed_lines(spark, replay_path, max_files_per_trigger)
    return socket_lines(spark, host, port)


def number_lines(batch: DataFrame, first: int = 0) -> DataFrame:
    """Adds ``line_no``: ``first``, ``first + 1``, ... in arrival order.

    The socket source deals the lines of a batch to its partitions in turn, so a
    line's place is its position in the partition, then the partition's number.
    """
    if set(FILE_PLACE) <= set(batch.columns):
        placed, order = batch, list(FILE_PLACE)
    else:
        place = F.monotonically_increasing_id()
        placed = batch.withColumn("_place", place).withColumns(
            {"_turn": F.col("_place").bitwiseAND(F.lit(2**33 - 1)), "_partition": F.shiftright("_place", 33)}
        ).drop("_place")
        order = ["_turn", "_partition"]
    chunk = F.struct(*[F.floor(F.col(c) / CHUNK_LINES).alias(c) if c in ("row_index", "_turn") else F.col(c)
                       for c in order if c != "_partition"])
    numbered = dense_index(placed, order, "line_no", chunk=chunk)
    return numbered.withColumn("line_no", F.col("line_no") + F.lit(first)).drop(*order)


class LineNumbers:
    """Numbers the lines of consecutive batches; the count so far is kept under ``state_dir``.

    Batches that already hold ``line_no`` stay as they are.
    """

    def __init__(self, state_dir: str):
        self.counts = BatchVersions(state_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        if "line_no" in batch.columns:
            return batch
        before = self.counts.before(batch.sparkSession, batch_id)
        first = 0 if before is None else before.first()["n_lines"]
        self.counts.write(batch.agg((F.count(F.lit(1)) + F.lit(first)).alias("n_lines")), batch_id)
        return number_lines(batch, first)


def run_land_lines(
    spark: SparkSession,
    out_dir: str,
    *,
    replay_path: str | None = None,
    host: str = "127.0.0.1",
    port: int = 9000,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
):
    """Lands every line once as ``(seq, value)``, numbered from 0 without gaps over the whole stream."""
    folder = out_dir.rstrip("/")
    if replay_path:
        source = replayed_values(spark, replay_path, max_files_per_trigger)
    else:
        source = socket_lines(spark, host, port)
    numbers = LineNumbers(f"{folder}/_line_counts")

    def land(batch: DataFrame, batch_id: int) -> None:
        numbered = numbers(batch, batch_id).select(F.col("line_no").alias("seq"), "value")
        numbered.write.mode("overwrite").parquet(f"{folder}/lines/batch_id={batch_id}")

    return start(source.writeStream.foreachBatch(land).option("checkpointLocation", f"{folder}/_checkpoint"), interval)


def landed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/lines").select("seq", "value")


def main(argv: list[str]) -> None:
    *address, out_dir = argv
    host, port = socket_address(address)
    spark = SparkSession.builder.appName("land-lines").getOrCreate()
    run_land_lines(spark, out_dir, host=host, port=port, interval="1 second").awaitTermination()


if __name__ == "__main__":
    main(sys.argv[1:])
