"""Streaming earliest-event-per-window jobs on ``key,epoch_millis`` lines.

``run_earliest_per_window`` applies the per-line watermark exactly (5 s
windows, 5 s delay, late lines ignored); a window is emitted once, when the
watermark passes its last instant, so windows still open at the end give no
rows.  ``run_earliest_native`` uses Spark's own watermark, which advances once
per micro-batch: with the same input it may keep lines that the per-line rule
drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.operators.windows import END, START, assign_tumbling
from rivulet.plans.keyed import DELAY_MS, WINDOW_MS, parse_keyed_lines
from rivulet.streaming.exact_windows import ExactWatermarkWindows
from rivulet.streaming.lines import LineNumbers, line_source
from rivulet.streaming.runner import start

EARLIEST_COLUMNS = (START, END, "key", "ts_ms", "line_no")


def _earliest(state: DataFrame | None, partial: DataFrame) -> DataFrame:
    rows = partial if state is None else state.unionByName(partial)
    return rows.groupBy(START, END, "key").agg(F.min("m").alias("m"))


class _EmitEarliest:
    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def __call__(self, closed: DataFrame, batch_id: int) -> None:
        closed.select(START, END, "key", F.col("m.ts_ms").alias("ts_ms"), F.col("m.line_no").alias("line_no")).write.mode(
            "overwrite"
        ).parquet(f"{self.out_dir}/rows/batch_id={batch_id}")


class _CountLate:
    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def __call__(self, late: DataFrame, batch_id: int) -> None:
        late.agg(F.count(F.lit(1)).alias("late_lines")).write.mode("overwrite").parquet(
            f"{self.out_dir}/late/batch_id={batch_id}"
        )


def run_earliest_per_window(
    spark: SparkSession,
    out_dir: str,
    *,
    replay_path: str | None = None,
    host: str = "127.0.0.1",
    port: int = 9000,
    on_error: str = "drop",
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    size_ms: int = WINDOW_MS,
    delay_ms: int = DELAY_MS,
):
    """Earliest on-time event per key and window with the per-line watermark."""
    processor = ExactWatermarkWindows(
        state_dir=f"{out_dir.rstrip('/')}/_state",
        delay_ms=delay_ms,
        order_cols=["line_no"],
        prepare=lambda batch: parse_keyed_lines(batch, on_error),
        assign=lambda df: assign_tumbling(df, "ts_ms", size_ms),
        partial=lambda pairs, events: pairs.groupBy(START, END, "key").agg(F.min(F.struct("ts_ms", "line_no")).alias("m")),
        merge=_earliest,
        emit=_EmitEarliest(out_dir),
        on_late=_CountLate(out_dir),
    )
    source = line_source(spark, replay_path, host, port, max_files_per_trigger)
    numbers = LineNumbers(f"{out_dir.rstrip('/')}/_line_counts")

    def process(batch: DataFrame, batch_id: int) -> None:
        processor(numbers(batch, batch_id), batch_id)

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint")
    return start(writer, interval)


def earliest_output(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/rows").select(*EARLIEST_COLUMNS)


def run_earliest_native(
    spark: SparkSession,
    out_dir: str,
    *,
    replay_path: str | None = None,
    host: str = "127.0.0.1",
    port: int = 9000,
    interval: str | None = None,
    max_files_per_trigger: int | None = None,
    size: str = "5 seconds",
    delay: str = "5 seconds",
):
    """Earliest event per key and window with Spark's per-batch watermark (append mode).

    Lines from a socket have no number here, so ``line_no`` is null for them.
    """
    lines = line_source(spark, replay_path, host, port, max_files_per_trigger)
    if "line_no" not in lines.columns:
        lines = lines.withColumn("line_no", F.lit(None).cast("bigint"))
    events = parse_keyed_lines(lines, on_error="drop")
    agg = (
        events.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", size).alias("w"), "key")
        .agg(F.min(F.struct("ts_ms", "line_no")).alias("m"))
        .select(F.unix_millis(F.col("w.start")).alias(START), F.unix_millis(F.col("w.end")).alias(END), "key",
                F.col("m.ts_ms").alias("ts_ms"), F.col("m.line_no").alias("line_no"))
    )
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", f"{out_dir.rstrip('/')}/rows").option(
        "checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoint"
    )
    return start(writer, interval)
