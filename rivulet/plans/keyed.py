"""Keyed event-time jobs over ``key,epoch_millis`` lines.

Lines arrive in ``line_no`` order.  The watermark before a line is the greatest
of 0 and every earlier accepted event time, minus 5 s.  A line is late, and
ignored by the windowed job, when its 5 s window's last instant is at or behind
that watermark; a line behind the watermark whose window is still open counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.functions.keyed import key_field, parsed_millis, reject_reason
from rivulet.functions.timecols import floor_to, millis_to_timestamp
from rivulet.operators.prefix import chunk_of, quantile_bounds
from rivulet.operators.watermark import window_is_late, with_watermark_ms
from rivulet.operators.windows import END, START, assign_tumbling, in_windows

WINDOW_MS = 5_000
DELAY_MS = 5_000


def parse_keyed_lines(lines: DataFrame, on_error: str = "fail") -> DataFrame:
    """Accepted lines as (line_no, key, ts_ms, event_time).

    The first rejected line stops the job, unless ``on_error='drop'`` leaves it out.
    """
    reason = reject_reason(F.col("value"))
    df = lines.withColumn("_reason", reason)
    if on_error == "fail":
        df = df.withColumn(
            "_reason",
            F.when(F.col("_reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("malformed key,millis line "), F.col("line_no").cast("string")))),
        )
    elif on_error != "drop":
        raise ValueError("on_error must be 'drop' or 'fail'")
    accepted = df.where(F.col("_reason").isNull())
    ts = parsed_millis(F.col("value"))
    return accepted.select(
        "line_no", key_field(F.col("value")).alias("key"), ts.alias("ts_ms"), millis_to_timestamp(ts).alias("event_time")
    )


def keyed_line_rejects(lines: DataFrame) -> DataFrame:
    rejected = lines.withColumn("reason", reject_reason(F.col("value")))
    return rejected.where(F.col("reason").isNotNull()).select("line_no", "value", "reason")


def _chunk(lines: DataFrame) -> Column:
    """Chunks of the running watermark, cut at quantiles of the raw line numbers."""
    return chunk_of(F.col("line_no"), quantile_bounds(lines, "line_no"))


def watermark_trace_keyed(lines: DataFrame, delay_ms: int = DELAY_MS) -> DataFrame:
    """Each accepted line's event time and the watermark after it."""
    parsed = parse_keyed_lines(lines, on_error="drop")
    traced = with_watermark_ms(parsed, ["line_no"], "ts_ms", delay_ms, after=True, chunk=_chunk(lines))
    return traced.select("line_no", "key", "ts_ms", "watermark_ms")


def classify_lines(lines: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS, on_error: str = "drop") -> DataFrame:
    """Accepted lines with their window, the watermark before them and ``late``."""
    parsed = parse_keyed_lines(lines, on_error)
    marked = with_watermark_ms(parsed, ["line_no"], "ts_ms", delay_ms, chunk=_chunk(lines))
    windowed = assign_tumbling(marked, "ts_ms", size_ms)
    return windowed.withColumn("late", window_is_late(F.col(END), F.col("watermark_ms")))


def earliest_per_window(lines: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS, on_error: str = "fail") -> DataFrame:
    """Per key and window, the earliest on-time event (first arrival among equal times).

    A malformed line stops the job, unless ``on_error='drop'``.
    """
    on_time = classify_lines(lines, size_ms, delay_ms, on_error).where(~F.col("late"))
    agg = on_time.groupBy(START, END, "key").agg(F.min(F.struct("ts_ms", "line_no")).alias("m"))
    return agg.select(START, END, "key", F.col("m.ts_ms").alias("ts_ms"), F.col("m.line_no").alias("line_no"))


def late_keyed_lines(lines: DataFrame) -> DataFrame:
    late = classify_lines(lines).where(F.col("late"))
    return late.select("line_no", "key", "ts_ms", START, "watermark_ms")


def late_share_per_hour(lines: DataFrame, hour_ms: int = 3_600_000) -> DataFrame:
    classified = classify_lines(lines)
    agg = classified.where(in_windows(F.col("ts_ms"), hour_ms)).groupBy(floor_to(F.col("ts_ms"), hour_ms).alias("hour_start_ms"), "key").agg(
        F.sum((~F.col("late")).cast("bigint")).alias("n_on_time"), F.sum(F.col("late").cast("bigint")).alias("n_late")
    )
    return agg


def window_contents_keyed(lines: DataFrame) -> DataFrame:
    """All on-time events of each key and window, in arrival order."""
    on_time = classify_lines(lines).where(~F.col("late"))
    agg = on_time.groupBy(START, END, "key").agg(F.sort_array(F.collect_list(F.struct("line_no", "ts_ms"))).alias("evs"))
    return agg.select(
        START, END, "key",
        F.transform("evs", lambda e: e["line_no"]).alias("line_nos"),
        F.transform("evs", lambda e: e["ts_ms"]).alias("ts_list"),
    )


def keyed_window_counts(lines: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Events per key and tumbling window over every accepted line, late ones included."""
    windowed = assign_tumbling(parse_keyed_lines(lines, on_error="drop"), "ts_ms", size_ms)
    return windowed.groupBy(START, END, "key").agg(
        F.count(F.lit(1)).alias("n_lines"), F.min("ts_ms").alias("min_ts_ms"), F.max("ts_ms").alias("max_ts_ms")
    )


def closed_earliest_per_window(lines: DataFrame, size_ms: int = WINDOW_MS, delay_ms: int = DELAY_MS) -> DataFrame:
    """Rows of :func:`earliest_per_window` whose window closed under the final watermark."""
    rows = earliest_per_window(lines, size_ms, delay_ms, on_error="drop")
    parsed = parse_keyed_lines(lines, on_error="drop")
    final_wm = parsed.agg(F.greatest(F.coalesce(F.max("ts_ms"), F.lit(0)), F.lit(0)) - F.lit(delay_ms)).scalar()
    return rows.where(window_is_late(F.col(END), final_wm))
