"""Event-time windows on epoch-millisecond columns.

Windows are half open, ``[start, start + size)``, with starts at multiples of
``slide``.  Each event lies in a span of consecutive windows.  Events of a group
with the same span are aggregated first, so a hot key contributes one row per
``slide``.  Then the windows of a group are cut into stretches within which its
events, and so its aggregates, stay the same.  A group with few events has few
stretches, however many windows they last; rankings and sums over groups combine
stretches before anything is copied to single windows.

A time so close to the ends of the 64-bit range that a window around it would cross
them lies in no window; :func:`outside_windows` lists such rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.timecols import floor_to
from rivulet.operators.ranking import top_n

START = "window_start_ms"
END = "window_end_ms"
#: Bounds of a stretch of windows: its first start, and the first start after it.
FIRST, UNTIL = "first_start_ms", "until_start_ms"


def in_windows(ms: Column, size_ms: int, slide_ms: int = 0) -> Column:
    """Whether all windows around ``ms`` have bounds within 64 bits."""
    room = size_ms + slide_ms
    return ms.between(-(1 << 63) + room, (1 << 63) - 1 - room)


def outside_windows(df: DataFrame, ms_col: str, size_ms: int, slide_ms: int = 0) -> DataFrame:
    """Rows whose time is too extreme for any window, to report or repair them."""
    return df.where(~in_windows(F.col(ms_col), size_ms, slide_ms))


def window_starts(ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every window that contains ``ms``."""
    low = floor_to(ms - F.lit(size_ms), slide_ms) + F.lit(slide_ms)
    return F.sequence(low, floor_to(ms, slide_ms), F.lit(slide_ms).cast("bigint"))


def assign_sliding(df: DataFrame, ms_col: str, size_ms: int, slide_ms: int) -> DataFrame:
    """One row per input row and window containing it, with window bounds."""
    df = df.where(in_windows(F.col(ms_col), size_ms, slide_ms))
    return df.withColumn(START, F.explode(window_starts(F.col(ms_col), size_ms, slide_ms))).withColumn(
        END, F.col(START) + F.lit(size_ms)
    )


def assign_tumbling(df: DataFrame, ms_col: str, size_ms: int) -> DataFrame:
    start = floor_to(F.col(ms_col), size_ms)
    return df.where(in_windows(F.col(ms_col), size_ms)).withColumn(START, start).withColumn(END, start + F.lit(size_ms))


def with_span(df: DataFrame, ms_col: str, size_ms: int, slide_ms: int, closed_start: Column | None = None) -> DataFrame:
    """Add the span of windows that contain each row: starts from ``FIRST`` up to, not including, ``UNTIL``.

    Windows that start at or before ``closed_start`` (null: none) are left out.  Rows in no window are dropped.
    """
    df = df.where(in_windows(F.col(ms_col), size_ms, slide_ms))
    before = F.col(ms_col) - F.lit(size_ms)
    if closed_start is not None:
        before = F.greatest(before, closed_start)
    spans = df.withColumns({FIRST: floor_to(before, slide_ms) + F.lit(slide_ms), UNTIL: floor_to(F.col(ms_col), slide_ms) + F.lit(slide_ms)})
    return spans if closed_start is None else spans.where(F.col(FIRST) < F.col(UNTIL))


def stretches(spans: DataFrame, group_cols: Sequence[str], aggs: Mapping[str, Column], size_ms: int, slide_ms: int,
              apart: Sequence[str] = ()) -> DataFrame:
    """Aggregates per group for each stretch ``FIRST`` to ``UNTIL`` of windows that hold the same rows of ``spans``.

    Every window that holds rows of a group lies in exactly one stretch of that group.  A
    task puts a group's rows in order, so rows with equal spans should be aggregated before.
    Rows of a group that differ in ``apart`` share its stretches but aren't added up.
    """
    # In steps, as milliseconds could cross the ends of the 64-bit range.
    reach = size_ms // slide_ms + 2
    near = Window.partitionBy(*group_cols).orderBy(F.expr(f"{FIRST} div {slide_ms}")).rangeBetween(-reach, reach)
    cuts = F.array_union(F.collect_set(FIRST).over(near), F.collect_set(UNTIL).over(near))
    cut = spans.withColumn("_cuts", cuts).withColumn(
        "_cuts", F.sort_array(F.filter("_cuts", lambda at: (at >= F.col(FIRST)) & (at <= F.col(UNTIL)))))
    parts = cut.select("*", F.posexplode(F.slice("_cuts", 1, F.size("_cuts") - 1)).alias("_part", "_from"))
    parts = parts.withColumn(UNTIL, F.get("_cuts", F.col("_part") + 1)).withColumn(FIRST, F.col("_from"))
    return parts.groupBy(FIRST, UNTIL, *group_cols, *apart).agg(*[c.alias(name) for name, c in aggs.items()])


def each_window(rows: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Copy rows to every window of their stretch, with window bounds instead of ``FIRST`` and ``UNTIL``."""
    starts = F.sequence(F.col(FIRST), F.col(UNTIL) - F.lit(slide_ms), F.lit(slide_ms).cast("bigint"))
    others = [c for c in rows.columns if c not in (FIRST, UNTIL)]
    return rows.select(F.explode(starts).alias(START), *others).select(START, (F.col(START) + F.lit(size_ms)).alias(END), *others)


def top_per_window(rows: DataFrame, order: Sequence[Column], n: int, size_ms: int, slide_ms: int) -> DataFrame:
    """The first ``n`` rows of every window in ``order`` (a total order), numbered by ``rank``.

    Stretches with the same bounds meet in the same windows, so only the first ``n`` of
    them can reach a rank, and only those are copied to their windows.
    """
    able = top_n(rows, [FIRST, UNTIL], order, n).drop("rank")
    return top_n(each_window(able, size_ms, slide_ms), [START], order, n)


def sliding_stretches(
    df: DataFrame,
    ms_col: str,
    group_cols: Sequence[str],
    size_ms: int,
    slide_ms: int,
    sums: Mapping[str, Column],
    firsts: Mapping[str, Column] | None = None,
    first_order: Column | None = None,
    closed_start: Column | None = None,
) -> DataFrame:
    """Per group and stretch of equal windows: sums of ``sums`` and the ``firsts`` of the earliest row.

    ``firsts`` are read from the row with the smallest ``first_order`` (a struct
    that totally orders the rows, such as arrival time, partition and offset).
    """
    firsts = dict(firsts or {})
    span_aggs = {name: F.sum(expr) for name, expr in sums.items()}
    aggs = {name: F.sum(name) for name in sums}
    if firsts:
        span_aggs["_first"] = F.min(F.struct(first_order.alias("o"), *[e.alias(n) for n, e in firsts.items()]))
        aggs["_first"] = F.min("_first")
    spans = with_span(df, ms_col, size_ms, slide_ms, closed_start).groupBy(FIRST, UNTIL, *group_cols).agg(
        *[c.alias(name) for name, c in span_aggs.items()])
    out = stretches(spans, group_cols, aggs, size_ms, slide_ms)
    return out.select(FIRST, UNTIL, *group_cols, *sums, *[F.col(f"_first.{name}").alias(name) for name in firsts])


def sliding_aggregate(
    df: DataFrame,
    ms_col: str,
    size_ms: int,
    slide_ms: int,
    sums: Mapping[str, Column],
    firsts: Mapping[str, Column],
    first_order: Column,
) -> DataFrame:
    """Per window over all rows: sums of ``sums`` and the ``firsts`` of the earliest row (see :func:`sliding_stretches`).

    Rows are aggregated by span, of which there are few, and those are copied to their windows.
    """
    first = F.min(F.struct(first_order.alias("o"), *[e.alias(n) for n, e in firsts.items()])).alias("_first")
    spans = with_span(df, ms_col, size_ms, slide_ms).groupBy(FIRST, UNTIL).agg(*[F.sum(e).alias(n) for n, e in sums.items()], first)
    out = each_window(spans, size_ms, slide_ms).groupBy(START, END).agg(*[F.sum(n).alias(n) for n in sums], F.min("_first").alias("_first"))
    return out.select(START, END, *sums, *[F.col(f"_first.{name}").alias(name) for name in firsts])


def apply_to_windows(df: DataFrame, group_cols: Sequence[str], fn, schema) -> DataFrame:
    """Hand each window's rows (one pandas DataFrame per group) to ``fn``.

    For functions that need a whole window at once; built-in aggregates are
    preferable whenever they can express the result, since they combine
    partially before the shuffle.
    """
    return df.groupBy(*group_cols).applyInPandas(fn, schema)
