"""Per-record event-time watermarks over a stored, ordered log.

The watermark before a record is ``greatest(0, largest event time of all earlier
records) - delay``; the watermark after it also covers the record itself.  The
running maximum is computed with :func:`rivulet.operators.prefix.running`, so no
single task sees the whole log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.operators.prefix import running


def with_watermark_ms(
    df: DataFrame,
    order_cols: Sequence[str],
    ts_col: str,
    delay_ms: int,
    name: str = "watermark_ms",
    after: bool = False,
    chunk: Column | None = None,
    n_chunks: int | None = None,
    carry_max_ms: int | None = None,
    rank_name: str | None = None,
) -> DataFrame:
    """Add the watermark before (or, with ``after``, after) each record.

    ``carry_max_ms`` is the largest event time seen before ``df`` starts, for
    logs processed in consecutive pieces.  ``rank_name`` also adds each record's
    position in the order, computed in the same pass.
    """
    aggs = {"_max_ts": ("max", F.col(ts_col))}
    if rank_name:
        aggs["_seen"] = ("sum", F.lit(1).cast("bigint"))
    out = running(df, order_cols, aggs, chunk=chunk, n_chunks=n_chunks, inclusive=after)
    seen = F.greatest(F.coalesce(F.col("_max_ts"), F.lit(0)), F.lit(0), F.lit(carry_max_ms or 0))
    out = out.withColumn(name, seen - F.lit(delay_ms)).drop("_max_ts")
    if rank_name:
        # Records before this one (exclusive frame) or up to it (inclusive): a 0- or 1-based arrival rank.
        out = out.withColumnRenamed("_seen", rank_name)
    return out


def window_is_late(window_end_ms: Column, watermark_ms: Column) -> Column:
    """A window has fired once its last instant is at or behind the watermark."""
    return window_end_ms - F.lit(1) <= watermark_ms
