"""Running aggregates in a total order without a one-task window.

A plain ``Window.orderBy(...)`` (or a window partitioned by a hot key) sends every
row of the group to one task.  Here the order is cut into chunks: each chunk is
aggregated on its own, the chunk totals (a table of one row per key and chunk)
are turned into carry-in values with a small window, and every row finishes
its running value inside its own chunk.  A hot key is spread over many chunks.

Chunks are either given as a column that never decreases along the order or cut at approximate quantiles of the leading
order column, so chunks hold similar numbers of rows.  The chunk of a row must
be a pure function of the row: every branch of the plan has to agree on it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "_chunk"

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


#: Chunks per shuffle partition, so that hashing leaves no task without any.
CHUNKS_PER_PARTITION = 4


def quantile_bounds(df: DataFrame, col: str, n_chunks: int | None = None) -> list[float]:
    """At most ``n_chunks - 1`` sorted, distinct approximate quantiles of ``col``.

    The number of chunks follows the cluster's shuffle partitions, not the rows.
    The error of a quantile is a quarter of a chunk.
    """
    n = n_chunks or CHUNKS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    probs = [i / n for i in range(1, n)]
    return sorted(set(df.stat.approxQuantile(col, probs, 1 / (4 * n)))) if probs else []


def chunk_of(value: Column, bounds: Sequence[float]) -> Column:
    """How many ``bounds`` (sorted) are at or below ``value``.

    A binary search in an array literal: each row does ``log2(len(bounds))``
    comparisons, and the expression stays small however many chunks there are.
    """
    if not bounds:
        return F.lit(0)
    x = value.cast("double")
    size = 1 << len(bounds).bit_length()
    padded = F.array(*[F.lit(float(b)) for b in [*bounds, *[float("inf")] * (size - len(bounds))]])
    steps = [size >> i for i in range(1, size.bit_length())]
    return F.aggregate(
        F.array(*[F.lit(s) for s in steps]),
        F.lit(0),
        lambda found, step: F.when(F.element_at(padded, found + step) <= x, found + step).otherwise(found),
    )


def with_chunk_of(df: DataFrame, col: str, bounds: Sequence[float], name: str = CHUNK) -> DataFrame:
    """Add ``name``: the chunk of ``col`` under ``bounds`` (see :func:`chunk_of`)."""
    return df.withColumn(name, chunk_of(F.col(col), bounds))


def running(
    df: DataFrame,
    order_cols: Sequence[str],
    aggs: Mapping[str, tuple[str, Column]],
    partition_cols: Sequence[str] = (),
    chunk: Column | None = None,
    n_chunks: int | None = None,
    inclusive: bool = True,
) -> DataFrame:
    """Add one running aggregate column per entry of ``aggs``.

    ``aggs`` maps an output name to ``(kind, column)`` with kind ``sum``, ``max``
    or ``min``.  The value covers the rows of the same ``partition_cols`` that
    come before the row in ``order_cols`` (which must be a total order), and the
    row itself when ``inclusive``.  With nothing to cover, sums are 0 and
    max/min are null.
    """
    if chunk is None:
        chunked = with_chunk_of(df, order_cols[0], quantile_bounds(df, order_cols[0], n_chunks))
    else:
        chunked = df.withColumn(CHUNK, chunk)

    # Structs compare equal where both hold nulls, so rows with a null key are a group too.
    group = ["_group"] if partition_cols else []
    if partition_cols:
        chunked = chunked.withColumn("_group", F.struct(*partition_cols))
    keys = [*group, CHUNK]
    totals = chunked.groupBy(*keys).agg(
        *[_AGGS[kind](col).alias(name) for name, (kind, col) in aggs.items()]
    )
    before = Window.partitionBy(*group).orderBy(CHUNK).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = totals.select(
        *keys,
        *[_AGGS[kind](F.col(name)).over(before).alias(f"_carry_{name}") for name, (kind, _) in aggs.items()],
    )
    if not partition_cols:
        # One row per chunk: its size is fixed by the chunk count.
        carry = F.broadcast(carry)
    else:
        # It grows with the groups, so it must not be gathered on the driver to be broadcast.
        carry = carry.hint("merge")
    joined = chunked.join(carry, on=keys, how="left")

    frame_end = Window.currentRow if inclusive else -1
    within = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, frame_end)
    out = joined
    for name, (kind, col) in aggs.items():
        local = _AGGS[kind](col).over(within)
        carried = F.col(f"_carry_{name}")
        if kind == "sum":
            value = F.coalesce(carried, F.lit(0)) + F.coalesce(local, F.lit(0))
        elif kind == "max":
            value = F.greatest(carried, local)
        else:
            value = F.least(carried, local)
        out = out.withColumn(name, value)
    return out.drop(CHUNK, *group, *[f"_carry_{name}" for name in aggs])


def dense_index(df: DataFrame, order_cols: Sequence[str], name: str = "idx", chunk: Column | None = None) -> DataFrame:
    """Number the rows 0, 1, 2, ... in ``order_cols`` order (a total order)."""
    out = running(df, order_cols, {name: ("sum", F.lit(1).cast("bigint"))}, chunk=chunk)
    return out.withColumn(name, F.col(name) - 1)
