"""Rankings that change over time: the first ``n`` of a group after each step.

A key's value holds from the step that set it until the step that sets it again.
Ranking every key after every step would copy each value to all steps it lasts.
Here the steps of a group are the leaves of a binary tree, and a value goes to the
few nodes that make up its stretch of steps.  Each node keeps its first ``n`` values,
and a step's ranking is the first ``n`` of the nodes above it.  So no task holds a
group, and the work grows with the logarithm of its steps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.operators.ranking import top_n


def covering_nodes(first: Column, end: Column) -> Column:
    """Tree nodes ``(level, place)`` that together cover the leaves from ``first`` up to, not including, ``end``.

    Node ``place`` of a level covers ``2 ** level`` leaves; of each level at most two are needed.
    """
    def of_level(level):
        width = F.call_function("shiftleft", F.lit(1).cast("long"), level)
        low, high = F.ceil(first / width), F.floor(end / width)
        open_ = low < high
        return F.array(
            F.when(open_ & (low % 2 == 1), F.struct(level.alias("level"), low.alias("place"))),
            F.when(open_ & (high % 2 == 1), F.struct(level.alias("level"), (high - 1).alias("place"))))

    levels = F.sequence(F.lit(0), F.ceil(F.log2(end - first + 1)).cast("int"))
    return F.array_distinct(F.array_compact(F.flatten(F.transform(levels, of_level))))


def rankings_over_time(changes: DataFrame, group: Sequence[str], step: str, key: Sequence[str], entry: Column, n: int) -> DataFrame:
    """``(*group, step, ranking)``: the ``n`` least entries of each group after every step that changed something.

    ``changes`` has one row per group, key and step at which the key's ``entry``, a struct
    that orders the keys, was set.  ``ranking`` is the sorted array of entries.
    """
    later = F.lead(step).over(Window.partitionBy(*group, *key).orderBy(step))
    return rankings_of_lasting(changes.select(*group, step, later.alias("_later"), entry.alias("_entry")), group, step, "_later", "_entry", n)


def rankings_of_lasting(values: DataFrame, group: Sequence[str], since: str, until: str, entry: str, n: int) -> DataFrame:
    """``(*group, since, ranking)``: the ``n`` least entries of each group at every step where a value begins or ends.

    Each row of ``values`` holds an ``entry``, a struct that orders the keys, from the
    step ``since`` up to, not including, ``until`` (null: for good).  ``ranking`` is the
    sorted array of entries.  Rows with the same stretch of steps should be cut to their
    first ``n`` before.
    """
    step = "_step"
    steps = values.select(*group, F.explode(F.array_compact(F.array(since, until))).alias(step)).distinct()
    whole = Window.partitionBy(*group)
    steps = steps.withColumn("_at", F.row_number().over(whole.orderBy(step)).cast("long") - 1).withColumn(
        "_end", F.count("*").over(whole))
    begun = values.join(steps.withColumnRenamed(step, since), [*group, since])
    ended = steps.select(*group, F.col(step).alias(until), F.col("_at").alias("_until"))
    lasting = begun.join(ended, [*group, until], "left").withColumn("_until", F.coalesce("_until", "_end"))
    placed = lasting.select(*group, F.col(entry).alias("_entry"), F.inline(covering_nodes(F.col("_at"), F.col("_until"))))
    node = [*group, "level", "place"]
    kept = top_n(placed, node, [F.col("_entry")], n).groupBy(*node).agg(F.collect_list("_entry").alias("_kept"))
    levels = F.sequence(F.lit(0), F.ceil(F.log2(F.col("_end") + 1)).cast("int"))
    above = steps.withColumn("level", F.explode(levels)).withColumn("place", F.expr("shiftright(_at, level)"))
    met = above.join(kept, node).groupBy(*group, step).agg(F.flatten(F.collect_list("_kept")).alias("_met"))
    return met.select(*group, F.col(step).alias(since), F.slice(F.sort_array("_met"), 1, n).alias("ranking"))
