"""Mixes sources of documents to target weights by Pareto order sampling.

Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import stored

#: Parts into which one step cuts the range of ranks; two steps leave 1/16,777,216 of a source to sort.
CUTS = 4096
#: Documents of a source that may change sides to bring its words nearer to the target.
SWAPS = 3


def word_count(text: Column) -> Column:
    """Runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` from ``sizes(source, source_size)``.

    Sources in code-point order, null last, take ``weights`` in turn and divide
    ``share`` times the total size.  A target stops at ``most`` times its source's
    size and the excess goes to the others by weight, until none is above.

    With sources ordered by size over weight, the full ones come first: a source
    is full if, after filling all before it, its share by weight of what is left
    fills it too.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    filling = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(by_name) - 1) % len(weights) + 1)
    rated = sizes.withColumn("weight", weight).withColumn("pool", F.sum("source_size").over(every) * F.lit(float(share)))
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("pool") - F.lit(float(most)) * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    level = left / F.sum("weight").over(after)
    rated = rated.withColumn("level", level).withColumn(
        "full", F.col("level") * F.col("weight") >= F.lit(float(most)) * F.col("source_size"))
    open_level = F.max(F.when(~F.col("full"), F.col("level"))).over(every)
    return rated.select("source", "source_size", F.when(F.col("full"), F.lit(float(most)) * F.col("source_size"))
                        .otherwise(open_level * F.col("weight")).alias("target"))


def _narrowed(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits ``rows(source, want, rank, place, size)`` into parts that fit whole and the part where ``want`` is reached.

    ``place`` in [0, 1] is the rank seen from the current part; for the second
    result it and ``want`` are carried on to the next step.
    """
    parts = rows.withColumn("part", F.floor(F.col("place") * CUTS))
    sums = parts.groupBy("source", "part").agg(F.sum("size").alias("held"))
    upto = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("before", F.coalesce(F.sum("held").over(upto), F.lit(0)))
    sums = sums.withColumnsRenamed({"source": "of", "part": "at"})
    placed = parts.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")))
    inside = placed.where("before + held <= want")
    across = placed.where("before < want and before + held > want").withColumns({
        "want": F.col("want") - F.col("before"), "place": F.col("place") * CUTS - F.col("part")})
    return inside.select(rows.columns), across.select(rows.columns)


def _per_source(rows: DataFrame, table: DataFrame) -> DataFrame:
    """Joins a stored table with one row per source; Spark broadcasts it if its files are small."""
    return rows.join(table.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")), "left").drop("_of")


def _ranked(rows: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Adds the plan of each row's source and the row's rank, null where nothing is drawn."""
    rows = _per_source(rows, plan)
    chance = F.col("_want") / F.col("source_size")
    luck = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"), "size"), 12) + 0.5) / F.lit(float(2**52))
    odds = (luck / (1 - luck)) / (chance / (1 - chance))
    return rows.withColumn("_rank", F.when(F.expr("_want > 0 and size > 0"), odds / (1 + odds)))


def _drawn(rows: DataFrame, cuts: DataFrame, swaps: list[DataFrame]) -> DataFrame:
    """Adds whether the sample holds each ranked row: up to its source's cut, but for swapped ranks."""
    rows = _per_source(rows, cuts)
    drawn = F.coalesce(F.col("_rank") <= F.col("_cut"), F.lit(False))
    for i, swap in enumerate(swaps):
        rows = _per_source(rows, swap.withColumnRenamed("_swap", f"_swap{i}"))
        drawn = drawn != F.coalesce(F.col("_rank") == F.col(f"_swap{i}"), F.lit(False))
    return rows.withColumn("_drawn", drawn)


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = (3.0, 1.0, 2.0), share: float = 1.5, most: float = 2.0, seed: int = 7,
) -> DataFrame:
    """How often each document enters a mix of ``share`` times the corpus, with sources at target weights.

    Returns ``documents(doc_id, text, source, ...)`` with ``size`` (words),
    ``source_size``, ``target`` (words wanted from the source), ``copies`` and
    ``taken`` (``copies * size``), which replace columns with those names.

    A source whose target is r times its size takes floor(r) certain copies of
    each document.  The rest of the target is a Pareto order sample: documents are
    ranked by random odds over inclusion odds, and the lowest ranks are taken until
    their words come nearest to the rest.  Then, up to ``SWAPS`` times, the one
    document whose size closes the remaining gap best changes sides.  Random numbers
    are hashes of the seed, doc_id and size, so reruns agree, and repeated rows are
    taken together.  Null and empty texts have no words and get certain copies only.
    An empty table gives no rows.
    """
    documents = documents.drop("size", "source_size", "target", "copies", "taken").withColumn("size", word_count(F.col("text")))
    sized = stored(documents.select("doc_id", "source", "size"), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = source_targets(totals, list(weights), share, most).withColumn("_certain", F.floor(ratio + 1e-12))
    plan = stored(plan.withColumn("_want", F.greatest(F.col("target") - F.col("_certain") * F.col("source_size"), F.lit(0.0))), "targets")
    rows = _ranked(sized, plan, seed)

    first = rows.where("_rank is not null").select(
        "source", F.col("_want").alias("want"), F.col("_rank").alias("rank"), F.col("_rank").alias("place"), "size")
    inside, across = _narrowed(first)
    deeper, last = _narrowed(across)
    ordered = Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    nearest = last.withColumn("upto", F.sum("size").over(ordered)).where("upto - size / 2 <= want").drop("upto")
    cuts = stored(inside.union(deeper).union(nearest).groupBy("source").agg(F.max("rank").alias("_cut")), "cuts")

    swaps: list[DataFrame] = []
    for _ in range(SWAPS):
        chosen = _drawn(rows, cuts, swaps)
        held = F.sum(F.when(F.col("_drawn"), F.col("size")).otherwise(0))
        gaps = stored(chosen.groupBy("source").agg((F.first("_want") - held).alias("gap")), "gaps")
        miss = F.abs(F.abs("gap") - F.col("size"))
        fitting = _per_source(chosen, gaps).where(
            F.col("_rank").isNotNull() & (F.col("_drawn") == (F.col("gap") < 0)) & (miss < F.abs("gap")))
        swaps.append(stored(fitting.groupBy("source").agg(F.min_by("_rank", F.struct(miss, "_rank")).alias("_swap")), "swaps"))

    mixed = _drawn(_ranked(documents, plan, seed), cuts, swaps)
    copies = F.col("_certain") + F.col("_drawn").cast("long")
    return mixed.select(*documents.columns, "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken"))
