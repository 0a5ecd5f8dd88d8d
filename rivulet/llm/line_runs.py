"""Deletes later copies of line runs that repeat within or across documents.

Lines become numbers, and prefix doubling names every run of a given length: a
run of 2h lines is the pair of its halves' names.  Positions with equal names are
an interval of the suffix order whose common prefix has at least that length.
Only equality matters here, so names are hashes and no order of all suffixes is
built; positions whose run occurs once leave, and doubling ends when none is left.
A run of any length is covered by two that doubling names.  Only DataFrame
operations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.tables import stored

TEXT = ("doc_id", "text_key")


def _run_names(lines: Column, length: int) -> Column:
    """A name for the run of ``length`` lines that starts at each position, by doubling."""
    names, reach = F.transform(lines, lambda line: F.xxhash64(line)), 1
    while reach < length:
        step = min(reach, length - reach)
        ahead = F.slice(names, step + 1, F.greatest(F.size(names) - step, F.lit(0)))
        names = F.transform(
            F.arrays_zip(F.slice(names, 1, F.size(ahead)).alias("near"), ahead.alias("far")),
            lambda pair: F.xxhash64(pair["near"], pair["far"]))
        reach += step
    return names


def _once(**values: Column) -> Column:
    """Columns that are computed once per row, also where functions over arrays use them for each element."""
    return F.inline(F.array(F.struct(*[value.alias(name) for name, value in values.items()])))


def _repeated(runs: DataFrame) -> DataFrame:
    """Those of ``runs(doc_id, start, at, name, ...)`` whose name occurs at several places, with the ``first`` one."""
    place = F.struct("doc_id", "start", "at")
    ends = runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("end"))
    several = ends.where("first.doc_id != end.doc_id or first.start != end.start")
    return runs.join(several.select("name", "first"), "name")


def _doubled(runs: DataFrame, length: int) -> DataFrame:
    """Runs of twice ``length`` lines: each of ``runs`` with the one that starts where it ends."""
    ahead = Window.partitionBy(*TEXT).orderBy("at").rangeBetween(length, length)
    paired = runs.withColumn("ahead", F.first(F.struct("name", "last")).over(ahead)).where("ahead is not null")
    return paired.select(*TEXT, "at", "start", "ahead.last", F.xxhash64("name", "ahead.name").alias("name"))


def _copied_runs(copies: DataFrame) -> DataFrame:
    """Per text its later copies as ``_runs``, in order; none lies within another.

    ``copies(doc_id, text_key, at, start, last, n, first)`` holds runs of doubled
    lengths.  Neighbours that continue the same earlier place are joined to one run.
    """
    in_text = Window.partitionBy(*TEXT).orderBy("start", F.desc("last"))
    reach = F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    longest = copies.withColumn("reach", reach).where("reach is null or last > reach")
    source = F.struct(F.col("first.doc_id"), F.col("first.at") - F.col("at"))
    longest = longest.withColumn("source", source).withColumn("before", F.lag(F.struct("source", (F.col("at") + F.col("n")).alias("end"))).over(in_text))
    follows = F.coalesce((F.col("before.source") == F.col("source")) & (F.col("at") <= F.col("before.end")), F.lit(False))
    numbered = longest.withColumn("run", F.sum((~follows).cast("int")).over(in_text))
    runs = numbered.groupBy(*TEXT, "run").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.min("at").alias("at"),
        F.max(F.col("at") + F.col("n")).alias("end"), F.min("first").alias("first"))
    return runs.groupBy(*TEXT).agg(F.sort_array(F.collect_list(F.struct("start", "last", "at", "end", "first"))).alias("_runs"))


def delete_repeated_runs(documents: DataFrame, min_lines: int = 1) -> DataFrame:
    """``documents`` with ``text`` less the later copies of repeated runs of at least ``min_lines`` lines.

    A single line that repeats is a run too, whatever its neighbours are.  All
    columns stay; ``n_lines``, ``n_removed`` and ``copied_runs`` are added and replace
    columns with those names.  ``copied_runs`` lists the deleted copies: ``line`` and
    ``n_lines``, and ``first_doc_id`` and ``first_line`` of an earlier place with the
    same lines; copies may overlap.  Lines count from 0.

    Lines are what line feeds separate.  Lines of white space alone take no part in
    runs and stay.  Of equal runs the one with the smallest doc_id and then position
    is first and kept; every line inside a later copy goes, also where copies
    overlap, so each distinct line stays at least once.  Documents with a null id or
    text are returned unchanged.  Rows that repeat a doc_id count as one place: a run
    is not a later copy of itself in them.
    """
    named, lines = documents.drop("n_lines", "n_removed", "copied_runs"), F.split("text", "\n", -1)
    columns = named.columns
    filled = F.expr("filter(transform(split(text, '\\n', -1), (line, i) -> struct(i as at, line as line)), x -> x.line rlike '\\\\S')")
    rows = named.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_key"), _once(at=filled["at"], line=filled["line"]))
    runs = F.transform(
        _run_names(F.col("line"), min_lines),
        lambda name, i: F.struct(i.alias("at"), F.get("at", i).alias("start"), F.get("at", i + (min_lines - 1)).alias("last"), name.alias("name")))
    found = stored(rows.where(F.size("at") >= min_lines).select(*TEXT, F.inline(runs)), "runs")

    levels, length = [], min_lines
    while not (level := stored(_repeated(found), "repeated-runs")).isEmpty():
        later = level.where("doc_id > first.doc_id or doc_id = first.doc_id and start > first.start")
        levels.append(later.select(*TEXT, "at", "start", "last", F.lit(length).alias("n"), "first"))
        found, length = _doubled(level, length), 2 * length
    if not levels:
        levels.append(level.select(*TEXT, "at", "start", "last", F.lit(length).alias("n"), "first"))
    gone = stored(_copied_runs(reduce(DataFrame.union, levels)), "copies").withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})

    joined = named.join(gone, (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_key")), "left")
    # Per copy: the first line after the copy before, the first line to delete, and the last one.
    bounds = F.expr("""transform(transform(_runs, (r, i) -> struct(if(i = 0, 0, _runs[i - 1].last + 1) as low, r.start as start, r.last as last)),
                                 r -> struct(r.low as low, greatest(r.low, r.start) as high, r.last as last))""")
    kept = F.expr(r"""concat(
        flatten(transform(_bounds, b -> concat(
            slice(_lines, b.low + 1, b.high - b.low),
            filter(slice(_lines, b.high + 1, b.last + 1 - b.high), line -> not line rlike '\\S')))),
        slice(_lines, element_at(_bounds, -1).last + 2, size(_lines)))""")
    n_removed = F.expr("aggregate(transform(_runs, (r, i) -> r.end - if(i = 0, r.at, greatest(r.at, _runs[i - 1].end))), 0L, (n, more) -> n + more)")
    copied = F.expr("""transform(_runs, r -> struct(
        r.start as line, r.end - r.at as n_lines, r.first.doc_id as first_doc_id, r.first.start as first_line))""")
    same = joined.where("_runs is null").select(
        *columns, F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed"),
        F.coalesce(copied, F.array()).alias("copied_runs"))
    changed = joined.where("_runs is not null").select(*columns, "_runs", _once(_lines=lines, _bounds=bounds))
    return same.union(changed.select(
        *[F.array_join(kept, "\n").alias("text") if c == "text" else c for c in columns],
        F.size("_lines").cast("long").alias("n_lines"), n_removed.alias("n_removed"), copied.alias("copied_runs")))
