"""Prepares a training corpus: drops toxic texts, repeated lines, near duplicates and benchmark leaks, then mixes sources.

``run(spark, folder)`` applies the stages to ``documents.parquet`` in that folder.
Each stage takes the session, what the stage before kept and the folder, and
returns the columns of documents; the last one adds the number of the copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.decontamination import drop_contaminated
from rivulet.llm.jobs import lexicon_from_labels
from rivulet.llm.line_runs import delete_repeated_runs
from rivulet.llm.mixing import mix_sources
from rivulet.llm.near_duplicates import drop_near_duplicates, near_duplicates
from rivulet.llm.tables import stored
from rivulet.llm.toxicity import toxicity_score
from rivulet.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under 0.5; null and empty texts stay."""
    lexicon = lexicon_from_labels(docs, read_table(spark, folder, "labels"))
    return docs.where(toxicity_score(F.col("text"), lexicon) < 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents less later copies of line runs; those of which only white space is left go."""
    left = delete_repeated_runs(docs).where(r"n_removed = 0 or text rlike '\\S'")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return left.withColumn("n_chars", n_chars).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with a shingle similarity of 0.8 or more.

    Near copies lose their common lines in the stage before, and what is left of them
    resembles nothing.  So documents are compared as first stored, and then as they are now.
    """
    stored_texts = read_table(spark, folder, "documents").select("doc_id", "text")
    whole = stored(stored_texts.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"), "whole-texts")
    copies = near_duplicates(whole).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("not kept")
    return drop_near_duplicates(stored(docs.join(copies, "doc_id", "left_anti"), "first-copies"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item and no long part of one, as lines of it may be gone already."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix takes it, numbered by ``copy``."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The mixed corpus; every stage's result is written to the shared checkpoint folder and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
