"""Word counts over text lines (``line_no``, ``value``)."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.functions.text import lower_words, split_tokens
from rivulet.operators.prefix import chunk_of, quantile_bounds, running

TOKEN_VIEW = "line_tokens"

# Case-kept word count over the token view.
WORD_COUNT_SQL = f"SELECT word, SUM(frequency) AS frequency FROM {TOKEN_VIEW} GROUP BY word"


def tokenize_lower(lines: DataFrame, *kept: str) -> DataFrame:
    """Non-empty lower-cased words, one row per occurrence, with ``one`` = 1 and the line's columns ``kept``."""
    exploded = lines.select("line_no", *kept, F.posexplode(lower_words(F.col("value"))).alias("pos", "word"))
    return exploded.select(
        "line_no", (F.col("pos") + 1).cast("int").alias("position"), "word", F.lit(1).cast("int").alias("one"), *kept
    )


def tokenize_cased(lines: DataFrame) -> DataFrame:
    """Case-kept tokens with the Java split rule for empty tokens."""
    exploded = lines.select("line_no", F.posexplode(split_tokens(F.col("value"))).alias("pos", "word"))
    return exploded.select("line_no", (F.col("pos") + 1).cast("int").alias("position"), "word")


def word_count_sql(lines: DataFrame) -> DataFrame:
    """Tokens exposed as a view and counted with SQL."""
    spark = lines.sparkSession
    tokens = lines.select(F.explode(split_tokens(F.col("value"))).alias("word"), F.lit(1).cast("bigint").alias("frequency"))
    tokens.createOrReplaceTempView(TOKEN_VIEW)
    return spark.sql(WORD_COUNT_SQL)


def word_count_lower(lines: DataFrame) -> DataFrame:
    tokens = lines.select(F.explode(lower_words(F.col("value"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_running(lines: DataFrame) -> DataFrame:
    """For every word occurrence, how often the word occurred so far.

    Occurrences are ordered by (line_no, position).  Lines are cut into chunks,
    so a very frequent word is counted by many tasks.
    """
    # The chunk is looked up once per line, not per word.
    chunked = lines.withColumn("line_chunk", chunk_of(F.col("line_no"), quantile_bounds(lines, "line_no")))
    tokens = tokenize_lower(chunked, "line_chunk")
    out = running(
        tokens, ["line_no", "position"], {"count": ("sum", F.lit(1).cast("bigint"))},
        partition_cols=["word"], chunk=F.col("line_chunk"),
    )
    return out.select("line_no", "position", "word", "count")


def approx_top_words(lines: DataFrame, k: int = 100, epsilon: float = 0.001) -> DataFrame:
    """Approximately the ``k`` most frequent lower-cased words, with over-estimated counts.

    Each estimate is at least the exact count and at most ``epsilon * N`` above
    it, N being the number of word occurrences.  Each task leaves one sketch of
    fixed size, so the shuffle does not grow with the vocabulary.
    """
    # A sketch that tracks m words is off by at most 2.625 / m of all occurrences; half of epsilon is
    # allowed here, as the sketch also leaves out words that are rarer than twice its error.
    tracked = max(k, ceil(2 * 2.625 / epsilon))
    tokens = lines.select(F.explode(lower_words(F.col("value"))).alias("word"))
    found = tokens.agg(F.expr(f"approx_top_k(word, {tracked}, {tracked})").alias("found")).select(F.inline("found"))
    ranking = F.col("count").desc(), F.col("item").asc()
    top = found.orderBy(*ranking).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*ranking)).cast("int").alias("rank"), F.col("item").alias("word"),
        F.col("count").alias("est_count"))
