"""Phrases whose words belong together, mined from a weighted de Bruijn graph of word sequences.

Texts are cut into pieces at punctuation and line ends.  The nodes of the graph are
sequences of ``LONGEST - 1`` words and its edges sequences of ``LONGEST``, each of
which joins two overlapping nodes and weighs as much as it occurs.

1.  Only edges are counted in the texts, along with the shorter sequences that end a
    piece.  Words that never stand side by side often enough end a piece too, since
    no frequent phrase spans them.  A bit map of fixed size tells such pairs; when
    many pairs share its bits, more edges are counted, but no count changes.
2.  A node occurs as often as its outgoing edges together plus its occurrences at the
    end of a piece, and so on down to single words.
3.  Frequent edges that follow each other without a branch are joined into one path,
    a fixed expression.
4.  Counts of all parts are known then, and every phrase is scored by its weakest cut.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.tables import stored
from rivulet.llm.words import mixed, sequence_hashes, word_spans

#: Words of an edge.
LONGEST = 4
#: Bits of the map of frequent word pairs, 16 MB however large the corpus is.
PAIR_BITS = 1 << 27
#: Bytes of text that are counted together.
TOGETHER = 1 << 21

_PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
_BLANKS = re.compile(rb"[ \t]+")


def _chunks(texts: list[str]) -> Iterator[bytes]:
    """Texts in lower case with one line feed at every piece end, about ``TOGETHER`` bytes at a time."""
    waiting, n = [], 0
    for text in texts:
        raw = _BLANKS.sub(b" ", text.encode().lower().translate(_PIECE_ENDS))
        start = 0
        while start < len(raw):
            # A longer text is cut at a piece end; a longer piece stays whole.
            end = len(raw) if len(raw) - start <= TOGETHER else raw.find(b"\n", start + TOGETHER)
            end = len(raw) if end < 0 else end
            waiting.append(raw[start:end])
            n, start = n + end - start, end + 1
            if n >= TOGETHER:
                yield b"\n".join(waiting)
                waiting, n = [], 0
    if waiting:
        yield b"\n".join(waiting)


def _words_and_pairs(raw: bytes, language: str) -> tuple:
    """Spans and hashes of all words, which words are followed by another in their piece, and hashes of those pairs."""
    starts, ends, hashes = word_spans(raw)
    piece = np.searchsorted(np.flatnonzero(np.frombuffer(raw, np.uint8) == 10), starts)
    followed = np.append(piece[1:] == piece[:-1], False)[:len(starts)]
    salt = np.uint64(int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "big"))
    pairs = np.append(mixed(sequence_hashes(hashes, 2) ^ salt), np.uint64(0))[:len(starts)]
    return starts, ends, hashes, followed, pairs


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            for raw in _chunks(texts.tolist()):
                *_, followed, pairs = _words_and_pairs(raw, language)
                pair, n = np.unique(pairs[followed], return_counts=True)
                yield pd.DataFrame({"pair": pair.view(np.int64), "n": n})


def _frequent_pairs(texts: DataFrame, min_count: int) -> np.ndarray:
    """A bit for each slot that a pair with ``min_count`` occurrences falls into."""
    counts = texts.mapInPandas(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    slot = counts.where(F.col("n") >= min_count).select((F.pmod("pair", F.lit(PAIR_BITS)) + 1).alias("slot"))
    blocks = slot.groupBy(F.bitmap_bucket_number("slot").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    bits = np.zeros((PAIR_BITS >> 15, 1 << 12), np.uint8)
    for row in blocks.toLocalIterator():
        bits[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _count_edges(frequent):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = frequent.value
        for batch in batches:
            for language, texts in batch.groupby("lang")["text"]:
                for raw in _chunks(texts.tolist()):
                    starts, ends, hashes, followed, pairs = _words_and_pairs(raw, language)
                    slot = (pairs & np.uint64(PAIR_BITS - 1)).astype(np.int64)
                    followed &= (bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
                    # Words from each word on, up to the end of its piece.
                    reach = np.ones(len(starts), np.int64)
                    for _ in range(LONGEST - 1):
                        reach = np.where(followed, np.minimum(np.append(reach[1:], 0) + 1, LONGEST), 1)
                    for length in range(1, LONGEST + 1):
                        at = np.flatnonzero(reach == length)
                        _, first, n = np.unique(sequence_hashes(hashes, length)[at], return_index=True, return_counts=True)
                        spans = zip(starts[at[first]].tolist(), ends[at[first] + length - 1].tolist())
                        phrases = np.array([raw[a:b].decode() for a, b in spans], dtype=object)
                        yield pd.DataFrame({"lang": np.full(len(n), language, object), "phrase": phrases, "words": length, "n": n})

    return count


def count_phrases(documents: DataFrame, min_count: int = 30) -> DataFrame:
    """``(lang, phrase, words, n)`` of all phrases of up to ``LONGEST`` words that occur ``min_count`` times in a language.

    ``documents`` has ``text`` and ``lang``; see :func:`collocations` for what counts as a
    word.  One more row per language has a null phrase and all its words counted.
    """
    texts = documents.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    frequent = documents.sparkSession.sparkContext.broadcast(_frequent_pairs(texts, min_count))
    edges = texts.mapInPandas(_count_edges(frequent), "lang string, phrase string, words int, n long")
    edges = stored(edges.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")), "edges")
    level, levels = edges.where(F.col("words") == LONGEST), []
    for length in range(LONGEST, 0, -1):
        levels.append(level.where(F.col("n") >= min_count))
        if length > 1:
            # Outgoing edges of the shorter sequence, and its occurrences at piece ends.
            flow = level.withColumn("phrase", F.substring_index("phrase", " ", length - 1)).union(
                edges.where(F.col("words") == length - 1))
            level = flow.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).select(
                "lang", "phrase", F.lit(length - 1).alias("words"), "n")
    levels.append(edges.groupBy("lang").agg(F.sum("n").alias("n")).select(
        "lang", F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("words"), "n"))
    counted = levels[0]
    for other in levels[1:]:
        counted = counted.union(other)
    return stored(counted, "phrases")


def _parts(phrases: DataFrame) -> DataFrame:
    """Every phrase of two words or more that lies inside a longer one, with the longer one's columns as ``whole``."""
    spans = [(length, last) for length in range(2, LONGEST) for last in range(length, LONGEST + 1)]
    inside = F.array(*[
        F.when((F.col("words") >= last) & (F.col("words") > length),
               F.substring_index(F.substring_index("phrase", " ", last), " ", -length)) for length, last in spans])
    return phrases.select("lang", F.explode(F.array_compact(inside)).alias("part"), F.struct("phrase", "n").alias("whole"))


def fixed_expressions(phrases: DataFrame) -> DataFrame:
    """``(lang, phrase, path_words)``: every frequent edge, and the words of the unbranched path that it lies on."""
    name = F.concat_ws("\n", "lang", "phrase")
    edges = phrases.where(F.col("words") == LONGEST).select(
        "lang", "phrase", name.alias("edge"), F.substring_index("phrase", " ", LONGEST - 1).alias("source"),
        F.substring_index("phrase", " ", 1 - LONGEST).alias("target"))
    into = edges.groupBy("lang", F.col("target").alias("node")).agg(F.count("*").alias("n_in"), F.min("edge").alias("a"))
    out = edges.groupBy("lang", F.col("source").alias("node")).agg(F.count("*").alias("n_out"), F.min("edge").alias("b"))
    steps = into.where("n_in = 1").join(out.where("n_out = 1"), ["lang", "node"]).select("a", "b")
    paths = components(steps)
    sizes = paths.groupBy("component").agg((F.count("*") + LONGEST - 1).alias("path_words"))
    named = paths.join(sizes, "component").select(F.col("node").alias("edge"), "path_words")
    return edges.join(named, "edge", "left").select("lang", "phrase", F.coalesce("path_words", F.lit(LONGEST)).alias("path_words"))


def collocations(documents: DataFrame, min_count: int = 30, covered: int = 80, best: int | None = 2000) -> DataFrame:
    """The phrases of two to four words per language that stick together most.

    ``documents`` has ``text`` and ``lang``; a null text counts as empty, a null
    language as ``und``.  A-Z are lower-cased, pieces end at ``. , ; : ! ?`` and line
    ends, and words at spaces and tabs.  A phrase occurs ``a`` times, at least
    ``min_count``.  A cut into two parts that occur ``l`` and ``r`` times has the
    score 2,000,000 a / (l + r), rounded down; the lowest one counts, of equal ones
    the first.  A phrase is left out if a longer frequent one around it occurs
    ``covered`` percent as often.

    Returns the ``best`` phrases of each language, or all if that is None: ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language), ``score`` and
    ``path_words``, the words of the longest fixed expression that holds the phrase
    (null if none does).  Repeated rows count again; an empty table gives no rows.
    """
    counted = count_phrases(documents, min_count)
    phrases = counted.where("words > 0")
    counts = phrases.select("lang", "phrase", "n")
    cut = (
        phrases.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
        .withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
        .join(counts.toDF("lang", "left", "l"), ["lang", "left"]).join(counts.toDF("lang", "right", "r"), ["lang", "right"])
        .withColumn("score", F.expr("2000000 * cast(n as decimal(20, 0)) div (l + r)"))
    )
    weakest = cut.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    parts = _parts(phrases.where("words > 2"))
    around = parts.groupBy("lang", F.col("part").alias("phrase")).agg(F.max("whole.n").alias("longer"))
    free = weakest.join(around, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order).cast("long"))
    ranked = stored(ranked if best is None else ranked.where(F.col("rank") <= best), "ranked")
    paths = stored(fixed_expressions(phrases), "paths")
    holding = parts.select("lang", F.col("part").alias("held"), F.col("whole.phrase").alias("phrase")).union(
        paths.select("lang", F.col("phrase").alias("held"), "phrase"))
    longest = holding.join(paths, ["lang", "phrase"]).groupBy("lang", F.col("held").alias("phrase")).agg(
        F.max("path_words").alias("path_words"))
    total = counted.where("words = 0").select("lang", "n")
    return ranked.join(total, "lang").join(longest, ["lang", "phrase"], "left").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score", "path_words")
