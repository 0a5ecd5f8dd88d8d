"""Toxicity scores from a weighted lexicon matched by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and
digits or signs that stand for letters become plain letters.  The lexicon holds
beginnings of words, whole words and pairs of words.  It is learned from labelled
texts; longer entries that turn out harmless are kept with weight 0 and so act
as exceptions to the shorter entries they begin with.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import ceil, log

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rivulet.llm.tables import stored
from rivulet.llm.words import shingle_set

#: Look-alikes (Cyrillic, Greek, full stops of other alphabets left alone) and the letters they stand for.
HOMOGLYPHS = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u",
}
#: Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FOLDED = str.maketrans(HOMOGLYPHS | SUBSTITUTES)
WORD = re.compile(r"[^\W_]+")
#: Lengths of word beginnings that the lexicon may hold.
STEMS = range(4, 9)


def folded(text: str | None) -> str:
    """The text's words after folding, each between single spaces; a single space for a text without words."""
    words = WORD.findall((text or "").lower().translate(FOLDED))
    return f" {' '.join(words)} " if words else " "


def entries(text: str | None) -> set[str]:
    """All lexicon entries that could match in a text."""
    words = folded(text).split()
    found = {f" {a} {b} " for a, b in zip(words, words[1:])}
    for word in set(words):
        found.add(f" {word} ")
        found.update(f" {word[:n]}" for n in STEMS if n < len(word))
    return found


@dataclass(frozen=True)
class Lexicon:
    """Weights by entry, and the logistic curve from length-normalised weight to a score."""

    weights: tuple[tuple[str, float], ...]
    slope: float
    shift: float

    def weight(self, text: str | None) -> float:
        """Sum over words of the weight of the longest entry that starts there, per doubling of the text's length."""
        text, best = folded(text), {}
        automaton = _automaton(self.weights)
        if len(automaton):
            for end, (length, weight) in automaton.iter(text):
                start = end - length
                if length > best.get(start, (0, 0.0))[0]:
                    best[start] = (length, weight)
        return sum(weight for _, weight in best.values()) / log(2 + text.count(" "), 2)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.weight(text) + self.shift, -500, 500))))


@lru_cache(maxsize=4)
def _automaton(weights: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry, weight in weights:
        automaton.add_word(entry, (len(entry), weight))
    if weights:
        automaton.make_automaton()
    return automaton


def _chosen(counts: pd.DataFrame, toxic: int, clean: int, least: float, support: int) -> dict[str, float]:
    """Entries that tell toxic from clean documents, and the exceptions to them.

    An entry needs log odds of ``least`` and ``support`` toxic documents.  It gives
    way to a longer one that is found in nearly as many of them.
    """
    odds = np.log((counts["toxic"] + 0.5) / (toxic + 1)) - np.log((counts["clean"] + 0.5) / (clean + 1))
    rated = sorted(zip(counts["entry"], odds, counts["toxic"], counts["clean"]), key=lambda row: (len(row[0]), row[0]))
    telling = {e: t for e, weight, t, _ in rated if weight >= least and t >= support and " " not in e[1:-1]}
    longer: dict[str, int] = {}
    for entry, found in telling.items():
        for n in range(STEMS[0] + 1, len(entry)):
            longer[entry[:n]] = max(found, longer.get(entry[:n], 0))
    chosen: dict[str, float] = {}
    for entry, weight, found, harmless in rated:
        if entry in telling and longer.get(entry, 0) < 0.9 * found:
            chosen[entry] = float(weight)
        elif weight < 0 and harmless > 1 and any(entry[:n] in chosen for n in range(STEMS[0] + 1, len(entry))):
            chosen[entry] = 0.0
    return chosen


def _curve(weights: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve by Newton's method, held back by two made-up documents."""
    x = np.column_stack([np.append(weights, [0.0, weights.max(initial=0.0) + 1]), np.ones(len(weights) + 2)])
    y, b = np.append(toxic, [0.0, 1.0]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-4]), x.T @ (y - p) - np.array([1e-2, 1e-4]) * b)
    return float(b[0]), float(b[1])


@F.pandas_udf(LongType())
def _sketch(texts: pd.Series) -> pd.Series:
    """The least shingle hash of each text, which copies and most near copies share."""
    least = [shingles[:1].view(np.int64) for shingles in map(shingle_set, texts)]
    return pd.Series([int(x[0]) if len(x) else 0 for x in least], dtype="int64")


def draw(labelled: DataFrame, per_class: int = 1500, seed: int = 7) -> DataFrame:
    """At most ``per_class`` rows with ``toxic`` 1 and as many with 0, by a hash of doc_id; rows without an id are left out."""
    order, named = F.xxhash64(F.lit(seed), "doc_id"), labelled.where("doc_id is not null")
    drawn = [named.where(F.col("toxic") == y).orderBy(order, "doc_id").limit(per_class) for y in (1, 0)]
    return drawn[0].union(drawn[1])


def learn_lexicon(labelled: DataFrame, per_class: int = 1500, least: float = 2.5, seed: int = 7) -> Lexicon:
    """Learns from at most ``per_class`` toxic and as many clean rows of ``labelled(doc_id, text, toxic)``.

    Rows are drawn by a hash of doc_id, and copies among them count once, so that
    no copied text teaches its own words.  Labels other than 0 and 1 and null texts
    are ignored.  Without toxic or clean rows the lexicon is empty and every score
    lies below 0.5.
    """
    usable = labelled.where("text is not null").select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    sample = draw(usable, per_class, seed).repartition(32, "doc_id").withColumn("sketch", _sketch("text"))
    sample = stored(sample.dropDuplicates(["sketch"]), "labelled")
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon((), 1.0, -1.0)

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                yield pd.DataFrame({"entry": list(entries(text))}).assign(toxic=label)

    counts = sample.select("text", "toxic").mapInPandas(listed, "entry string, toxic int").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    counts = stored(counts.where("toxic + clean > 2"), "entries")
    # So many toxic documents that chance gives not one such entry among all that were counted.
    support = max(3, ceil(log(1 + counts.count()) / log((toxic + clean) / toxic)))
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    telling = counts.where((odds >= least) & (F.col("toxic") >= support))
    begins = F.substring("entry", 1, STEMS[0] + 1)
    known = [row[0] for row in telling.select(begins).distinct().collect()]
    harmless = counts.where((odds < 0) & begins.isin(known))
    chosen = _chosen(telling.union(harmless).toPandas(), toxic, clean, least, support)
    lexicon = Lexicon(tuple(chosen.items()), 1.0, 0.0)

    def weighed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"weight": [lexicon.weight(t) for t in batch["text"]], "toxic": batch["toxic"]})

    points = sample.select("text", "toxic").mapInPandas(weighed, "weight double, toxic int").toPandas().sort_values(["weight", "toxic"])
    return Lexicon(lexicon.weights, *_curve(points["weight"].to_numpy(), points["toxic"].to_numpy(float)))


def toxicity_score(text: Column, lexicon: Lexicon) -> Column:
    """Score (0 to 1) of each whole text; null and empty ones get that of a text without matches."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([lexicon.score(text) for text in texts], dtype=float)

    return scored(text)
