"""Stretches of text that repeat themselves, found with string synchronising sets.

A run is a stretch of words that repeats with a period: words that far apart are
equal.  Periods up to ``DIRECT`` are found by comparing neighbours.  For the others
the scale ``t`` doubles from step to step, and each step finds periods from ``t`` to
``2 t - 1`` (Kempa & Kociumaka, "String Synchronizing Sets"):

*   Every sequence of ``t`` words has a hash.  A position is selected if the least
    hash of the sequences that start up to ``t`` words after it lies at either end.
    Whether it is selected depends on its next ``2 t`` words alone, so equal contexts
    are selected alike, and every ``t`` positions hold a selected one.
*   Sequences inside a run with a period up to ``t / 4`` are left out, since there all
    contexts are alike.  Those runs are known from smaller scales.
*   Two successive selected positions with equal contexts propose their distance as a
    period.  Comparing the words themselves confirms it and finds both ends.

A run of four periods or more always holds such a pair, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.words import mixed

#: Longest period that is found by comparing neighbours; the first scale comes after it.
DIRECT = 3
#: A run holds its period so many times at least, and so many words.
REPEATS, WORDS = 4, 6
#: Words of several texts that are searched together; a longer text is searched alone.
TOGETHER = 1_000_000

_SPREAD = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.iinfo(np.uint64).max


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, from running minima to both sides of fixed cuts."""
    n = len(values)
    cut = np.full(-(-n // width) * width, _NONE, np.uint64)
    cut[:n] = values
    cut = cut.reshape(-1, width)
    ahead = np.minimum.accumulate(cut, axis=1).ravel()
    behind = np.minimum.accumulate(cut[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def _equal_steps(one: np.ndarray, other: np.ndarray) -> int:
    """How many first values agree; looks at ever longer pieces."""
    done, piece = 0, 64
    while done < len(one):
        differs = one[done:done + piece] != other[done:done + piece]
        if differs.any():
            return done + int(differs.argmax())
        done, piece = done + piece, 2 * piece
    return len(one)


def _neighbour_runs(words: np.ndarray, period: int) -> Iterator[tuple[int, int, int]]:
    equal = np.zeros(max(0, len(words) - period) + 2, bool)
    equal[1:-1] = words[period:] == words[:-period]
    edges = np.flatnonzero(equal[1:] != equal[:-1])
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start >= (REPEATS - 1) * period:
            yield start, end - start + period, period


def _proposals(hashes: np.ndarray, scale: int, covered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Selected positions whose context comes again, and the distance to its next occurrence."""
    usable = np.where(covered[:len(hashes)], _NONE, hashes)
    least = _window_minimum(usable, scale + 1)
    ends = np.minimum(usable[:len(least)], usable[scale:scale + len(least)])
    chosen = np.flatnonzero((least == ends) & (least != _NONE))
    context = mixed(hashes[chosen] * _SPREAD + hashes[chosen + scale])
    order = np.argsort(context, kind="stable")
    again = context[order[1:]] == context[order[:-1]]
    first, second = chosen[order[:-1][again]], chosen[order[1:][again]]
    near = (second - first >= scale) & (second - first < 2 * scale)
    order = np.argsort(first[near], kind="stable")
    return first[near][order], (second - first)[near][order]


def find_runs(words: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in texts that lie one after the other.

    ``words`` numbers equal words alike.  Each text ends with a number that occurs
    nowhere else, counted in its ``sizes`` entry, so no run crosses texts.
    """
    found: dict[tuple[int, int], int] = {}
    for period in range(1, DIRECT + 1):
        for start, length, _ in _neighbour_runs(words, period):
            found.setdefault((start, length), period)
    at, scale = np.arange(len(words)), 1
    hashes = mixed(words.astype(np.uint64) + _SPREAD)
    while True:
        # Only texts that can hold four periods of this scale go on.
        long = np.repeat(sizes > REPEATS * scale, sizes)
        sizes = sizes[sizes > REPEATS * scale]
        if not len(sizes):
            break
        at, hashes = at[long[:len(at)]], hashes[long[:len(hashes)]]
        if scale > DIRECT:
            covered = np.zeros(len(at) + 1, np.int64)
            for (start, length), period in found.items():
                if REPEATS * period <= scale <= length:
                    place = np.searchsorted(at, start)
                    if place < len(at) and at[place] == start:
                        covered[place] += 1
                        covered[min(len(at), place + length - scale + 1)] -= 1
            reached: dict[int, int] = {}
            for place, period in zip(*map(np.ndarray.tolist, _proposals(hashes, scale, np.cumsum(covered) > 0))):
                place = int(at[place])
                if place + period < reached.get(period, 0):
                    continue
                ahead = _equal_steps(words[place:-period], words[place + period:])
                behind = _equal_steps(words[:place][::-1], words[period:place + period][::-1])
                reached[period] = place + ahead + period
                if ahead + behind >= (REPEATS - 1) * period:
                    found.setdefault((place - behind, ahead + behind + period), period)
        if len(hashes) <= scale:
            break
        hashes = mixed(hashes[:-scale] * _SPREAD + hashes[scale:])
        scale *= 2
    return sorted((start, length, period) for (start, length), period in found.items() if length >= WORDS)


def _searched(texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int, int]], str]]:
    """Runs of every text, given as its words, and its text without the repeats."""
    sizes = np.array([len(words) + 1 for words in texts])
    ends = np.cumsum(sizes)
    numbers = np.empty(ends[-1], np.int64)
    inside = np.ones(ends[-1], bool)
    inside[ends - 1] = False
    flat = np.array([word for words in texts for word in words], dtype=object)
    numbers[inside] = pd.factorize(flat)[0]
    numbers[ends - 1] = -1 - np.arange(len(texts))
    runs: list[list] = [[] for _ in texts]
    for start, length, period in find_runs(numbers, sizes):
        text = int(np.searchsorted(ends, start, side="right"))
        runs[text].append((start - int(ends[text] - sizes[text]), length, period))
    results = []
    for words, own in zip(texts, runs):
        if own:
            kept = np.ones(len(words), bool)
            for start, length, period in own:
                kept[start + period:start + length] = False
            words = [words[i] for i in np.flatnonzero(kept)]
        results.append((own, b" ".join(words).decode()))
    return results


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        results, waiting, n = [], [], 0
        for text in batch["text"]:
            words = (text or "").encode().split()
            if waiting and n + len(words) > TOGETHER:
                results += _searched(waiting)
                waiting, n = [], 0
            waiting.append(words)
            n += len(words) + 1
        results += _searched(waiting) if waiting else []
        runs = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own, _ in results]
        yield pd.DataFrame({"doc_id": batch["doc_id"], "runs": runs, "collapsed": [text for _, text in results]})


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Finds and collapses repetition inside each text.

    Returns one row per row of ``documents(doc_id, text, ...)``: ``doc_id``;
    ``runs``, every ``(start, length, period)`` in words, by start and then period;
    and ``collapsed``, the text with the first period of each run only, its words
    joined by one space.  Words are separated by ASCII white space and compared
    byte by byte.  A run holds at least six words and its smallest period four
    times, and can't be extended.  Null and empty texts have no runs and collapse
    to an empty text; repeated rows give equal results.  A text is searched as a
    whole in memory, which takes about a hundred bytes a word.
    """
    texts = documents.select(F.col("doc_id").cast("string"), "text")
    found = texts.mapInPandas(_search, "doc_id string, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def run_report(found: DataFrame) -> DataFrame:
    """Per row of :func:`periodic_runs`: the run with the most repeats, and digests of all runs and of the collapsed text.

    Among equal numbers of repeats the first run counts, then the one with the
    smaller period.  Without a run its columns are null.
    """
    most = F.aggregate(
        "runs", F.get("runs", F.lit(0)),
        lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    text = F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n"))))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), most.alias("most"), text.alias("lines"), "collapsed").select(
        "doc_id", "n_runs", "most.start", "most.length", "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2("lines", 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
