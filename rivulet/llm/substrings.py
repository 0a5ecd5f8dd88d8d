"""Removes passages that an earlier document already holds, with suffix automata.

A suffix automaton of all earlier documents would have to visit every document,
which grows with the square of the corpus.  So each document is its own reference
shard, and hashes find which shards a document has to be streamed against:

1.  Every window of ``window`` words names its least inner word sequence.  Only
    documents that share such a name with another one go on.
2.  Of those, hashes of whole windows find the first document with each window.
3.  The automaton of a first document is built where its readers are, once for
    every ``READERS`` of them, and their passages are streamed through it.  Its
    matching statistics alone decide which words go.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.tables import stored
from rivulet.llm.words import distinct, sequence_hashes, word_hashes

#: Passages that are streamed through one copy of an automaton.
READERS = 250


class SuffixAutomaton:
    """All word sequences of a text, for finding the longest one that ends at each word of another."""

    def __init__(self, words: Iterable[bytes | None]) -> None:
        self.steps: list[dict] = [{}]
        self.links, self.lengths, last = [-1], [0], 0
        for word in words:
            state = len(self.steps)
            self.steps.append({})
            self.lengths.append(self.lengths[last] + 1)
            self.links.append(0)
            at = last
            while at >= 0 and word not in self.steps[at]:
                self.steps[at][word] = state
                at = self.links[at]
            if at >= 0:
                self.links[state] = self._ending(at, word)
            last = state

    def _ending(self, at: int, word: bytes | None) -> int:
        """The state of exactly the longest sequence at ``at`` and ``word``, split off if it shared one."""
        target = self.steps[at][word]
        if self.lengths[target] == self.lengths[at] + 1:
            return target
        copy = len(self.steps)
        self.steps.append(dict(self.steps[target]))
        self.lengths.append(self.lengths[at] + 1)
        self.links.append(self.links[target])
        self.links[target] = copy
        while at >= 0 and self.steps[at].get(word) == target:
            self.steps[at][word] = copy
            at = self.links[at]
        return copy

    def spans(self, words: list[bytes], least: int) -> list[tuple[int, int]]:
        """Maximal half-open ranges covered by matches of at least ``least`` words."""
        found: list[tuple[int, int]] = []
        state = length = 0
        for end, word in enumerate(words, 1):
            while state and word not in self.steps[state]:
                state = self.links[state]
                length = self.lengths[state]
            state = self.steps[state].get(word, 0)
            length = length + 1 if state else 0
            if length >= least:
                start = end - length
                while found and found[-1][1] >= start:
                    start = min(start, found.pop()[0])
                found.append((start, end))
        return found


def window_names(words: np.ndarray, window: int) -> np.ndarray:
    """For each window the least hash of its inner sequences of two fifths of its length."""
    inner = max(1, window * 2 // 5)
    least, reach = sequence_hashes(words, inner), 1
    while reach < window - inner + 1:
        step = min(reach, window - inner + 1 - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    return least


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _profiles(texts: DataFrame, window: int) -> DataFrame:
    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = (text or "").encode().split()
                names = distinct(window_names(word_hashes(text), window)) if len(words) >= window else np.zeros(0, np.uint64)
                rows.append((len(words), _digest(words), names.view(np.int64)))
            yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True), pd.DataFrame(rows, columns=["n_words", "sha256", "names"])], axis=1)

    named = texts.withColumn("doc_id", F.col("doc_id").cast("string"))
    return named.mapInPandas(profile, "doc_id string, text_key long, n_words long, sha256 string, names array<long>").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def _windows(suspects: DataFrame, window: int) -> DataFrame:
    """``(doc_id, hash)`` of every window whose name occurs in another document too."""
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, names in zip(batch["doc_id"], batch["text"], batch["names"]):
                words = word_hashes(text)
                shared = np.isin(window_names(words, window).view(np.int64), names)
                yield pd.DataFrame({"hash": distinct(sequence_hashes(words, window)[shared]).view(np.int64)}).assign(doc_id=doc_id)

    return suspects.mapInPandas(listed, "hash long, doc_id long")


def _passages(suspects: DataFrame, window: int) -> DataFrame:
    """Stretches of windows with the same first document, as text."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text_key, text, repeats in zip(batch["doc_id"], batch["text_key"], batch["text"], batch["repeats"]):
                words, hashes = text.encode().split(), sequence_hashes(word_hashes(text), window).view(np.int64)
                known = np.array([(r["hash"], r["first"]) for r in repeats], np.int64)
                known = known[np.argsort(known[:, 0])]
                at = np.minimum(np.searchsorted(known[:, 0], hashes), len(known) - 1)
                first = np.where(known[at, 0] == hashes, known[at, 1], doc_id)
                starts = np.flatnonzero(np.append(True, first[1:] != first[:-1]))
                for start, end in zip(starts, np.append(starts[1:], len(first))):
                    if first[start] != doc_id:
                        passage = b" ".join(words[start:end - 1 + window]).decode()
                        rows.append((first[start], doc_id, text_key, start, passage))
            yield pd.DataFrame(rows, columns=["first", "doc_id", "text_key", "start", "text"])

    return suspects.mapInPandas(cut, "first long, doc_id long, text_key long, start long, text string")


def _streamed(passages: DataFrame, suspects: DataFrame, window: int) -> DataFrame:
    """Ranges ``(low, high)`` of words that the automaton of their first document holds."""
    readers = passages.groupBy("first").agg(F.ceil(F.count("*") / READERS).cast("int").alias("copies"))
    dealt = passages.join(readers, "first").withColumn("copy", F.pmod(F.xxhash64("doc_id", "start"), F.col("copies")).cast("int"))
    shards = suspects.select(F.col("doc_id").alias("first"), "text").join(readers, "first").select(
        "first", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"), "text")
    none = F.lit(-1).cast("long")
    rows = dealt.select("first", "copy", "doc_id", "text_key", "start", "text").union(
        shards.select("first", "copy", none, none, none, "text"))
    rows = rows.repartition("first", "copy").sortWithinPartitions("first", "copy", "start")

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, shard, automaton = None, [], None
        for batch in batches:
            found = []
            for first, copy, doc_id, text_key, start, text in batch.itertuples(index=False):
                if (first, copy) != at:
                    at, shard, automaton = (first, copy), [], None
                if start < 0:
                    shard += [*text.encode().split(), None]
                    continue
                automaton = automaton or SuffixAutomaton(shard)
                found += [(doc_id, text_key, start + low, start + high) for low, high in automaton.spans(text.encode().split(), window)]
            yield pd.DataFrame(found, columns=["doc_id", "text_key", "low", "high"], dtype="int64")

    return rows.mapInPandas(stream, "doc_id long, text_key long, low long, high long")


def _kept(suspects: DataFrame) -> DataFrame:
    def rebuild(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                words, gone = text.encode().split(), 0
                keep, end = [], 0
                for low, high in sorted((s["low"], s["high"]) for s in spans):
                    keep += words[end:low]
                    gone += max(0, high - max(low, end))
                    end = max(end, high)
                keep += words[end:]
                rows.append((gone, _digest(keep), b" ".join(keep).decode()))
            yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True), pd.DataFrame(rows, columns=["removed", "kept", "kept_text"])], axis=1)

    return suspects.mapInPandas(rebuild, "doc_id long, text_key long, removed long, kept string, kept_text string")


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> tuple[DataFrame, DataFrame]:
    """Finds the words of each document that lie in a window of words which a smaller doc_id holds too.

    Takes ``documents(doc_id, text, ...)`` and returns two tables.  The first has a
    row per row of documents: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256``
    (of the kept words joined by spaces) and ``text_key``, a hash of the text.  The
    second has ``doc_id``, ``text_key`` and ``kept_text`` for each changed document.
    Windows are judged on the texts as they came.  Null and empty texts have no
    words; documents shorter than a window, or with a null id, stay whole and
    repeat nothing.  Rows that share a doc_id don't remove each other's words.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    profiles = stored(_profiles(texts, window), "profiles")
    named = profiles.where("doc_id is not null").select("doc_id", F.explode("names").alias("name"))
    shared = named.groupBy("name").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("name")
    hits = named.join(shared, "name").groupBy("doc_id").agg(F.collect_set("name").alias("names"))
    suspects = stored(texts.where("text is not null").join(hits, "doc_id").dropDuplicates(["doc_id", "text_key"]), "suspects")

    windows = stored(_windows(suspects, window), "windows")
    firsts = windows.groupBy("hash").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    repeats = windows.join(firsts.select("hash", "first"), "hash").where("first < doc_id")
    repeats = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("hash", "first")).alias("repeats"))
    passages = stored(_passages(suspects.drop("names").join(repeats, "doc_id"), window), "passages")

    spans = _streamed(passages, suspects, window).groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    kept = stored(_kept(suspects.drop("names").join(spans, ["doc_id", "text_key"])), "kept")
    report = profiles.drop("names").join(kept.drop("kept_text"), ["doc_id", "text_key"], "left").select(
        "doc_id", "n_words", F.coalesce("removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept", "sha256").alias("kept_sha256"), "text_key")
    return report, kept.select("doc_id", "text_key", "kept_text")
