"""Finds benchmark items in training documents.

Every passage of every document is a query to a BM25 index of the items with
block-max pruning; all items that reach the threshold are then checked for the
word sequences of their question and answer.  Texts that lost lines may hold only
part of an item; that is found by looking up long runs of item words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rivulet.llm.bm25 import BlockMaxIndex, idf
from rivulet.llm.words import distinct, sequence_hashes, word_hashes

#: Words of a passage; passages start at every half of that, and longer items are indexed in parts of a half.
PASSAGE = 512
#: Words of an item's word sequences; shorter items say too little and are never found.
SHINGLE = 5
#: Item words in a row that no clean document holds; common phrases are shorter.
RUN = 13
#: Share of a part's score against itself from which an item is checked.
CANDIDATE = 0.5
#: Characters of items that one broadcast index covers; more items take more passes over the documents.
INDEX_CHARS = 8_000_000


class ItemIndex:
    """A bounded number of benchmark items, ready to be searched and checked."""

    def __init__(self, items: pd.DataFrame) -> None:
        self.ids, self.questions, self.answers, parts, self.item_of, runs = [], [], [], [], [], []
        for item_id, question, answer in zip(items["item_id"], items["question"], items["answer"]):
            words, asked = word_hashes(f"{question} {answer}", fold_case=True), len(word_hashes(question))
            shingles = sequence_hashes(words, SHINGLE)
            if not len(shingles):
                continue
            runs.append(sequence_hashes(words, RUN))
            self.questions.append(shingles[:max(asked - SHINGLE + 1, 0)])
            self.answers.append(shingles[max(asked - SHINGLE + 1, 0):])
            for start in range(0, len(words), PASSAGE // 2):
                parts.append(np.unique(words[start:start + PASSAGE // 2], return_counts=True))
                self.item_of.append(len(self.ids))
            self.ids.append(item_id)
        self.runs = distinct(np.concatenate(runs)) if runs else np.zeros(0, np.uint64)
        sizes = np.array([len(terms) for terms, _ in parts], np.int64)
        terms = np.concatenate([terms for terms, _ in parts]) if parts else np.zeros(0, np.uint64)
        counts = np.concatenate([counts for _, counts in parts]) if parts else np.zeros(0)
        _, number, held = np.unique(terms, return_inverse=True, return_counts=True)
        average = counts.sum() / max(len(parts), 1)
        self.index = BlockMaxIndex(terms, counts, sizes, average, idf(held, len(parts))[number], block=2, relative=True)

    def found(self, text: str | None, overlap: float) -> list[tuple]:
        """``(item_id, score, overlap, question overlap, answer overlap)`` for each item in the text."""
        words = word_hashes(text, fold_case=True)
        best: dict[int, float] = {}
        if len(words) < SHINGLE or not self.ids:
            return []
        at = np.minimum(np.searchsorted(self.index.terms, words), len(self.index.terms) - 1)
        at[self.index.terms[at] != words] = -1
        for start in range(0, max(len(words) - PASSAGE // 2, 1), PASSAGE // 2):
            query = distinct(at[start:start + PASSAGE])
            for part, score in zip(*self.index.search(query[query >= 0], floor=CANDIDATE)):
                item = self.item_of[part]
                best[item] = max(score, best.get(item, 0.0))
        held = distinct(sequence_hashes(words, SHINGLE)) if best else None
        rows = []
        for item, score in sorted(best.items()):
            asked, answered = (np.isin(x, held) for x in (self.questions[item], self.answers[item]))
            share = (asked.sum() + answered.sum()) / (len(asked) + len(answered))
            if share >= overlap:
                rows.append((self.ids[item], float(score), float(share), *(float(x.mean()) if len(x) else None for x in (asked, answered))))
        return rows

    def holds_run(self, text: str | None) -> bool:
        """Whether the text holds ``RUN`` consecutive words of an item."""
        held = sequence_hashes(word_hashes(text, fold_case=True), RUN)
        if not len(held) or not len(self.runs):
            return False
        at = np.minimum(np.searchsorted(self.runs, held), len(self.runs) - 1)
        return bool((self.runs[at] == held).any())


def item_indexes(items: DataFrame) -> list[Broadcast]:
    """Indexes of ``items(item_id, text, ...)``, each over ``INDEX_CHARS`` characters or so, broadcast one by one.

    Without a column ``answer``, what follows the last question mark, or else the
    last line break or full stop inside the text, is the answer.  Repeated items
    count once; null ids and texts are left out.
    """
    if "answer" in items.columns:
        parts = items.select(F.col("item_id").cast("long"), F.col("text").alias("question"), F.coalesce("answer", F.lit("")).alias("answer"))
    else:
        cut = r"(?s)\A(?:(.*\?)(.*\S.*)|(.*[.\n])(.*\S.*))\z"
        question, answer = [F.concat(F.regexp_extract("text", cut, i), F.regexp_extract("text", cut, i + 2)) for i in (1, 2)]
        parts = items.select(
            F.col("item_id").cast("long"), F.when(question == "", F.col("text")).otherwise(question).alias("question"), answer.alias("answer"))
    parts = parts.where("item_id is not null and question is not null").distinct()
    chars = parts.agg(F.sum(F.length("question") + F.length("answer"))).first()[0] or 0
    blocks = 1 + chars // INDEX_CHARS
    block = F.pmod(F.xxhash64("item_id", "question"), F.lit(blocks))
    context = items.sparkSession.sparkContext
    return [context.broadcast(ItemIndex(parts.where(block == i).orderBy("item_id", "question").toPandas())) for i in range(blocks)]


def find_benchmark_items(documents: DataFrame, items: DataFrame, overlap: float = 0.8) -> DataFrame:
    """One row per document and benchmark item of which it holds at least ``overlap`` of the word sequences.

    Takes ``documents(doc_id, text, ...)`` and the items of ``item_indexes``.  Returns
    ``doc_id``, ``item_id``, ``score`` (the best passage's, as a share of the item's
    score against itself), ``overlap``, ``question_overlap`` and ``answer_overlap``
    (null where that part is missing).  Letter case of A-Z and kinds of white space
    don't matter.  Null and empty texts, items under five words and empty tables give
    no rows; repeated rows of documents give their rows each.
    """
    texts = documents.select(F.col("doc_id").cast("string"), "text")

    def matches(index: Broadcast) -> DataFrame:
        def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            columns = ["doc_id", "item_id", "score", "overlap", "question_overlap", "answer_overlap"]
            for batch in batches:
                rows = [(doc_id, *row) for doc_id, text in zip(batch["doc_id"], batch["text"]) for row in index.value.found(text, overlap)]
                yield pd.DataFrame(rows, columns=columns)

        found = texts.mapInPandas(searched, "doc_id string, item_id long, score double, overlap double, question_overlap double, answer_overlap double")
        return found.withColumn("doc_id", F.col("doc_id").cast("long"))

    return reduce(DataFrame.union, map(matches, item_indexes(items)))


def drop_contaminated(documents: DataFrame, items: DataFrame, overlap: float = 0.8) -> DataFrame:
    """``documents`` less the rows that hold a benchmark item or a long part of one; all columns stay as they are.

    A row goes if ``find_benchmark_items`` finds an item in it, or if it holds
    ``RUN`` consecutive words of an item, however little of the item that is.
    """
    def clean(index: Broadcast) -> Column:
        @F.pandas_udf("boolean")
        def holds_none(texts: pd.Series) -> pd.Series:
            return pd.Series([not (index.value.holds_run(text) or index.value.found(text, overlap)) for text in texts], dtype=bool)

        return holds_none("text")

    return reduce(DataFrame.where, map(clean, item_indexes(items)), documents)
