"""Exact top-k search with BM25: queries are scored in bulk against indexes of shards, under statistics of the whole corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.bm25 import idf, impacts, ranges
from rivulet.llm.tables import stored
from rivulet.llm.words import word_hashes

#: Distinct words, added up over documents, that one index covers, which bounds a task's memory.
SHARD_TERMS = 1_000_000
#: Texts whose words a task holds at a time while it counts them.
HASHED_TEXTS = 1_000
#: Distinct query words that one broadcast holds; more queries take more passes over the corpus.
BLOCK_TERMS = 5_000_000
#: Scores and matched words that are held at a time.
CELLS = 1_000_000
#: Share of documents from which a word counts as common, and is scored by a matrix product.
COMMON = 0.05


def _terms(texts: DataFrame) -> DataFrame:
    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), HASHED_TEXTS):
                some = batch[start:start + HASHED_TEXTS]
                parts = [np.unique(word_hashes(text, fold_case=True), return_counts=True) for text in some["text"]]
                yield some[["doc_id"]].assign(n_words=[int(c.sum()) for _, c in parts], terms=[t.view(np.int64) for t, _ in parts],
                                              counts=[c.astype(np.int32) for _, c in parts])

    return texts.mapInPandas(listed, "doc_id long, n_words long, terms array<long>, counts array<int>")


class QueryBlock:
    """The distinct words of many queries, as numbers in a shared vocabulary with its weights."""

    def __init__(self, rows: pa.Table, n_texts: int) -> None:
        rows = rows.combine_chunks()
        entries = rows["terms"].combine_chunks()
        self.ids = rows["query_id"].to_numpy()
        self.ends = np.append(0, np.cumsum(entries.value_lengths().to_numpy(zero_copy_only=False))).astype(np.int64)
        terms, held = (entries.flatten().field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
        self.vocabulary, first, numbers = np.unique(terms, return_index=True, return_inverse=True)
        self.terms = numbers.astype(np.int32)
        self.weights = idf(held[first].astype(float), n_texts)
        self.common = np.flatnonzero(held[first] >= COMMON * n_texts)


class Shard:
    """An index of some documents for the words of a block of queries."""

    def __init__(self, ids: np.ndarray, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, average: float, queries: QueryBlock) -> None:
        self.ids, self.queries, n_terms = ids, queries, len(queries.vocabulary)
        owner = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        impact = impacts(counts, owner, len(ids), average)
        order = np.argsort(terms).astype(np.int32)
        terms = terms[order]
        found = np.searchsorted(queries.vocabulary, terms).astype(np.int32)
        known = queries.vocabulary[np.minimum(found, n_terms - 1)] == terms
        order, found = order[known], found[known]
        # By document, for whole scores.
        asked = np.full(len(terms), -1, np.int32)
        asked[order] = found
        self.starts = np.append(0, np.cumsum(np.bincount(owner[asked >= 0], minlength=len(ids))))
        self.asked, self.impact = asked[asked >= 0], impact[asked >= 0] * queries.weights[asked[asked >= 0]]
        # By word: common ones as columns of a matrix, the others as lists of documents.
        self.column = np.full(n_terms, -1, np.int32)
        self.column[queries.common] = np.arange(len(queries.common))
        at, value = self.column[found], (impact[order] * queries.weights[found]).astype(np.float32)
        self.matrix = np.zeros((len(queries.common), len(ids)), np.float32)
        self.matrix[at[at >= 0], owner[order[at >= 0]]] = value[at >= 0]
        self.owner, self.value = owner[order[at < 0]], value[at < 0]
        self.lists = np.append(0, np.cumsum(np.bincount(found[at < 0], minlength=n_terms)))
        self.wanted = np.zeros(n_terms, bool)

    def batches(self) -> Iterator[tuple[int, int]]:
        """Ranges of queries whose scores and matched words fit in ``CELLS``."""
        held = np.diff(self.lists).astype(np.int32)[self.queries.terms]
        matched = np.add.reduceat(held, self.queries.ends[:-1], dtype=np.int64)
        del held  # As long as all queries together, and not needed while they are scored.
        cost = np.append(0, np.cumsum(matched + len(self.ids)))
        start = 0
        while start < len(self.queries.ids):
            end = max(start + 1, int(np.searchsorted(cost, cost[start] + CELLS, side="right")) - 1)
            yield start, end
            start = end

    def scores(self, start: int, end: int) -> np.ndarray:
        """Scores of all documents for the queries from ``start`` up to ``end``, to single precision."""
        ends, n = self.queries.ends[start:end + 1], len(self.ids)
        terms = self.queries.terms[ends[0]:ends[-1]]
        query = np.repeat(np.arange(end - start), np.diff(ends))
        low, high = self.lists[terms], self.lists[terms + 1]
        entries = ranges(low, high)
        cells = np.repeat(query * n, high - low) + self.owner[entries]
        scores = np.bincount(cells, weights=self.value[entries], minlength=(end - start) * n).reshape(end - start, n)
        asked, column = np.zeros((end - start, len(self.matrix)), np.float32), self.column[terms]
        asked[query[column >= 0], column[column >= 0]] = 1
        return scores + asked @ self.matrix

    def best(self, k: int) -> Iterator[pd.DataFrame]:
        """The ``k`` best documents of each query and all that tie with the last of them, with scores to double precision."""
        # What a sum of single-precision products can lose, on both sides of a comparison.
        slack = 1 - 4 * (len(self.matrix) + 8) * float(np.finfo(np.float32).eps)
        for start, end in self.batches():
            scores = self.scores(start, end)
            floors = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.zeros(end - start)
            query, texts = np.nonzero((scores >= floors[:, None] * slack) & (scores > 0))
            cuts = np.searchsorted(query, np.arange(end - start + 1))
            found = []
            for i in range(end - start):
                near = texts[cuts[i]:cuts[i + 1]]
                if len(near):
                    exact = self._whole_scores(start + i, near)
                    keep = exact >= np.partition(exact, -k)[-k] if len(exact) > k else slice(None)
                    found.append((np.full(len(exact[keep]), self.queries.ids[start + i]), self.ids[near[keep]], exact[keep]))
            if found:
                yield pd.DataFrame(dict(zip(("query_id", "doc_id", "score"), map(np.concatenate, zip(*found)))))

    def _whole_scores(self, query: int, texts: np.ndarray) -> np.ndarray:
        """Scores that depend on a document's words alone, so that copies tie."""
        terms = self.queries.terms[self.queries.ends[query]:self.queries.ends[query + 1]]
        self.wanted[terms] = True
        low, high = self.starts[texts], self.starts[texts + 1]
        entries = ranges(low, high)
        values = self.impact[entries] * self.wanted[self.asked[entries]]
        self.wanted[terms] = False
        return np.add.reduceat(values, np.append(0, np.cumsum(high - low)[:-1]))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Ids, words, counts and sizes of documents with up to ``SHARD_TERMS`` words together, or one longer document."""
    held, size = [], 0

    def joined() -> tuple[np.ndarray, ...]:
        columns = tuple(np.concatenate(column) for column in zip(*held))
        held.clear()
        return columns

    for batch in batches:
        terms, counts = batch.column("terms"), batch.column("counts")
        sizes = terms.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        ends, start = np.append(0, np.cumsum(sizes)), 0
        ids, terms, counts = batch.column("doc_id").to_numpy(), terms.flatten().to_numpy(), counts.flatten().to_numpy()
        while start < len(ids):
            end = int(np.searchsorted(ends, ends[start] + SHARD_TERMS - size, side="right")) - 1
            if end <= start and held:
                yield joined()
                size = 0
                continue
            end = max(end, start + 1)
            words = slice(ends[start], ends[end])
            held.append((ids[start:end], terms[words], counts[words], sizes[start:end]))
            size, start = size + int(ends[end] - ends[start]), end
    if held:
        yield joined()


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query by BM25, as ``query_id``, ``rank``, ``doc_id`` and ``score``.

    ``documents(doc_id, text, ...)`` are searched whole, ``queries(query_id, text)``
    are the distinct words of whole texts, A-Z lower-cased.  Ties rank the smaller
    doc_id first.  Documents without a common word are never found, so null and
    empty texts have no rows on either side; nor have null ids.  Rows that repeat a
    doc_id are found once, with the better score.
    """
    spark = documents.sparkSession
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    asked = queries.where("query_id is not null and text is not null").select(F.col("query_id").cast("long").alias("doc_id"), "text")
    terms = stored(_terms(texts), "terms")
    n_texts, n_words = terms.agg(F.count("*"), F.sum("n_words")).first()
    wanted = _terms(asked).select(F.col("doc_id").alias("query_id"), F.explode("terms").alias("term")).distinct()
    held = terms.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("held"))
    listed = stored(wanted.join(held, "term").groupBy("query_id").agg(F.collect_list(F.struct("term", "held")).alias("terms")), "queries")
    total = listed.agg(F.sum(F.size("terms"))).first()[0] or 0
    blocks, average, hits = 1 + total // BLOCK_TERMS, (n_words or 0) / max(n_texts, 1), None
    for block in range(blocks):
        rows = listed.where(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(QueryBlock(rows, n_texts) if len(rows) else None)

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            if shared.value is not None:
                # Mapped, as a loop variable would hold a shard's words beside its index.
                for shard in map(lambda part: Shard(*part, average, shared.value), _shards(batches)):
                    for found in shard.best(k):
                        yield pa.RecordBatch.from_pandas(found, preserve_index=False)
                    del shard

        found = terms.select("doc_id", "terms", "counts").mapInArrow(searched, "query_id long, doc_id long, score double")
        hits = found if hits is None else hits.union(found)
    best = hits.groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
