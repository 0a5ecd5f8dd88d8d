"""An inverted index with block-max pruning for BM25 scores, built over one shard of texts."""

from __future__ import annotations

import numpy as np

K1, B = 1.2, 0.75


def idf(frequency: np.ndarray, n_texts: int) -> np.ndarray:
    """Inverse document frequency, never negative."""
    return np.log1p((n_texts - frequency + 0.5) / (frequency + 0.5))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The positions of all half-open ranges, one after another."""
    sizes = ends - starts
    return np.repeat(starts - np.append(0, np.cumsum(sizes)[:-1]), sizes) + np.arange(sizes.sum())


def impacts(counts: np.ndarray, owner: np.ndarray, n_texts: int, average: float) -> np.ndarray:
    """How much each entry, a word that text ``owner`` holds ``counts`` times, adds to a score before its weight."""
    length = np.bincount(owner, weights=counts, minlength=n_texts)
    return counts * (K1 + 1) / (counts + K1 * (1 - B + B * length[owner] / max(average, 1e-9)))


class BlockMaxIndex:
    """Scores texts for a query and skips blocks whose upper bound is too low.

    ``terms`` holds each text's sorted distinct term hashes one text after another,
    ``counts`` how often each occurs and ``sizes`` the number of terms per text.
    ``weights`` are the inverse document frequencies of the entries, or 1 if the
    queries bring them.  With ``relative`` a score is a share of what the text would
    score against itself.
    """

    def __init__(self, terms: np.ndarray, counts: np.ndarray, sizes: np.ndarray, average: float,
                 weights: np.ndarray | float = 1.0, block: int = 32, relative: bool = False) -> None:
        self.n, self.block = len(sizes), block
        self.ends = np.cumsum(sizes)
        owner = np.repeat(np.arange(self.n), sizes)
        impact = weights * impacts(counts, owner, self.n, average)
        if relative:
            impact = impact / np.bincount(owner, weights=impact, minlength=self.n)[owner]
        self.terms, self.term_of = np.unique(terms, return_inverse=True)
        self.impact = impact
        n_blocks = -(-self.n // block)
        cells = self.term_of.astype(np.int64) * n_blocks + owner // block
        order = np.argsort(cells, kind="stable")
        first = np.flatnonzero(np.diff(cells[order], prepend=-1))
        self.bounds = np.maximum.reduceat(impact[order], first) if len(first) else impact[:0]
        self.block_of = cells[order][first] % max(n_blocks, 1)
        self.lists = np.searchsorted(cells[order][first], np.arange(len(self.terms) + 1) * n_blocks)
        self.n_blocks = n_blocks
        self.wanted = np.zeros(len(self.terms))

    def search(self, query: np.ndarray, weights: np.ndarray | float = 1.0, k: int | None = None,
               floor: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
        """Texts and scores for distinct term numbers ``query``: all from ``floor`` on, or the ``k`` best above 0.

        Ties with the k-th score are all returned.  Blocks are visited from the
        highest bound down until no bound reaches the floor or the k-th score.
        """
        self.wanted[query] = weights
        cells = ranges(self.lists[query], self.lists[query + 1])
        most = self.bounds[cells] * np.repeat(self.wanted[query], self.lists[query + 1] - self.lists[query])
        bounds = np.bincount(self.block_of[cells], weights=most, minlength=self.n_blocks) * (1 + 1e-9)
        open_blocks = np.flatnonzero(bounds >= max(floor, 1e-12))
        open_blocks = open_blocks[np.argsort(-bounds[open_blocks], kind="stable")]
        found, scores, step = [np.zeros(0, np.int64)], np.zeros(0), 1 if k else len(open_blocks)
        while len(open_blocks):
            now, open_blocks, step = open_blocks[:step], open_blocks[step:], step * 2
            texts = ranges(now * self.block, np.minimum((now + 1) * self.block, self.n))
            starts = np.where(texts > 0, self.ends[texts - 1], 0)
            texts, starts = texts[self.ends[texts] > starts], starts[self.ends[texts] > starts]
            if len(texts):
                entries = ranges(starts, self.ends[texts])
                sizes = self.ends[texts] - starts
                found.append(texts)
                values = self.impact[entries] * self.wanted[self.term_of[entries]]
                scores = np.append(scores, np.add.reduceat(values, np.append(0, np.cumsum(sizes)[:-1])))
            if k is not None and len(scores) >= k:
                floor = max(floor, np.partition(scores, -k)[-k])
                open_blocks = open_blocks[bounds[open_blocks] >= floor]
        self.wanted[query] = 0.0
        texts = np.concatenate(found)
        keep = (scores >= floor) & (scores > 0)
        return texts[keep], scores[keep]
