"""Token counts of texts under a byte-level byte-pair vocabulary, without making the tokens.

Each piece of a text starts as one symbol per byte.  A heap holds the ranks of
adjacent pairs and a linked list the symbols that are left; the lowest rank is
merged again and again, and the count is the number of bytes less the merges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level vocabularies split a text before merging.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Counts of pieces that a worker remembers before it starts anew.
REMEMBERED = 500_000
REMEMBERED_CHARS = 64


def byte_symbols() -> dict[str, int]:
    """The characters by which vocabulary files write bytes: printable ones stand for themselves, others for 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PairCounter(dict):
    """Token counts by piece, counted when first asked for."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        settings = spec["pre_tokenizer"]
        if spec["model"]["type"] != "BPE" or settings["type"] != "ByteLevel" or settings["add_prefix_space"] or spec["normalizer"]:
            raise ValueError("expected a byte-level byte-pair vocabulary without normalizer and prefix space")
        symbols = {char: i for i, char in enumerate(byte_symbols())}
        self.first = {byte: i for i, byte in enumerate(byte_symbols().values())}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            merged = symbols.setdefault(left + right, len(symbols))
            self.merges.setdefault((symbols[left], symbols[right]), (rank, merged))
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def __missing__(self, piece: str) -> int:
        count = self.merged_length(piece.encode())
        if len(piece) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[piece] = count
        return count

    def merged_length(self, raw: bytes) -> int:
        symbols: list[int | None] = [self.first[b] for b in raw]
        before, after = list(range(-1, len(raw) - 1)), list(range(1, len(raw) + 1))
        ranks = self.merges
        heap = [(*ranks[pair], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapify(heap)
        count = len(raw)
        while heap:
            _, merged, i, left, right = heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= len(raw) or symbols[j] != right:
                continue
            symbols[i], symbols[j], count = merged, None, count - 1
            after[i] = k = after[j]
            if k < len(raw):
                before[k] = i
                if (pair := (merged, symbols[k])) in ranks:
                    heappush(heap, (*ranks[pair], i, *pair))
            if (h := before[i]) >= 0 and (pair := (symbols[h], merged)) in ranks:
                heappush(heap, (*ranks[pair], h, *pair))
        return count

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; strings of special tokens inside it count as one each."""
        text = text or ""
        found = self.special.findall(text) if self.special else []
        parts = self.special.split(text) if found else [text]
        return len(found) + sum(self[m[0]] for part in parts for m in PIECES.finditer(part))


@lru_cache(maxsize=2)
def _counter(vocabulary: str) -> PairCounter:
    return PairCounter(vocabulary)


def count_tokens(documents: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` for every row of ``documents(doc_id, text, ...)``.

    ``vocabulary_path`` names a tokenizer file in JSON that the driver can read;
    its text, of a few megabytes, is broadcast.  A null text counts as an empty
    one, which has no tokens.  Repeated rows are counted each.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(vocabulary.value)
        for batch in batches:
            yield batch[["doc_id", "n_bytes"]].assign(n_tokens=[counter.count(text) for text in batch["text"]])

    texts = documents.select(F.col("doc_id").cast("string"), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return texts.mapInPandas(counted, "doc_id string, n_bytes long, n_tokens long").select(
        F.col("doc_id").cast("long"), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
