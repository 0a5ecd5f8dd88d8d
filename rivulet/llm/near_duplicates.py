"""Near-duplicate documents: SuperMinHash signatures, banding, exact verification, union-find.

1.  Every document becomes its set of five-word shingles.  Documents with equal
    sets form one class (told apart by a 64-bit key), so copies cost nothing
    further.
2.  A SuperMinHash signature per class is cut into bands; classes that agree on a
    band land in one bucket.  Each member is linked only to the bucket's smallest
    member, and components of those links are candidate families.
3.  Inside a family, links are confirmed on the full sets and grouped.  A family
    with more shingles than ``BLOCK_SHINGLES`` is dealt out as pairs of blocks, so
    every two members still meet in one task while no task holds the family.
4.  Components of the confirmed links are the groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.tables import filtered_joins, stored
from rivulet.llm.words import mixed, shingle_set

#: Values of a signature.
SIGNATURE = 210
#: Share of pairs right at the threshold that may agree on no band.
MISSED = 1 / 30_000
#: Shingles of a family that one task compares at most, but for a single longer document.
BLOCK_SHINGLES = 1_000_000


def super_minhash(elements: np.ndarray, size: int) -> np.ndarray:
    """SuperMinHash signature (Ertl, 2017) of distinct 64-bit elements; ``size`` is at most 256.

    Element ``x`` offers slot ``p[j]`` of its own permutation ``p`` the value
    ``j + r`` with a random ``r < 1``, here ``j`` in the top byte and ``r`` below.
    All elements take step ``j`` together, and once every slot holds a value
    below ``j + 1`` no later step can change one.
    """
    signature = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    order = None
    rows = np.arange(len(elements))
    for j in range(size if len(elements) else 0):
        drawn = mixed(elements + np.uint64((j + 1) * 0x9E3779B97F4A7C15 % 2**64))
        other = j + ((drawn >> np.uint64(32)) % np.uint64(size - j)).astype(np.int64)
        if order is None:
            slot = other
        else:
            slot = order[rows, other]
            order[rows, other] = order[:, j]
        values = np.uint64(j << 56) | (mixed(drawn) >> np.uint64(8))
        np.minimum.at(signature, slot, values)
        if signature.max() < np.uint64((j + 1) << 56):
            break
        if order is None:
            order = np.tile(np.arange(size, dtype=np.int16), (len(elements), 1))
            order[rows, other] = 0
    return signature


def band_shape(percent: int) -> tuple[int, int]:
    """How many bands of how many values find pairs with a similarity of ``percent``.

    Longer bands bring fewer false candidates, so they are as long as ``MISSED``
    allows: 30 bands of 7 values for 85 percent, 35 of 6 for 80.
    """
    fitting = [n for n in range(1, SIGNATURE + 1) if (1 - (percent / 100) ** n) ** (SIGNATURE // n) <= MISSED]
    values = max(fitting, default=1)
    return SIGNATURE // values, values


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit bucket key per band."""
    keys = np.arange(1, bands + 1, dtype=np.uint64)
    for column in signature.reshape(bands, -1).T:
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + column)
    return keys


def linked_pairs(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the sets into the same groups as all links of at least ``percent`` similarity do.

    Searches breadth-first: a set is compared, through an index from element to
    sets, with all sets that no group has reached yet.
    """
    sizes = np.array([len(s) for s in sets])
    elements, flat = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_element = np.argsort(flat, kind="stable")
    ends = np.cumsum(np.bincount(flat, minlength=len(elements)))
    starts = ends - np.bincount(flat, minlength=len(elements))
    members, offsets = owner[by_element], np.concatenate([[0], np.cumsum(sizes)])
    waiting, found = np.ones(len(sets), bool), []
    for first in range(len(sets)):
        queue = [first] if waiting[first] else []
        waiting[first] = False
        while queue:
            one = queue.pop()
            held = flat[offsets[one]:offsets[one + 1]]
            held = held[ends[held] - starts[held] > 1]
            if len(held) == 0:
                continue
            common = np.bincount(np.concatenate([members[starts[x]:ends[x]] for x in held]), minlength=len(sets))
            near = np.flatnonzero(waiting & (100 * common >= percent * (sizes + sizes[one] - common)))
            waiting[near] = False
            queue.extend(near.tolist())
            found.extend((one, int(x)) for x in near)
    return found


def _profiles(documents: DataFrame, percent: int) -> DataFrame:
    bands, values = band_shape(percent)

    def profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text)
                if len(shingles):
                    key = int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "big", signed=True)
                    signature = super_minhash(shingles, bands * values)
                    rows.append((key, len(shingles), band_keys(signature, bands).view(np.int64)))
                else:
                    rows.append((None, 0, None))
            out = pd.DataFrame(rows, columns=["set_key", "n_shingles", "bands"]).astype({"set_key": "Int64"})
            yield pd.concat([batch[["doc_id", "text_key"]].reset_index(drop=True), out], axis=1)

    texts = documents.select(F.col("doc_id").cast("string"), F.xxhash64("text").alias("text_key"), "text")
    return texts.mapInPandas(profile, "doc_id string, text_key long, set_key long, n_shingles long, bands array<long>").withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def _families(classes: DataFrame) -> DataFrame:
    """``(set_key, family)`` of classes that share a bucket with another, directly or through others."""
    keyed = classes.select("set_key", F.explode("bands").alias("bucket"))
    heads = keyed.groupBy("bucket").agg(F.min("set_key").alias("head"), F.max("set_key").alias("last"))
    heads = stored(heads.where("head < last"), "buckets").where("head < last").select("bucket", "head")
    links = keyed.join(heads, "bucket").where("set_key != head")
    with filtered_joins(classes.sparkSession):
        found = components(links.select(F.col("set_key").alias("a"), F.col("head").alias("b")))
    return found.select(F.col("node").alias("set_key"), F.col("component").alias("family"))


def _confirmed(documents: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between classes of one family whose full sets are similar enough."""
    size = members.groupBy("family").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    dealt = (
        members.join(size, "family")
        .withColumn("block", F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .where("blocks = 1 or block != other")
        .select("doc_id", "text_key", "set_key", "family", F.least("block", "other").alias("low"),
                F.greatest("block", "other").alias("high"))
    )
    dealt = stored(dealt, "dealt").where("low >= 0")

    def confirm(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_key")
        keys = rows["set_key"].to_numpy()
        pairs = linked_pairs([shingle_set(t) for t in rows["text"]], percent)
        return pd.DataFrame([(keys[i], keys[j]) for i, j in pairs], columns=["a", "b"], dtype="int64")

    texts = documents.select(F.col("doc_id").cast("long").alias("_id"), "text", F.xxhash64("text").alias("_key"))
    return (
        texts.join(dealt, (F.col("_key") == F.col("text_key")) & F.col("_id").eqNullSafe(F.col("doc_id"))).select("family", "low", "high", "set_key", "text")
        .groupBy("family", "low", "high").applyInPandas(confirm, "a long, b long")
    )


def near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of five-word shingles have a similarity of ``percent`` or more.

    Returns one row per row of ``documents(doc_id, text, ...)``: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest doc_id reachable over links),
    ``kept`` (this is the smallest) and ``text_key``, which tells rows with one
    doc_id and different texts apart.  Words are compared with A-Z lower-cased;
    a text with fewer than five words is one shingle.  Empty and null texts have
    no shingles and are linked with nothing.  Null ids are never the smallest
    unless a group has no other; of such a group one text is ``kept``.  Repeated
    rows agree in everything.
    """
    profiles = stored(_profiles(documents, percent), "profiles")
    rows = profiles.where("set_key is not null")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")
    first = rows.groupBy("set_key").agg(F.min(place).alias("own"))
    picked = first.select(F.col("set_key").alias("_set"), F.col("own.doc_id").alias("_id"), F.col("own.text_key").alias("_key"))
    same = (F.col("set_key") == F.col("_set")) & (F.col("text_key") == F.col("_key")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    classes = rows.join(picked, same).select(rows.columns).dropDuplicates(["set_key", "doc_id", "text_key"])
    members = stored(_families(classes).join(classes.drop("bands"), "set_key"), "families")
    with filtered_joins(documents.sparkSession):
        groups = components(_confirmed(documents, members, percent))
    labels = members.select("set_key", place.alias("place")).join(groups, F.col("set_key") == F.col("node"))
    least = labels.groupBy("component").agg(F.min("place").alias("least"))
    labels = labels.join(least, "component").select("set_key", "least")
    kept = F.col("doc_id").eqNullSafe(F.col("component_id")) & (
        F.col("doc_id").isNotNull() | F.col("head").isNull() | (F.col("text_key") == F.col("head.text_key")))
    return (
        profiles.join(first, "set_key", "left").join(labels, "set_key", "left")
        .withColumn("head", F.coalesce("least", "own"))
        .withColumn("component_id", F.coalesce("head.doc_id", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", kept.alias("kept"), "text_key")
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """``documents`` with one row of each group of near duplicates; all columns stay as they are.

    Of each group the row with the smallest doc_id stays, once if it repeats.  Rows
    without words all stay.
    """
    report = stored(near_duplicates(documents, percent), "groups")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    rows = report.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "kept", "n_shingles")
    removed = stored(rows.where("not kept").select("_id", "_key").distinct(), "removed")
    repeated = rows.where("kept and n_shingles > 0").groupBy("_id", "_key").count().where("count > 1").select("_id", "_key")
    repeated = stored(repeated, "repeated")
    left = documents.join(removed, same, "left_anti")
    return left.join(repeated, same, "left_anti").union(left.join(repeated, same, "left_semi").dropDuplicates(["doc_id", "text"]))
