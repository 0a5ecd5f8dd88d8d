"""Near-duplicate embeddings: cross-polytope hashing, multiprobe buckets, verified links.

1.  A vector is turned by three fast Hadamard rotations with random signs.  The
    nearest corner of the cross-polytope, its largest coordinate with sign, is one
    hash value.  ``HASHES`` values name a bucket, and a vector also enters the
    ``PROBES - 1`` next nearest buckets of each of the ``TABLES`` tables
    (Andoni et al., "Practical and Optimal LSH for Angular Distance").
2.  Equal vectors of one label form one class with a count, so copies cost nothing
    further.  Buckets with one class are dropped, as are buckets with the same
    classes as another.
3.  The vectors of a bucket are compared in double precision.  A bucket with more
    than ``BLOCK`` classes is dealt out as pairs of blocks, so no task holds it.  A
    pair that shares several buckets counts in the smallest one only, so only sums
    and one link per vector leave a task, never all pairs.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.components import components
from rivulet.llm.tables import filtered_joins, stored
from rivulet.llm.words import mixed

#: Tables, hash values per bucket, and buckets that a vector enters per table.  A pair
#: with a cosine of 0.93 shares a bucket with a chance of 0.997, a closer one with more.
TABLES, HASHES, PROBES = 6, 3, 4
#: Coordinates per rotation that probing considers.
NEAREST = 4
#: Classes of a bucket that one task holds at once, twice over.
BLOCK = 1_000


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Every row times the normalised Hadamard matrix; the width is a power of two."""
    n, width = rows.shape
    step = 1
    while step < width:
        pairs = rows.reshape(n, -1, 2, step)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        step *= 2
    return rows / np.sqrt(width)


@cache
def _signs(width: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(width)).choice([-1.0, 1.0], (TABLES, HASHES, 3, width))


def bucket_keys(unit: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """``TABLES * PROBES`` 64-bit bucket keys for every unit vector, different for different labels."""
    n, dim = unit.shape
    width = max(2 * NEAREST, 1 << (dim - 1).bit_length())
    padded = np.zeros((n, width))
    padded[:, :dim] = unit
    choices = np.array(list(itertools.product(range(NEAREST), repeat=HASHES)))
    found = []
    for table, hashes in enumerate(_signs(width)):
        corners, losses = [], np.zeros((n, len(choices)))
        for place, signs in enumerate(hashes):
            turned = padded
            for flips in signs:
                turned = hadamard(turned * flips)
            nearest = np.argsort(-np.abs(turned), axis=1, kind="stable")[:, :NEAREST]
            values = np.take_along_axis(turned, nearest, axis=1)
            corners.append(2 * nearest + (values > 0))
            gap = (np.abs(values[:, :1]) - np.abs(values)) ** 2
            losses += gap[:, choices[:, place]]
        best = choices[np.argsort(losses, axis=1, kind="stable")[:, :PROBES]]
        keys = np.repeat(mixed(labels.astype(np.uint64) * np.uint64(TABLES) + np.uint64(table))[:, None], PROBES, axis=1)
        keys = mixed(keys + np.uint64(dim))
        for place in range(HASHES):
            keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + np.take_along_axis(corners[place], best[:, :, place], axis=1).astype(np.uint64))
        found.append(keys)
    return np.concatenate(found, axis=1).view(np.int64)


def unit_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows scaled to length one in double precision, and which rows can be: finite and not zero."""
    vectors = vectors.astype(np.float64)
    largest = np.abs(vectors).max(axis=1, initial=0)
    usable = np.isfinite(vectors).all(axis=1) & (largest > 0)
    scaled = np.where(usable[:, None], vectors, 0) / np.where(usable, largest, 1)[:, None]
    return scaled / np.where(usable, np.sqrt((scaled * scaled).sum(axis=1)), 1)[:, None], usable


def _profile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Class and buckets of every vector; null for those that can't be linked."""
    for batch in batches:
        keys, buckets = np.full(len(batch), None), np.full(len(batch), None)
        known = np.flatnonzero(batch["embedding"].notna())
        sizes = batch["embedding"].iloc[known].map(len).to_numpy()
        for size in set(sizes) - {0}:
            at = known[sizes == size]
            vectors = np.stack(batch["embedding"].iloc[at].tolist()).astype(np.float64) + 0.0
            unit, usable = unit_vectors(vectors)
            at, vectors, unit = at[usable], vectors[usable], unit[usable]
            labels = batch["label_key"].to_numpy()[at]
            for place, vector, label, row in zip(at, vectors, labels, bucket_keys(unit, labels)):
                digest = hashlib.blake2b(vector.tobytes(), digest_size=8, key=label.tobytes()).digest()
                keys[place], buckets[place] = int.from_bytes(digest, "big", signed=True), row
        yield batch[["row"]].assign(**{"class": pd.array(keys, "Int64"), "buckets": buckets})


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """``(bucket, blocks)`` of the buckets with several classes, one for each set of classes."""
    mix = F.xxhash64("class")
    held = classes.select("class", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.count("*").alias("n"), F.min("class").alias("low"), F.max("class").alias("high"),
        F.bit_xor(mix).alias("mix"), F.sum(mix.cast("decimal(20,0)")).alias("sum"))
    sets = held.where("low < high").groupBy("n", "low", "high", "mix", "sum").agg(F.min("bucket").alias("bucket"))
    return sets.select("bucket", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))


def _links(group: pd.DataFrame, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """What one bucket, or a pair of its blocks, adds: classes, their local roots and their numbers of links."""
    vectors, _ = unit_vectors(np.stack(group["embedding"].tolist()))
    near = vectors @ vectors.T >= cosine
    np.fill_diagonal(near, False)
    first = group.iloc[0]
    if first["low"] != first["high"]:
        block = group["block"].to_numpy()
        near &= block[:, None] != block
    if not near.any():
        return None
    root, before = np.arange(len(group)), None
    while before is None or (root != before).any():
        before = root
        root = np.minimum(root, np.where(near, root, len(root)).min(axis=1))
        root = root[root]
    # Pairs that also meet in a smaller bucket count there.
    shared = np.concatenate(group["shared"].tolist())
    owner = np.repeat(np.arange(len(group)), group["shared"].map(len))[shared < first["bucket"]]
    _, place, count = np.unique(shared[shared < first["bucket"]], return_inverse=True, return_counts=True)
    for other in np.flatnonzero(count > 1):
        both = owner[place == other]
        near[np.ix_(both, both)] = False
    names = group["class"].to_numpy()
    return names, names[root], near @ group["copies"].to_numpy()


def _compare(cosine: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in itertools.chain(batches, [None]):
            rows = waiting if batch is None else pd.concat([waiting, batch], ignore_index=True)
            if rows is None or rows.empty:
                continue
            group = rows[["bucket", "low", "high"]].to_numpy()
            starts = np.flatnonzero(np.append(True, (group[1:] != group[:-1]).any(axis=1)))
            # The last group may go on in the next batch.
            ends = np.append(starts[1:], len(rows)) if batch is None else starts[1:]
            found = [x for a, b in zip(starts, ends) if (x := _links(rows.iloc[a:b], cosine))]
            if found:
                yield pd.DataFrame(dict(zip(("class", "root", "n_links"), map(np.concatenate, zip(*found)))))
            waiting = rows.iloc[starts[-1]:]

    return compare


def _verified(classes: DataFrame, vectors: DataFrame, cosine: float) -> DataFrame:
    """``(class, root, n_links)``: per class and bucket the links found there and one class they lead to."""
    buckets = stored(_shared_buckets(classes), "buckets")
    members = (
        classes.select("class", "copies", "row", F.explode("buckets").alias("bucket")).join(buckets, "bucket")
        .groupBy("class", "copies", "row").agg(F.collect_list(F.struct("bucket", "blocks")).alias("held"))
    )
    members = stored(members, "members").where("row is not null")
    with filtered_joins(classes.sparkSession):
        dealt = (
            vectors.select("row", "embedding").join(members, "row")
            .select("class", "copies", "embedding", F.col("held.bucket").alias("shared"), F.inline("held"))
            .withColumn("block", F.pmod(F.xxhash64("class"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("class", "copies", "embedding", "shared", "bucket", "block",
                    F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
        )
        grouped = dealt.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
        return stored(grouped.mapInPandas(_compare(cosine), "class long, root long, n_links long"), "links")


def embedding_duplicates(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Groups vectors of one label whose cosine is ``cosine`` or more.

    Returns one row per row of ``embeddings(vec_id, embedding, label, ...)``:
    ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest vec_id reachable over links) and ``kept`` (this is the smallest).
    Every link is verified in double precision; hashing misses a few pairs close to
    the threshold.  Null, empty and zero vectors, vectors with a null or non-finite
    component, and rows without a label are linked with nothing, and vectors of
    different length never with each other.  Repeated rows are linked like other
    equal vectors.  A null vec_id is never the smallest unless a group has no other.
    An empty table gives no rows.
    """
    vectors = stored(embeddings.select(
        F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long"), F.xxhash64("label").alias("label_key"),
        F.when(F.col("label").isNotNull(), F.col("embedding")).alias("embedding")), "vectors")
    hashed = stored(vectors.select("row", "label_key", "embedding").mapInPandas(
        _profile, "row long, class long, buckets array<long>"), "hashed")
    classes = stored(hashed.where("class is not null").groupBy("class").agg(
        F.count("*").alias("copies"), F.min("row").alias("row"), F.first("buckets").alias("buckets")), "classes")
    links = _verified(classes, vectors, cosine)
    groups = components(links.select(F.col("class").alias("a"), F.col("root").alias("b"))).select(
        F.col("node").alias("class"), "component")
    counts = classes.select("class", "copies").join(links.groupBy("class").agg(F.sum("n_links").alias("found")), "class", "left")
    rows = vectors.select("row", "vec_id").join(hashed.select("row", "class"), "row")
    labelled = stored(
        rows.join(counts, "class", "left").join(groups, "class", "left")
        .withColumn("component", F.coalesce("component", "class")), "labelled")
    least = labelled.groupBy("component").agg(F.min("vec_id").alias("least"))
    linked = F.col("component").isNotNull()
    component_id = F.when(linked, F.col("least")).otherwise(F.col("vec_id"))
    return labelled.join(least, "component", "left").select(
        "vec_id", F.when(linked, F.col("copies") - 1 + F.coalesce("found", F.lit(0))).otherwise(0).alias("n_links"),
        component_id.alias("component_id"), F.col("vec_id").eqNullSafe(component_id).alias("kept"))
