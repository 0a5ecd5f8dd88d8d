"""Phrase collocations, near-duplicate embeddings and periodic runs against brute force on small invented rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from rivulet.llm import collocations as phrases
from rivulet.llm import embedding_duplicates as vectors
from rivulet.llm.collocations import collocations
from rivulet.llm.embedding_duplicates import embedding_duplicates
from rivulet.llm.periodic_runs import periodic_runs, run_report


def phrase_rows(spark, rows):
    """Texts by language with columns whose names the operator uses itself."""
    return spark.createDataFrame([(*row, 1, "x", 2) for row in rows], "text string, lang string, n int, phrase string, rank int")


def best_phrases(rows, least, covered=80):
    counts, words = {}, Counter()
    for text, lang in rows:
        lang, text = lang or "und", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for k in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(found[i:i + k]) for i in range(len(found) - k + 1))
    result = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        around = Counter()
        for longer, a in frequent.items():
            for k in range(2, len(longer)):
                for i in range(len(longer) - k + 1):
                    around[longer[i:i + k]] = max(a, around[longer[i:i + k]])
        rated = []
        for p, a in frequent.items():
            if around[p] == 0 or 100 * around[p] < covered * a:
                score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, i, p.decode(), -a, left, right, words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rated), 1)]
    return sorted(result)


@pytest.mark.parametrize("bits", [1 << 27, 1 << 15])
def test_phrases_match_brute_force(spark, monkeypatch, bits):
    # With few bits nearly every pair seems frequent; no count may change.
    monkeypatch.setattr(phrases, "PAIR_BITS", bits)
    monkeypatch.setattr(phrases, "TOGETHER", 500)
    rng = random.Random(4)
    letters = "a b c d é Ä New York city x-y 1".split()
    rows = [("".join(rng.choice(letters) + rng.choice(["", " ", " ", "\t ", ". ", "\n"]) for _ in range(rng.randint(0, 90))),
             rng.choice(["en", "de", None])) for _ in range(80)]
    rows += [(None, "en"), ("", None), (" . ", "fr"), ("of the new york city hall " * 2_000, "en"), *[("in the year", "en")] * 6]
    got = collocations(phrase_rows(spark, rows), min_count=5, best=None).collect()
    assert sorted(tuple(r)[:8] for r in got) == best_phrases(rows, 5)


def test_unbranched_phrases_form_one_path(spark):
    rows = phrase_rows(spark, [("one two three four five six seven.", "en")] * 5 + [("a b a b a b a b", "en")] * 5)
    found = {r.phrase: r.path_words for r in collocations(rows, min_count=5, best=None).collect()}
    assert found["one two three four"] == found["four five six seven"] == 7
    assert collocations(rows.where("n > 1"), min_count=1).count() == 0


def links(rows, least=0.93):
    found = {i: set() for i in range(len(rows))}
    for i, (_, one, label) in enumerate(rows):
        for j, (_, other, other_label) in enumerate(rows):
            usable = one and other and i != j and label is not None and label == other_label and len(one) == len(other)
            if usable and None not in one + other and np.isfinite(one + other).all() and any(one) and any(other):
                a, b = np.array(one, float), np.array(other, float)
                if a @ b / np.sqrt((a @ a) * (b @ b)) >= least:
                    found[i].add(j)
    return found


@pytest.mark.parametrize("block", [1_000, 7])
def test_embedding_groups_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng, rows = np.random.default_rng(2), []
    for label in (1, 2):
        for size in (1, 1, 3, 25):
            middle = rng.normal(size=24)
            rows += [((middle + rng.normal(size=24) * 0.2).tolist(), label) for _ in range(size)]
    rows += [rows[-1]] * 4 + [([2 * x for x in rows[-1][0]], 2), (rows[-1][0], None), (None, 1), ([], 1), ([0.0] * 24, 1), ([0.0] * 24, 1)]
    rows += [([float("nan")] * 24, 1), ([1.0, None], 1), ([1.0, 2.0], 1), ([1.0, 2.0], 1), ([1.0], -3), ([5.0], -3), ([-5.0], -3)]
    rows = [(100 - i, *row) for i, row in enumerate(rows)]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, class string, row int")
    want, near = {}, links(rows)
    for i in near:
        reached, waiting = {i}, [i]
        while waiting:
            new = near[waiting.pop()] - reached
            reached |= new
            waiting += new
        first = min(rows[j][0] for j in reached)
        want[rows[i][0]] = (len(near[i]), first, first == rows[i][0])
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_duplicates(table).collect()} == want
    assert embedding_duplicates(table.where("row > 1")).count() == 0


def test_most_pairs_at_the_threshold_share_a_bucket():
    rng = np.random.default_rng(0)
    one, other = rng.normal(size=(2, 2_000, 64))
    one /= np.linalg.norm(one, axis=1)[:, None]
    other -= (other * one).sum(1)[:, None] * one
    near = 0.93 * one + np.sqrt(1 - 0.93**2) * other / np.linalg.norm(other, axis=1)[:, None]
    labels = np.zeros(2_000, np.int64)
    keys, near_keys = vectors.bucket_keys(one, labels), vectors.bucket_keys(near, labels)
    assert (keys[:, :, None] == near_keys[:, None, :]).any(axis=(1, 2)).mean() > 0.98


def runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end - start >= max(3 * period, 6 - period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_periodic_runs_match_brute_force(spark):
    rng, rows = random.Random(6), []
    for i in range(300):
        words = []
        while len(words) < 40 * (i % 9):
            if words and rng.random() < 0.5:
                period = rng.randint(1, 50)
                words += (words[-period:] * rng.randint(1, 7))[:rng.randint(1, 250)]
            words += rng.choices("abcdé"[:1 + i % 5], k=rng.randint(1, 9))
        rows.append((i, "\n ".join(words), 1, "x"))
    rows += [(None, "a " * 9, 1, "x"), (500, None, 1, "x"), (501, "", 1, "x"), (502, "u v w " * 50_000, 1, "x"), (503, "a a a a a a a", 1, "x")]
    rows += rows[:3]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int, start string"))
    got = sorted(((r.doc_id or -1), [tuple(x) for x in r.runs], r.collapsed) for r in found.collect())
    want = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        own = [(0, 150_000, 3)] if doc_id == 502 else runs(words)
        dropped = {i for start, length, period in own for i in range(start + period, start + length)}
        want.append(((doc_id or -1), own, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    assert got == sorted(want)
    report = {r.doc_id: r for r in run_report(found).collect()}
    assert (report[502].start, report[502].length, report[502].period, report[502].exponent_milli) == (0, 150_000, 3, 50_000_000)
    assert report[500].n_runs == 0 and report[500].start is None and report[500].runs_sha256 == report[500].collapsed_sha256
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
