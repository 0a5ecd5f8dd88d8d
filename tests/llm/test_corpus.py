"""Corpus operators against brute force on small invented rows: nulls, empty and long texts, ties, repeats, extra columns."""

from __future__ import annotations

import hashlib
import math
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rivulet.llm import search
from rivulet.llm.archives import read_archives, write_archives
from rivulet.llm.components import components
from rivulet.llm.decontamination import drop_contaminated, find_benchmark_items
from rivulet.llm.line_runs import delete_repeated_runs
from rivulet.llm.mixing import mix_sources
from rivulet.llm.near_duplicates import band_shape, drop_near_duplicates, near_duplicates, super_minhash
from rivulet.llm.search import search_documents
from rivulet.llm.substrings import SuffixAutomaton, remove_repeated_passages
from rivulet.llm.token_counts import count_tokens
from rivulet.llm.toxicity import learn_lexicon, toxicity_score
from rivulet.llm.url_rules import judge_urls
from rivulet.llm.words import word_hashes

#: Columns whose names an operator might use itself.
EXTRA = "rank int, name string, size int, score double"


def prose(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


def table(spark, rows):
    """Documents (doc_id, text, source) with extra columns."""
    return spark.createDataFrame([(*row, 1, "x", 2, 0.5) for row in rows], f"doc_id long, text string, source string, {EXTRA}")


@pytest.fixture(scope="module")
def texts():
    base = prose(1, 300)
    edited = [*base[:150], "edit", *base[151:]]
    return [
        (5, " ".join(base), "a"), (3, " ".join(base), "a"), (9, " ".join(edited), None), (9, " ".join(edited), None),
        (1, " ".join(prose(2, 200)), "b"), (2, " ".join([*prose(3, 80), *base[:60]]), "b"), (4, "", "b"), (6, None, None),
        (7, "two words", "c"), (8, "two\twords", "c"), (None, " ".join(base), "c"), (10, " ".join(prose(4, 30_000)), "a"),
    ]


def test_passages_match_brute_force(spark, texts):
    report, kept = remove_repeated_passages(table(spark, texts))
    first = {}
    for doc_id, text, _ in texts:
        words = (text or "").split()
        for i in range(len(words) - 49 if doc_id is not None else 0):
            key = tuple(words[i:i + 50])
            first[key] = min(doc_id, first.get(key, doc_id))
    want = Counter()
    for doc_id, text, _ in texts:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - 49 if doc_id is not None else 0):
            if first[tuple(words[i:i + 50])] < doc_id:
                gone.update(range(i, i + 50))
        left = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[(doc_id, len(words), len(gone), hashlib.sha256(left.encode()).hexdigest())] += 1
    assert Counter(tuple(row)[:4] for row in report.collect()) == want
    assert {row["doc_id"] for row in kept.collect()} == {3, 5, 9}


def test_automaton_matches_brute_force():
    rng = random.Random(5)
    for _ in range(300):
        held, read, least = rng.choices("ab", k=rng.randint(0, 25)), rng.choices("abc", k=25), rng.randint(1, 5)
        known = {tuple(held[i:i + least]) for i in range(len(held) - least + 1)}
        want = {i + j for i in range(26 - least) if tuple(read[i:i + least]) in known for j in range(least)}
        assert {i for low, high in SuffixAutomaton(held).spans(read, least) for i in range(low, high)} == want


def test_near_duplicates(spark, texts):
    rows = near_duplicates(table(spark, texts), percent=85).collect()
    groups = {row["doc_id"]: row["component_id"] for row in rows}
    assert len(rows) == len(texts)
    assert groups == {5: 3, 3: 3, 9: 3, 1: 1, 2: 2, 4: 4, 6: 6, 7: 7, 8: 7, None: 3, 10: 10}
    assert all(row["kept"] == (row["doc_id"] == row["component_id"]) for row in rows)
    left = drop_near_duplicates(table(spark, texts), percent=85)
    assert sorted(row["doc_id"] for row in left.collect()) == [1, 2, 3, 4, 6, 7, 10]
    assert left.columns == table(spark, texts).columns


def test_near_duplicates_without_ids(spark):
    named, unnamed = prose(21, 300), prose(22, 300)
    near = [" ".join([*words[:150], "edit", *words[151:]]) for words in (named, unnamed)]
    rows = [(7, " ".join(named), "a"), (None, near[0], "a"), (None, " ".join(unnamed), "a"), (None, near[1], "a"), (None, near[1], "a"), (None, None, "a")]
    found = Counter((row["component_id"], row["kept"]) for row in near_duplicates(table(spark, rows)).where("doc_id is null").collect())
    assert found[(7, False)] == 1 and sum(found.values()) == 5
    left = [row["text"] for row in drop_near_duplicates(table(spark, rows)).collect()]
    assert len(left) == 3 and None in left and rows[0][1] in left and near[0] not in left


def test_super_minhash_estimates_similarity():
    rng = np.random.default_rng(3)
    values = rng.integers(0, 2**63, 1500).astype(np.uint64)
    agree = np.mean(super_minhash(values[:1000], 200) == super_minhash(values[500:], 200))
    assert abs(agree - 1 / 3) < 0.12


def test_bands_find_pairs_at_every_threshold():
    assert (band_shape(85), band_shape(80)) == ((30, 7), (35, 6))
    for percent in range(5, 101):
        bands, values = band_shape(percent)
        assert bands * values <= 210 and (1 - (percent / 100) ** values) ** bands < 1e-4


def test_components_join_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7), (None, 3)], "a long, b long")
    found = {row["node"]: row["component"] for row in components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_token_counts_equal_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    known = tokenizers.Tokenizer.from_file(path)
    odd = [None, "", "don't  stop\n\n now", "<|endoftext|>a<|endoftext|>", "é漢字 🙂 ½Ⅷ", "a" * 5000, " \t x \r\n"]
    rows = count_tokens(table(spark, [(i, text, "a") for i, text in enumerate(odd)]), path, limit=3).collect()
    for row in rows:
        text = odd[row["doc_id"]] or ""
        want = len(known.encode(text, add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), want, want > 3)


def test_benchmark_items(spark):
    item, other = " ".join(prose(11, 40)) + "? " + " ".join(prose(12, 8)), " ".join(prose(13, 30))
    items = spark.createDataFrame([(1, item), (1, item), (2, other), (3, "too short"), (4, None)], "item_id long, text string")
    around = prose(14, 3000)
    held = " ".join([*around[:1500], *item.upper().split(), *around[1500:]])
    docs = table(spark, [(1, held, "a"), (2, " ".join(around), "a"), (3, None, "a"), (4, "", "a"), (None, other, "a"), (6, "too short", "a")])
    assert {(r["doc_id"], r["item_id"]) for r in find_benchmark_items(docs, items).collect()} == {(1, 1), (None, 2)}
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, items).collect()) == [2, 3, 4, 6]


def test_parts_of_benchmark_items_are_dropped(spark):
    item, around = prose(15, 60), prose(16, 200)
    items = spark.createDataFrame([(1, " ".join(item)), (2, "one two three four five six")], "item_id long, text string")
    parts = {1: item[20:45], 2: item[47:], 3: item[:12], 4: [], 5: "one two three four five six".split()}
    docs = table(spark, [(i, " ".join([*around, *part, *around]), "a") for i, part in parts.items()] + [(6, None, "a")])
    assert [r["doc_id"] for r in find_benchmark_items(docs, items).collect()] == [5]
    assert sorted(r["doc_id"] for r in drop_contaminated(docs, items).collect()) == [3, 4, 6]


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randint(1, 60)), rng.choice(["a", "b", "c", None])) for i in range(800)] + [(900, None, "a"), (901, "", "z")]
    mixed = mix_sources(table(spark, rows)).collect()
    assert len(mixed) == len(rows) and all(row["taken"] <= 2 * row["size"] for row in mixed)
    total = sum(row["size"] for row in mixed)
    targets = {row["source"]: row["target"] for row in mixed}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for source, target in targets.items():
        assert abs(sum(row["taken"] for row in mixed if row["source"] == source) - target) <= 2
    again = mix_sources(table(spark, rows[::-1])).collect()
    assert {(r["doc_id"], r["taken"]) for r in again} == {(r["doc_id"], r["taken"]) for r in mixed}


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/e", "block")], "host string, path string, verdict string")
    want = {
        "http://A.Example.COM/en/x?q": ("a.example.com", "/en/x", "example.com/en/", "block"),
        "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://notexample.com/en/#a": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/es/": ("b.net", "/es/", "net/e", "block"), "http://b.net": ("b.net", "", None, "allow"),
        "no host": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(url, "clash", i) for i, url in enumerate([*want, None])], "url string, rule string, best int")
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == len(want) + 1
    assert all((row["host"], row["path"], row["rule"], row["verdict"]) == want[row["url"]] for row in rows)


def test_archives_round_trip(spark, tmp_path):
    long, tricky = "payload " * 20, "a\r\n\r\nWARC/1.1\r\n\r\n" * 10
    rows = [(3, "http://a/\n", long), (1, None, long), (7, "u", long), (2, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", tricky), (8, "é", "é" * 60)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, str(tmp_path / "archives"), date="2025-06-02T00:00:00Z")
    found = {row["page_id"]: row for row in read_archives(spark, str(tmp_path / "archives")).collect()}
    for page_id, _, html in rows:
        raw, row = (html or "").encode(), found[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", 1) if page_id in (3, 7) else ("response", None))


def test_search_ranks_by_bm25(spark, texts):
    docs = table(spark, texts)
    rows = search_documents(docs, docs.where("doc_id in (1, 3, 4)").select(F.col("doc_id").alias("query_id"), "text"), k=3).collect()
    best = {(row["query_id"], row["rank"]): row["doc_id"] for row in rows}
    assert best[(1, 1)] == 1 and best[(3, 1)] == 3 and best[(3, 2)] == 5 and not any(q == 4 for q, _ in best)


def test_toxicity_on_held_out_texts(spark):
    """The insults are invented; a look-alike letter and digits hide some of them."""
    rng = random.Random(4)
    def text(i, bad):
        words = prose(i + 1000, 40)
        return " ".join([*words, rng.choice(["grubfool", "grubf00l", "grubfоol"])] if bad else words)
    rows = [(i, text(i, i % 3 == 0), int(i % 3 == 0)) for i in range(240)]
    labelled = spark.createDataFrame(rows[:180] + [(500, None, 1), (501, "x", None)], "doc_id long, text string, toxic int")
    lexicon = learn_lexicon(labelled)
    scored = spark.createDataFrame(rows[180:] + [(600, None, 0), (601, "", 0)], "doc_id long, text string, toxic int")
    for row in scored.withColumn("p", toxicity_score(F.col("text"), lexicon)).collect():
        assert 0 <= row["p"] <= 1 and (row["p"] >= 0.5) == bool(row["toxic"])


def test_line_runs(spark):
    rows = [(2, "a\nb\nc\n\nown", "s"), (1, "x\na\nb\nc", "s"), (3, "b\nc", "s"), (4, "a\ny\nb", "s"), (5, "q\nq\nq\nq", "s"), (6, None, "s"), (7, "", "s"), (None, "a\nb", "s"), (8, "\n\n\n", "s")]
    out = delete_repeated_runs(table(spark, rows), min_lines=2)
    assert {row["doc_id"]: row["text"] for row in out.collect()} == {
        1: "x\na\nb\nc", 2: "\nown", 3: "", 4: "a\ny\nb", 5: "q", 6: None, 7: "", None: "a\nb", 8: "\n\n\n"}
    assert "ArrowEval" not in out._jdf.queryExecution().toString()


@pytest.mark.parametrize("min_lines", [1, 2, 3])
def test_line_runs_against_brute_force(spark, min_lines):
    rng = random.Random(min_lines)
    texts = {i: ["".join(rng.choices(["a", "b", "c", "d", "", " "], [4, 3, 2, 1, 1, 1])) for _ in range(rng.randint(0, 12))] for i in range(30)}
    texts |= {30: [f"line {i}" for i in range(50)], 31: ["own", *(f"line {i}" for i in range(3, 44)), "", "end"]}
    filled = {i: [at for at, line in enumerate(lines) if line.strip()] for i, lines in texts.items()}
    first, gone = {}, {i: set() for i in texts}
    for i in sorted(texts):
        for at in range(len(filled[i]) - min_lines + 1):
            places = filled[i][at:at + min_lines]
            if first.setdefault(tuple(texts[i][p] for p in places), (i, at)) != (i, at):
                gone[i].update(places)
    found = delete_repeated_runs(table(spark, [(i, "\n".join(lines), "s") for i, lines in texts.items()]), min_lines)
    for row in found.collect():
        i, covered = row["doc_id"], set()
        assert row["text"] == "\n".join(line for at, line in enumerate(texts[i]) if at not in gone[i])
        assert row["n_removed"] == len(gone[i])
        for run in row["copied_runs"]:
            here = filled[i].index(run["line"])
            there = filled[run["first_doc_id"]].index(run["first_line"])
            assert (run["first_doc_id"], there) < (i, here) and run["n_lines"] >= min_lines
            copy = filled[i][here:here + run["n_lines"]]
            source = filled[run["first_doc_id"]][there:there + run["n_lines"]]
            assert [texts[i][p] for p in copy] == [texts[run["first_doc_id"]][p] for p in source]
            covered.update(copy)
        assert covered == gone[i]
        if i == 31:
            assert [tuple(run) for run in row["copied_runs"]] == [(1, 41, 30, 3)]


def test_single_repeated_lines_go(spark):
    passage = " ".join(prose(20, 60))
    rows = [(2, f"p\n{passage}\nq", "s"), (1, f"x\n{passage}\ny", "s"), (3, f"{passage}\n\nx\nz\nz", "s"), (None, "x", "s")]
    out = {row["doc_id"]: (row["text"], row["n_removed"]) for row in delete_repeated_runs(table(spark, rows)).collect()}
    assert out == {1: (f"x\n{passage}\ny", 0), 2: ("p\nq", 1), 3: ("\nz", 3), None: ("x", 0)}


def test_empty_tables(spark):
    docs = table(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for found in (remove_repeated_passages(docs)[0], near_duplicates(docs), mix_sources(docs), delete_repeated_runs(docs),
                  find_benchmark_items(docs, items), search_documents(docs, docs.select(F.col("doc_id").alias("query_id"), "text"))):
        assert found.count() == 0
    assert learn_lexicon(docs.withColumn("toxic", F.lit(1))).weights == ()


def test_bulk_search_matches_brute_force(spark, monkeypatch):
    """Whole scores of every pair, with copies that tie, common words, and batches and shards of a few documents."""
    rng = random.Random(8)
    docs = [[rng.choice(["the", "of", *(f"w{rng.randint(0, 60)}" for _ in range(4))]) for _ in range(rng.randint(0, 30))] for _ in range(80)]
    docs += docs[:20]
    held, average = Counter(w for d in docs for w in set(d)), sum(map(len, docs)) / len(docs)

    def score(query, doc):
        norm = 1.2 * (0.25 + 0.75 * len(doc) / average)
        return sum(math.log1p((len(docs) - held[w] + 0.5) / (held[w] + 0.5)) * c * 2.2 / (c + norm) for w, c in Counter(doc).items() if w in query)

    want = {}
    for q in range(0, len(docs), 5):
        found = sorted((-round(score(set(docs[q]), doc), 9), i) for i, doc in enumerate(docs) if set(doc) & set(docs[q]))
        want |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(found[:7], 1)}
    table_ = table(spark, [(i, " ".join(doc), "s") for i, doc in enumerate(docs)])
    rows = search_documents(table_, table_.where("doc_id % 5 = 0").select(F.col("doc_id").alias("query_id"), "text"), k=7).collect()
    assert {(r["query_id"], r["rank"]): (r["doc_id"], round(r["score"], 9)) for r in rows} == want

    hashed = [np.unique(word_hashes(" ".join(doc)), return_counts=True) for doc in docs]
    lists = [[{"term": int(t), "held": 3} for t in terms.view(np.int64)] for terms, _ in hashed[:40]]
    queries = search.QueryBlock(pa.table({"query_id": range(40), "terms": pa.array(lists, pa.list_(pa.struct({"term": pa.int64(), "held": pa.int64()})))}), len(docs))
    batch = pa.record_batch({"doc_id": range(len(docs)), "terms": pa.array([t.view(np.int64) for t, _ in hashed], pa.list_(pa.int64())),
                             "counts": pa.array([c for _, c in hashed], pa.list_(pa.int32()))})
    whole = search.Shard(*next(search._shards(iter([batch]))), average, queries)
    everything = pd.concat(whole.best(200)).sort_values(["query_id", "doc_id"], ignore_index=True)
    monkeypatch.setattr(search, "SHARD_TERMS", 50)
    monkeypatch.setattr(search, "CELLS", 60)
    cut = [search.Shard(*shard, average, queries) for shard in search._shards(iter([batch]))]
    assert len(cut) > 10 and all(end - start < 40 for shard in cut for start, end in shard.batches() if len(shard.ids) > 1)
    parts = pd.concat([found for shard in cut for found in shard.best(200)]).sort_values(["query_id", "doc_id"], ignore_index=True)
    pd.testing.assert_frame_equal(parts, everything)


def test_search_index_memory_is_bounded():
    """Many words in one batch are indexed in parts, each of which takes little memory beside them."""
    n_docs, n_terms = 300, 10_000
    terms = np.random.default_rng(5).integers(0, 1 << 40, n_docs * n_terms)
    ends = np.arange(n_docs + 1, dtype=np.int32) * n_terms
    batch = pa.record_batch({"doc_id": np.arange(n_docs), "terms": pa.ListArray.from_arrays(ends, terms),
                             "counts": pa.ListArray.from_arrays(ends, np.ones(len(terms), np.int32))})
    words = terms.reshape(n_docs, n_terms)[::20]
    held = pa.StructArray.from_arrays([words.ravel(), np.ones(words.size, np.int64)], ["term", "held"])
    asked = pa.ListArray.from_arrays(ends[:len(words) + 1], held)
    queries = search.QueryBlock(pa.table({"query_id": range(0, n_docs, 20), "terms": asked}), n_docs)
    tracemalloc.start()
    try:
        best = pd.concat(found for shard in map(lambda part: search.Shard(*part, n_terms, queries), search._shards(iter([batch])))
                         for found in shard.best(1))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    top = best.sort_values("score").groupby("query_id").last()
    assert top["doc_id"].tolist() == list(range(0, n_docs, 20))
    assert peak < 80 << 20
