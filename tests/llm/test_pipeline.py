"""The corpus pipeline on small invented tables: what each stage must take out, and what must stay."""

from __future__ import annotations

import random

import corpus_pipeline
from rivulet.llm.tables import stored


def prose(seed: int, n: int = 80) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) for _ in range(n)]


def test_stages_take_out_planted_documents_and_keep_the_rest(spark, tmp_path):
    # "zworvik" stands for an insult; it is made up for the test.
    clean = {i: " ".join(prose(i)) for i in range(200)}
    toxic = {i: " ".join([*prose(i, 40), "zworvik", *prose(i + 5_000, 40), "zworvik"]) for i in range(200, 300)}
    item = " ".join(prose(9_000, 60))
    edited = clean[7].split()
    edited[40] = "edit"
    planted = {300: clean[5], 301: " ".join(edited), 302: f"{' '.join(prose(302, 30))} {item}", 303: None, 304: ""}
    # Document 306 copies all lines of 305 but one, so only that line is left of it after line dedup.
    page = ["\n".join(" ".join(prose(8_000 + i, 12)) for i in lines) for lines in (range(20), [*range(19), 99])]
    planted |= {305: page[0], 306: page[1]}
    rows = [(i, text, "en", "ab"[i % 2], len(text or "")) for i, text in (clean | toxic | planted).items()]
    folder = str(tmp_path)
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs, left = documents, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "stage")
        assert docs.columns == documents.columns
        left[name] = {row.doc_id for row in docs.select("doc_id").collect()}
    everything = set(clean) | set(toxic) | set(planted)
    assert left["toxicity"] == everything - set(toxic)
    assert left["line dedup"] == left["toxicity"] - {300}
    assert left["near dedup"] == left["line dedup"] - {301, 306}
    assert left["benchmark decontamination"] == left["near dedup"] - {302}

    mixed = corpus_pipeline.run(spark, folder)
    assert mixed.columns == [*documents.columns, "copy"]
    taken = [(row.doc_id, row["copy"]) for row in mixed.collect()]
    assert len(set(taken)) == len(taken) and {i for i, _ in taken} <= left["benchmark decontamination"]
    assert len(taken) > 200
