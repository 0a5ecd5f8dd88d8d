"""Corpus jobs that read whole stored tables: each takes a session and the folder with ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm import archives
from rivulet.llm.collocations import collocations
from rivulet.llm.decontamination import find_benchmark_items
from rivulet.llm.embedding_duplicates import embedding_duplicates
from rivulet.llm.line_runs import delete_repeated_runs
from rivulet.llm.mixing import mix_sources
from rivulet.llm.near_duplicates import near_duplicates
from rivulet.llm.search import search_documents
from rivulet.llm.substrings import remove_repeated_passages
from rivulet.llm.token_counts import count_tokens
from rivulet.llm.toxicity import Lexicon, draw, learn_lexicon, toxicity_score
from rivulet.llm.url_rules import judge_urls
from rivulet.session import run_folder
from rivulet.sources.tables import read_table

#: Host, path and verdict.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """A fifth of the documents, by checksum, that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def lexicon_from_labels(documents: DataFrame, labels: DataFrame) -> Lexicon:
    """The toxicity lexicon of the labelled documents that aren't held out."""
    known = labels.where(~is_held_out()).select("doc_id", "toxic").distinct()
    # Ids and labels alone decide which texts are fetched; draw() bounds their number.
    drawn = draw(documents.where("text is not null").select("doc_id").distinct().join(known, "doc_id"))
    return learn_lexicon(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words lie in windows of 50 words that an earlier document holds, and a digest of the rest."""
    return remove_repeated_passages(read_table(spark, root, "documents"))[0]


def token_counts(spark: SparkSession, root: str, vocabulary: str = "byte_bpe_50k.json") -> DataFrame:
    """Bytes and tokens per document, for a vocabulary file in the folder that TOKENIZER_DIR names."""
    return count_tokens(read_table(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], vocabulary))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, with BM25 score and overlaps."""
    return find_benchmark_items(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix at target source weights takes."""
    mixed = mix_sources(read_table(spark, root, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path, deciding rule and verdict for every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules).select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of each document under a shingle similarity of 0.85, and whether the document is its first."""
    return near_duplicates(read_table(spark, root, "documents"), percent=85)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages as web archives with repeated payloads as revisits, and reads every record back."""
    path = run_folder(spark, "archives")
    archives.write_archives(read_table(spark, root, "pages"), path, date="2025-06-02T00:00:00Z")
    return archives.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents by BM25 for every twentieth document as a query."""
    documents = read_table(spark, root, "documents")
    return search_documents(documents, documents.where("doc_id % 20 = 0").select(F.col("doc_id").alias("query_id"), "text"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document under a lexicon learned from the labels that aren't held out."""
    documents = read_table(spark, root, "documents")
    lexicon = lexicon_from_labels(documents, read_table(spark, root, "labels"))
    scored = documents.select("doc_id", is_held_out().alias("held_out"), toxicity_score(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Documents less later copies of repeated line runs, with how many lines went."""
    return delete_repeated_runs(read_table(spark, root, "documents").select("doc_id", "text"))


def fixed_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(read_table(spark, root, "documents").select("text", "lang"))


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The group of each embedding under a cosine of 0.93 within its label, and whether it is the group's first."""
    return embedding_duplicates(read_table(spark, root, "embeddings"))
