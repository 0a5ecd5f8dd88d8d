"""Web archives (WARC 1.1) in which repeated payloads are revisits of one response."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from gzip import GzipFile
from io import BytesIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.tables import stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END = "\r\n\r\n"


def _record_id(page_id: Column, digest: Column) -> Column:
    """The same page and payload always get the same record id."""
    name = F.sha2(F.concat_ws(":", F.coalesce(page_id.cast("string"), F.lit("none")), digest), 256)
    parts = [F.substring(name, at, n) for at, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, left out where the value is null."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))


def _one_line(url: Column) -> Column:
    return F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))


def write_archives(pages: DataFrame, path: str, date: str, min_bytes: int = 100) -> None:
    """Writes one record per row of ``pages(page_id, url, html, ...)`` as gzipped archive files under ``path``.

    Of rows with equal payloads of at least ``min_bytes`` bytes, the smallest
    page_id becomes the response, also where that row repeats; the others become
    revisits without a payload.  Rows with a null id revisit a response if an id
    exists, and are responses otherwise.  A null html is an empty payload.  Headers are
    written anew: ``date`` is every record's date and lengths and digests are
    those of this payload.  An empty table writes no records.
    """
    digest = F.sha2(F.coalesce("html", F.lit("")), 256)
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"), digest.alias("digest"))
    headers = rows.where(F.octet_length("html") >= min_bytes).select("page_id", "digest")
    shared = headers.groupBy("digest").agg(F.min("page_id").alias("original"), F.count("*").alias("n"))
    rows = rows.join(stored(shared.where("n > 1 and original is not null").drop("n"), "payloads"), "digest", "left")

    revisit = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    block = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("html").cast("string"), F.lit(END), F.when(revisit, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit("\r\n"),
        _field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("digest"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", _one_line(F.col("url"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("original"), F.col("digest")))),
        _field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        _field("Page-ID", F.col("page_id").cast("string")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        _field("Content-Length", F.octet_length("block").cast("string")), F.lit("\r\n"), F.col("block"))
    rows.withColumn("block", block).select(record).write.options(lineSep=END, compression="gzip").text(path)


def parse_records(archive: BytesIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each record of one gzipped archive."""
    with GzipFile(fileobj=archive) as file:
        while line := file.readline():
            if not line.strip():
                continue
            if not line.startswith(b"WARC/"):
                raise ValueError(f"no record starts here: {line[:40]!r}")
            headers = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode().partition(":")
                headers[name.lower()] = value.strip()
            yield headers, file.read(int(headers["content-length"]))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record under ``path`` with revisits resolved to their responses.

    Returns ``page_id``, ``url``, ``payload_bytes``, ``payload_digest``,
    ``record_type`` and ``refers_to`` (the response's page_id, for revisits).
    Length and digest are taken anew from the response's payload.
    """
    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in parse_records(BytesIO(content)):
                    kind, payload = headers["warc-type"], block.partition(b"\r\n\r\n")[2]
                    whole = kind == "response"
                    rows.append((
                        headers.get("page-id"), headers.get("warc-target-uri"), kind, headers["warc-record-id"], headers.get("warc-refers-to"),
                        len(payload) if whole else None, hashlib.sha256(payload).hexdigest() if whole else None))
                yield pd.DataFrame(rows, columns=["page_id", "url", "record_type", "record_id", "original", "bytes", "digest"]).astype({"bytes": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    found = stored(files.mapInPandas(
        records, "page_id string, url string, record_type string, record_id string, original string, bytes long, digest string"), "records")
    wanted = found.where("record_type = 'revisit'").select(F.col("original").alias("record_id")).distinct()
    responses = found.where("record_type = 'response'").join(wanted, "record_id", "left_semi").dropDuplicates(["record_id"])
    responses = responses.select(
        F.col("record_id").alias("original"), F.col("page_id").alias("first_page"), F.col("bytes").alias("first_bytes"), F.col("digest").alias("first_digest"))
    return found.join(responses, "original", "left").select(
        F.col("page_id").cast("long"), "url", F.coalesce("bytes", "first_bytes").alias("payload_bytes"),
        F.coalesce("digest", "first_digest").alias("payload_digest"), "record_type", F.col("first_page").cast("long").alias("refers_to"))
