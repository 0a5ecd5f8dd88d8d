"""Allow and block rules for URLs, matched as hashed host-suffix and path-prefix expressions.

Every URL is expanded into the expressions that some rule could have, these are
joined with the rules on a short hash prefix, and full digests confirm a hit.
Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Hex digits of the short hash that the join uses.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(F.octet_length(host).cast("string"), F.lit(":"), host, path), 256)


def _expressions(urls: DataFrame, shapes: Column) -> DataFrame:
    """One row per URL and expression whose label count and path length some rule has."""
    split = urls.where("host != ''").withColumns({"labels": F.split("host", r"\.", -1), "shapes": shapes})
    fitting = split.withColumn("shape", F.explode(F.expr(
        "filter(shapes, s -> s.labels <= size(labels) and s.chars <= length(path))")))
    suffix = F.array_join(F.expr("slice(labels, size(labels) - shape.labels + 1, shape.labels)"), ".")
    prefix = F.expr("substring(path, 1, shape.chars)")
    return fitting.select("url", _digest(suffix, prefix).alias("digest"))


def _shapes(rules: DataFrame) -> Column:
    """The distinct (label count, path length) pairs of the rules, which stay few however many rules there are."""
    found = rules.select(F.size(F.split("host", r"\.", -1)), F.length("path")).distinct().collect()
    pairs = [F.struct(F.lit(labels).alias("labels"), F.lit(chars).alias("chars")) for labels, chars in found]
    return F.array(*pairs).cast("array<struct<labels: int, chars: int>>")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages(url, ...)``.

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains where
    the URL's path starts with the rule's.  Of several, the longest host wins,
    then the longest path, then ``allow`` before ``block``.  Where none fits,
    ``rule`` is null and ``verdict`` is ``default``; so it is for null and empty
    URLs and those without ``://``.  Repeated rows are all kept; columns of
    ``pages`` with the names of added ones are replaced.

    Only distinct URLs are expanded, so a frequent URL costs one expansion.
    """
    rules = rules.where("host is not null and path is not null").select(
        F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict"
    ).groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
    hashed = rules.select(
        _digest(F.col("host"), F.col("path")).alias("full"), F.concat("host", "path").alias("rule"), "verdict",
        F.struct(F.length("host"), F.length("path")).alias("rank"))
    hashed = hashed.withColumn("short", F.substring("full", 1, PREFIX_DIGITS))

    pages = pages.drop("host", "path", "rule", "verdict")
    urls = pages.select("url").distinct().withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    hits = _expressions(urls, _shapes(rules)).withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    best = (
        hits.join(hashed, "short").where("digest = full")
        .groupBy("url").agg(F.max_by(F.struct("rule", "verdict"), "rank").alias("_best"))
    )
    return (
        pages.join(best, "url", "left")
        .withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url")), "rule": F.col("_best.rule"),
                      "verdict": F.coalesce("_best.verdict", F.lit(default))})
        .drop("_best")
    )
