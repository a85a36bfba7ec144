"""Filtering URLs by rules and by an empirical-Bayes reputation of their hosts.

Labelled outcomes of pages are counted per host. A host with few outcomes borrows from
its registered domain, the domain from its suffix and the suffix from all pages: each
level's rate is shrunk towards the level above by a beta-binomial prior whose strength is
estimated from the spread between that level's members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curricula.llm.quality import read_labels
from curricula.llm.tables import PAGES, apart, read_documents
from curricula.session import shared_dir
from curricula.sources.tables import table_path

# (host, path prefix, verdict); a rule holds for the host and all its subdomains.
RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block"))
# A page is blocked if even the upper bound of its host's good rate lies below this.
LEAST_GOOD_RATE = 0.7
NORMAL_QUANTILE = 1.645
# Frequent public suffixes of two labels; all others are taken as one label. A complete list can be passed instead.
LONG_SUFFIXES = ("ac.uk", "co.uk", "gov.uk", "org.uk", "com.au", "net.au", "org.au", "co.jp", "ac.jp", "co.nz", "com.br", "co.in", "co.za")
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), _CAPITALS, _SMALL), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """``(rule, verdict)`` of the longest rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, prefix, verdict in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(prefix)
        found = F.when(fits, F.struct(F.lit(name + prefix).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _levels(hosts: DataFrame, long_suffixes: Sequence[str]) -> DataFrame:
    """``hosts`` with ``domain`` (registered domain) and ``suffix``; a port is not part of either, an IP address is both."""
    name = F.regexp_replace("host", r":\d*$", "")
    address = name.rlike(r"^(\d+(\.\d+){3}|\[.*\])$")
    parts = F.split(name, r"\.")
    last = F.concat_ws(".", F.slice(parts, F.greatest(F.size(parts) - 1, F.lit(1)), 2))
    suffix_size = F.when(last.isin(*long_suffixes), 2).otherwise(1)
    size = F.size(parts)

    def tail(n: Column) -> Column:
        return F.when(address, name).otherwise(F.concat_ws(".", F.slice(parts, F.greatest(size - n + 1, F.lit(1)), n)))
    return hosts.withColumn("domain", tail(suffix_size + 1)).withColumn("suffix", tail(suffix_size))


def _strength(groups: DataFrame) -> float:
    """Prior strength of a level, in outcomes, by the method of moments over its members."""
    g = groups.where("n > 0")
    k, n, good, squares, spread = g.agg(F.count("*"), F.sum("n"), F.sum("good"), F.sum(F.col("n") * F.col("n")),
                                        F.sum(F.col("good") * F.col("good") / F.col("n"))).first()
    if not n or k < 2 or good in (0, n) or n * n == squares:
        return 10.0
    rate = good / n
    alike = ((spread - n * rate * rate) / (rate * (1 - rate)) - (k - 1)) / (n - squares / n - (k - 1)) if n > squares / n + k - 1 else 0
    return min(max(1 / alike - 1, 1.0), 1000.0) if alike > 0 else 1000.0


def host_reputation(outcomes: DataFrame, long_suffixes: Sequence[str] = LONG_SUFFIXES) -> DataFrame:
    """``host, good_rate, upper_bound`` for every host of ``outcomes``.

    ``outcomes`` has one row per page: ``host`` and ``good`` (1, 0, or null if unknown).
    Hosts without a known outcome get the rate of their domain. ``upper_bound`` is the
    95% point of the posterior, by a normal distribution of its mean and variance.
    ``long_suffixes`` are the public suffixes of two labels.
    """
    shared_dir(outcomes.sparkSession)
    hosts = _levels(outcomes.groupBy("host").agg(F.count("good").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good")), long_suffixes).checkpoint()
    domains = hosts.groupBy("suffix", "domain").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    suffixes = hosts.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
    n, good = hosts.agg(F.sum("n"), F.sum("good")).first()
    above = F.lit(((good or 0) + 1) / ((n or 0) + 2))
    rated = suffixes.select("suffix", _shrunk(above, _strength(suffixes)).alias("above"))
    rated = domains.join(rated, "suffix").select("domain", _shrunk(F.col("above"), _strength(domains)).alias("above"))
    strength = _strength(hosts)
    a = F.lit(strength) * F.col("above") + F.col("good")
    b = F.lit(strength) * (1 - F.col("above")) + F.col("n") - F.col("good")
    rate = a / (a + b)
    bound = F.least(rate + NORMAL_QUANTILE * F.sqrt(rate * (1 - rate) / (a + b + 1)), F.lit(1.0))
    return hosts.join(rated, "domain").select("host", rate.alias("good_rate"), bound.alias("upper_bound"))


def _shrunk(above: Column, strength: float) -> Column:
    return (strength * above + F.col("good")) / (strength + F.col("n"))


def judge_urls(pages: DataFrame, outcomes: DataFrame) -> DataFrame:
    """``page_id, host, path, rule, verdict, good_rate, upper_bound`` for every row of ``pages``.

    ``outcomes`` has ``page_id`` and ``good`` (1 or 0) of labelled pages; several outcomes
    of a page count each. The longest rule that fits decides; without one, a page is blocked
    if its host's upper bound is below ``LEAST_GOOD_RATE``. Null URLs and URLs without a
    scheme share the empty host.
    """
    judged = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    known = judged.select("page_id", "host").join(outcomes.select("page_id", "good"), "page_id", "left").select("host", "good")
    found = match_rules(F.col("host"), F.col("path"))
    learnt = F.when(F.col("upper_bound") < LEAST_GOOD_RATE, "block").otherwise("allow")
    return (judged.join(host_reputation(known), "host").withColumn("found", found)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"),
                    F.coalesce("found.verdict", learnt).alias("verdict"), "good_rate", "upper_bound"))


def page_outcomes(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``page_id, good``: the quality label of the document extracted from each page.

    A page's document is the one whose whole text the page's article holds below its
    heading, white space aside. If copies of that text are labelled both ways, the page
    has both outcomes.
    """
    article = F.substring_index(F.substring_index("html", "</article>", 1), "<article>", -1)
    article = F.regexp_replace(article, r"(?s)^\s*<h1>.*?</h1>|<[^>]*>", "")
    for escaped, plain in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#x27;", "'"), ("&amp;", "&")):
        article = F.replace(article, F.lit(escaped), F.lit(plain))

    def content(text: Column) -> Column:
        solid = F.regexp_replace(text, r"\s+", "")
        return F.when(solid != "", F.sha2(solid, 256)).alias("content")
    known = (docs.select("doc_id", content(F.col("text")))
             .join(labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("good")), "doc_id")
             .select("content", "good").distinct())
    return pages.select("page_id", content(article)).join(apart(known, "content"), "content").select("page_id", "good")


def judge_corpus_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdicts on the stored pages, with outcomes from the labels of their documents."""
    pages = spark.read.schema(PAGES).parquet(table_path(root, "pages"))
    return judge_urls(pages, page_outcomes(pages, read_documents(spark, root), read_labels(spark, root)))
