"""Allow or block web addresses by a curated list and by mined token rules.

The list decides wherever one of its rules fits. For the other addresses,
FP-growth finds combinations of address tokens that go with blocked or
allowed addresses in labelled data.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from centroidal.sources.tables import read_table


class ListRule(NamedTuple):
    """A host with its subdomains and the start of a path, and ``allow`` or ``block``."""

    host: str
    path: str
    verdict: str


CURATED = (
    ListRule("com", "/", "allow"),
    ListRule("example.com", "/en/", "block"),
    ListRule("www.example.com", "/en/", "allow"),
    ListRule("net", "/es/", "block"),
    ListRule("net", "/fr/", "block"),
)
LABELS = ("allow", "block")
#: Labelled pages that a rule for the ``pages`` table must be right about; with fewer, chance alone makes sure rules.
RULE_PAGES = 20


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1), upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"^(?s).*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[ListRule]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """The distinct tokens of an address: host labels by level, words of the path, names of parameters."""
    labels = F.reverse(F.split(host, r"\."))
    levels = F.transform(labels, lambda x, i: F.concat(F.lit("host"), i.cast("string"), F.lit(":"), x))
    words = F.transform(F.regexp_extract_all(path, F.lit(r"[A-Za-z]+"), F.lit(0)), lambda x: F.concat(F.lit("path:"), F.lower(x)))
    names = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)="), F.lit(1)), lambda x: F.concat(F.lit("name:"), x))
    return F.array_distinct(F.concat(levels, words, F.coalesce(names, F.array().cast("array<string>"))))


def mine_rules(labelled: DataFrame, min_support: float = 0.01, min_confidence: float = 0.8, min_rows: int = 1) -> DataFrame:
    """Token combinations that go with one verdict: ``tokens, verdict, confidence, support``.

    ``labelled`` has ``tokens`` (an array) and ``verdict``. A rule is right
    about at least ``min_support`` of all labelled rows and about ``min_rows``
    of them. All such rules are returned, however many there are.
    """
    support = max(min_support, min_rows / max(1, labelled.count())) if min_rows > 1 else min_support
    items = labelled.select(F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    partitions = int(labelled.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=min_confidence, numPartitions=partitions).fit(items)
    verdict = F.element_at("consequent", 1)
    clean = ~F.exists("antecedent", lambda x: x.startswith("verdict:"))
    rules = model.associationRules.where(verdict.startswith("verdict:") & clean & F.lit(support <= 1))
    return rules.select(F.sort_array("antecedent").alias("tokens"), F.substring(verdict, 9, 99).alias("verdict"), "confidence", "support")


def judge_by_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """The surest mined rule for each distinct token set of ``pages``: ``tokens, mined``.

    The rules are indexed by their rarest token, so a token set meets only
    the rules it has that token of; the whole rule is then checked.
    """
    sets = pages.select("tokens").distinct()
    each = rules.select("tokens", "verdict", "confidence", "support", F.explode("tokens").alias("token"))
    common = each.groupBy("token").agg(F.count(F.lit(1)).alias("uses"))
    index = (
        each.join(common, "token")
        .groupBy("tokens", "verdict", "confidence", "support")
        .agg(F.min(F.struct("uses", "token"))["token"].alias("token"))
        .withColumnRenamed("tokens", "needs")
    )
    best = F.max(F.struct("confidence", F.size("needs").alias("tokens"), "support", "verdict", "needs"))
    return (
        sets.select("tokens", F.explode("tokens").alias("token"))
        .join(index, "token")
        .where(F.size(F.array_except("needs", "tokens")) == 0)
        .groupBy("tokens")
        .agg(best.alias("mined"))
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[ListRule] = CURATED,
    labelled: DataFrame | None = None,
    default: str = "allow",
    min_rows: int = 1,
) -> DataFrame:
    """Judge ``page_id, url`` rows: ``page_id, url, host, path, rule, verdict, confidence``.

    The longest fitting list rule decides and is named in ``rule``. Elsewhere
    the surest rule mined from ``labelled`` (``url, verdict``) decides, if it is
    right about ``min_rows`` of them, and ``default`` where no mined rule fits.
    Without ``labelled``, the addresses
    that the list decides are the labelled ones, so that its verdicts carry
    over to similar addresses. A null url has an empty host and path.
    """
    parts = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("tokens", url_tokens(F.col("host"), F.col("path"), F.coalesce("url", F.lit(""))))
    judged = parts.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules))
    if labelled is None:
        known = judged.where("listed is not null").select("tokens", "listed.verdict")
    else:
        url = F.coalesce("url", F.lit(""))
        known = labelled.where(F.col("verdict").isin(*LABELS)).select(url_tokens(host_of(url), path_of(url), url).alias("tokens"), "verdict")
    mined = judge_by_rules(judged.where("listed is null"), mine_rules(known, min_rows=min_rows))
    return judged.join(mined, "tokens", "left").select(
        "page_id",
        "url",
        "host",
        "path",
        F.col("listed.rule").alias("rule"),
        F.coalesce("listed.verdict", "mined.verdict", F.lit(default)).alias("verdict"),
        F.when(F.col("listed").isNull(), F.col("mined.confidence")).alias("confidence"),
    )


def labelled_pages(pages: DataFrame, labels: DataFrame) -> DataFrame:
    """``url, verdict`` of the pages that show a labelled document; those of poor or toxic ones are to be blocked.

    A page's path names its document by number, after the language: ``/en/7817``.
    """
    number = F.regexp_extract(path_of(F.col("url")), r"^/[a-z]+/([0-9]+)", 1).try_cast("bigint")
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    verdicts = labels.select("doc_id", F.when(bad, "block").when(~bad, "allow").alias("verdict"))
    return pages.select("url", number.alias("doc_id")).join(verdicts, "doc_id").select("url", "verdict")


def judge_pages(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every address of the ``pages`` table; rules are mined from the labels of the documents shown."""
    pages = read_table(spark, base, "pages").select("page_id", "url")
    labelled = labelled_pages(pages, read_table(spark, base, "labels"))
    return filter_urls(pages, labelled=labelled, min_rows=RULE_PAGES).drop("url")
