"""Allow or block urls by a curated list and by rules mined from labelled urls.

FP-growth finds combinations of url tokens (host labels, path segments, parameter names)
that go with bad labels; rules that hold for too few urls or too seldom are pruned. How
many urls are enough doesn't depend on the size of the table. The rest are indexed by their rarest token, so a url only meets rules that could match it.
The curated list goes first.

Defined results: a null url, or one without "://", has an empty host and path, fits no
list entry and has no tokens, so it is allowed. Repeated rows get the same verdict. All
other columns stay; ``host``, ``path``, ``rule`` and ``verdict`` replace columns of the
same names.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_CONFIDENCE = 0.8
#: A rule must hold for at least this many labelled urls, however few or many there are.
MIN_URLS = 20
_BAD = "bad"


def _after_scheme(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)


def host_of(url: Column) -> Column:
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def url_tokens(url: Column) -> Column:
    """Distinct tokens of a url, each with the part it comes from; numbers count as one token."""
    part = lambda text, pattern, kind: F.transform(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda t: F.concat(F.lit(kind), F.regexp_replace(t, r"^\d+", "0")))
    names = F.regexp_extract(_after_scheme(url), r"^[^?]*\?([^#]*)", 1)
    return F.array_distinct(F.concat(
        part(host_of(url), r"[^.:@]+", "host:"), part(path_of(url), r"[^/.]+", "path:"), part(names, r"[^&=]+(?==)", "param:")))


def listed_rule(rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest (host, path, verdict) entry that covers ``host`` and ``path``, and its verdict."""
    rule = verdict = F.lit(None).cast("string")
    for host, path, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def mine_rules(labelled: DataFrame, min_urls: int = MIN_URLS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Token combinations of ``url`` that go with ``bad``: ``tokens``, ``key`` (the rarest) and ``confidence``."""
    baskets = labelled.where("url is not null").select(
        F.concat(url_tokens(F.col("url")), F.when(F.col("bad"), F.array(F.lit(_BAD))).otherwise(F.array().cast("array<string>"))).alias("items"))
    least = (min_urls - 0.5) / max(1, baskets.count())  # half a url less, as the product is rounded up
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, least), minConfidence=min_confidence).fit(baskets)
    rules = (
        model.associationRules.where((F.col("support") >= least) & (F.size("consequent") == 1) & (F.col("consequent")[0] == _BAD))
        .select(F.array_sort("antecedent").alias("tokens"), "confidence")
    )
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    rarest = (
        rules.select("tokens", F.explode("tokens").alias("token")).join(single, "token")
        .groupBy("tokens").agg(F.min_by("token", F.struct("freq", "token")).alias("key"))
    )
    return rules.join(rarest, "tokens")


def judge_urls(pages: DataFrame, rules: DataFrame, listed: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add host, path, the list entry that applied (if any) and the verdict to every page."""
    url = F.col("url")
    rule, verdict = listed_rule(listed)
    parts = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(url), "path": path_of(url)})
    judged = parts.withColumns({"rule": rule, "_listed": verdict})
    tokens = judged.where("_listed is null and url is not null").select("url").distinct().withColumn("_tokens", url_tokens(url))
    blocked = (
        tokens.withColumn("key", F.explode("_tokens"))
        .join(rules, "key").where(F.size(F.array_except("tokens", "_tokens")) == 0)
        .select("url", F.lit("block").alias("_mined")).distinct()
    )
    return (
        judged.join(blocked, "url", "left")
        .withColumn("verdict", F.coalesce("_listed", "_mined", F.lit("allow")))
        .select(*parts.columns, "rule", "verdict")
    )
