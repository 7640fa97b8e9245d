"""Verdicts on URLs: given rules for hosts and paths first, then token combinations that FP-growth finds in labels."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liftoff.llm.common import cut, small_side

#: Share of the labelled URLs that a combination must occur in together with the label, and share of its URLs that must have the label.
SUPPORT, CONFIDENCE = 0.0005, 0.7
#: Bad URLs behind a rule, at least, however few are labelled.
LEAST_URLS = 10
#: Standard errors by which a rule's share of bad URLs must lie above that of all URLs: many combinations are tried, so chance finds some.
SURENESS = 4.0
#: What a bad URL has as a further token.
_BAD = "label:bad"


def host_of(url: str) -> Column:
    """What stands between the first :// and the next slash, question mark or hash, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path_of(url: str) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _parent_hosts(host: str) -> Column:
    """A host and everything that follows one of its dots."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def url_tokens(url: str) -> Column:
    """Distinct tokens: parts of the host, parts of the path that aren't numbers, and names of parameters."""
    named = lambda kind, parts: F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.concat(F.lit(kind), p))
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\?([^#]*)", 1)
    return F.array_distinct(
        F.concat(
            named("host:", F.split(host_of(url), r"\.")),
            named("path:", F.filter(F.split(F.lower(path_of(url)), r"[/.]+"), lambda p: ~p.rlike(r"^\d+$"))),
            named("query:", F.transform(F.split(query, "&"), lambda p: F.substring_index(p, "=", 1))),
        )
    )


def mine_url_rules(labelled: DataFrame, url_col: str = "url", bad_col: str = "bad", *, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """(tokens, confidence): combinations of URL tokens whose labelled URLs are mostly bad.

    Rows without a URL or label don't take part. A rule needs ``LEAST_URLS`` bad
    URLs, and a share of bad ones whose lower bound (Wilson) exceeds the share
    among all. It is left out if a part of its tokens makes a rule as well.
    """
    labelled = labelled.filter(F.col(url_col).isNotNull() & F.col(bad_col).isNotNull())
    baskets = labelled.select(F.concat(url_tokens(url_col), F.when(F.col(bad_col), F.array(F.lit(_BAD))).otherwise(F.array().cast("array<string>"))).alias("items"))
    baskets = cut(baskets)
    total, bad = baskets.agg(F.count(F.lit(1)), F.count_if(F.array_contains("items", _BAD))).first()
    least = min(1.0, max(support, LEAST_URLS / max(total, 1)))
    rules = FPGrowth(itemsCol="items", minSupport=least, minConfidence=confidence).fit(baskets).associationRules
    share, urls, z = F.col("confidence"), F.col("support") * total / F.col("confidence"), SURENESS
    bound = (share + z * z / (2 * urls) - z * F.sqrt(share * (1 - share) / urls + z * z / (4 * urls * urls))) / (1 + z * z / urls)
    sure = (F.col("consequent")[0] == _BAD) & (bound > bad / max(total, 1))
    rules = cut(rules.filter(sure).select(F.array_sort("antecedent").alias("tokens"), "confidence"))
    wider = rules.select(F.col("tokens").alias("part"), F.col("tokens")[0].alias("token"))
    held = (F.size(F.array_except("part", "tokens")) == 0) & (F.size("part") < F.size("tokens"))
    longer = rules.select("tokens", F.explode("tokens").alias("token")).join(wider, "token").filter(held).select("tokens")
    return rules.join(longer, "tokens", "left_anti")


def judge_urls(pages: DataFrame, rules: DataFrame, mined: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` (host, path, verdict) hold for a host and its subdomains where the
    path begins with theirs; of several, the longest decides, and of rules of one
    length the last in alphabetical order. Other URLs are
    blocked if they have all tokens of a ``mined`` rule, else allowed. A URL
    that is NULL or has no :// has an empty host and path, and is allowed.
    """
    pages = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    urls = pages.select("url").filter("url IS NOT NULL").distinct()
    given = rules.select("host", F.col("path").alias("prefix"), F.col("verdict").alias("given"), F.concat("host", "path").alias("rule"))
    ruled = (
        urls.select("url", path_of("url").alias("path"), host_of("url").alias("whole"))
        .select("url", "path", F.explode(_parent_hosts("whole")).alias("host"))
        .join(small_side(given), "host")
        .filter(F.col("path").startswith(F.col("prefix")))
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("size"), "rule", "given")).alias("best"))
        .select("url", "best.rule", "best.given")
    )
    index = mined.select("tokens", F.col("tokens")[0].alias("token"))
    caught = (
        urls.select("url", url_tokens("url").alias("own"))
        .select("url", "own", F.explode("own").alias("token"))
        .join(small_side(index), "token")
        .filter(F.size(F.array_except("tokens", "own")) == 0)
        .select("url", F.lit("block").alias("found"))
        .distinct()
    )
    return (
        pages.join(ruled, "url", "left")
        .join(caught, "url", "left")
        .select("page_id", host_of("url").alias("host"), path_of("url").alias("path"), "rule", F.coalesce("given", "found", F.lit("allow")).alias("verdict"))
    )
