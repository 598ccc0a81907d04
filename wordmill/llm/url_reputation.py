"""URL filtering by host reputation learned from labelled pages.

A host's share of good pages is estimated with an empirical-Bayes hierarchy:
the counts of good and bad labelled pages of a host are added to a beta prior
centred on the estimate of its registered domain, which has the domain's suffix
as its prior, which has the share of all pages. How much a prior weighs is
measured at each level: the less the groups differ, the more they borrow. A group's own
labels have no part in its prior. A host is blocked when even the upper bound of its posterior lies below the least
acceptable share, so few or no labels never block it by chance.

Counts are summed before they are shuffled, and a page looks up its host's row,
so a host with a third of all pages is no burden.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordmill.workspace import stored

_ONE_UP = ("_good", "_n", "_prior", "_weight")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _last_labels(host: Column, n: int) -> Column:
    return F.substring_index(host, ".", -n)


def _prior_weight(groups: DataFrame) -> float:
    """Pseudo-counts of a level's beta prior, by the method of moments.

    ``groups`` has good, n and the prior mean. The squared deviations of the
    groups exceed what chance explains by the variance between groups. A prior
    always counts as one page at least, so that one label never decides.
    """
    p = F.col("prior")
    sums = groups.where("n > 0").agg(
        F.sum((F.col("good") - F.col("n") * p) ** 2).alias("seen"), F.sum(F.col("n") * p * (1 - p)).alias("chance"),
        F.sum(F.col("n") * (F.col("n") - 1) * p * (1 - p)).alias("scale"),
    ).first()
    if not sums["scale"]:
        return 1.0
    alike = min(1.0, max(1e-4, (sums["seen"] - sums["chance"]) / sums["scale"]))
    return max(1.0, 1 / alike - 1)


def host_reputation(pages: DataFrame, suffix_labels: int = 1) -> DataFrame:
    """Posterior of each host's share of good pages: host, n, good, share, deviation.

    ``pages`` has ``host`` and ``good`` (true, false, or null without a label).
    The last ``suffix_labels`` labels of a host are its suffix, and one more is
    its registered domain.
    """
    counts = pages.groupBy("host").agg(F.count("good").alias("n"), F.count_if("good").alias("good"))
    names = {"suffix": _last_labels(F.col("host"), suffix_labels), "domain": _last_labels(F.col("host"), suffix_labels + 1), "name": F.col("host")}
    # Every level reads the rows several times, so the pages are counted once and for all.
    counts = stored(counts.select("host", *(expr.alias(name) for name, expr in names.items()), "n", "good"), "host_counts")
    total = counts.agg(F.sum("good").alias("good"), F.sum("n").alias("n")).first()
    # What is known one level up. All pages together borrow from one good and one bad pseudo-page.
    rows = counts
    for name, value in {"_good": total["good"] or 0, "_n": total["n"] or 0, "_prior": 0.5, "_weight": 2.0}.items():
        rows = rows.withColumn(name, F.lit(value))
    for level in names:
        groups = rows.groupBy(F.col(level).alias("_group"), *_ONE_UP).agg(F.sum("n").alias("n"), F.sum("good").alias("good"))
        # A group's own labels have no part in its prior.
        prior = (F.col("_good") - F.col("good") + F.col("_weight") * F.col("_prior")) / (F.col("_n") - F.col("n") + F.col("_weight"))
        groups = groups.select("_group", "n", "good", prior.alias("prior"))
        groups = groups.select("_group", F.col("good").alias("_good"), F.col("n").alias("_n"), F.col("prior").alias("_prior"), F.lit(_prior_weight(groups)).alias("_weight"))
        rows = stored(rows.drop(*_ONE_UP).join(groups, F.col(level) == F.col("_group")).drop("_group"), f"{level}_reputation")
    known = F.col("_n") + F.col("_weight")
    share = (F.col("_good") + F.col("_weight") * F.col("_prior")) / known
    return rows.select("host", "n", "good", share.alias("share"), F.sqrt(share * (1 - share) / (known + 1)).alias("deviation"))


def rule_of(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule and its verdict, or nulls.

    A rule is (verdict, ``host/path``): it fits its host and all subdomains if
    the path starts with the rule's. The list is meant for rules kept by hand;
    each becomes a condition of the scan.
    """
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, text in sorted(rules, key=lambda r: len(r[1])):
        name, slash, rest = text.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], least_share: float = 0.5, deviations: float = 2.0, suffix_labels: int = 1) -> DataFrame:
    """Allows or blocks every page by its URL.

    ``pages`` has ``page_id``, ``url`` and ``good`` (a labelled outcome or
    null). A rule decides where one fits, else the host's reputation: ``block``
    if share + ``deviations`` * deviation < ``least_share``. Returns one row per
    input row: page_id, host, path, rule, verdict, and the host's ``share`` and
    ``deviation``. A null URL, or one without ``://``, has an empty host, which
    is judged like any other.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), "good")
    known = host_reputation(rows, suffix_labels).select("host", "share", "deviation")
    rule, verdict = rule_of(F.col("host"), F.col("path"), rules)
    learned = F.when(F.col("share") + deviations * F.col("deviation") < least_share, "block").otherwise("allow")
    return rows.join(known, "host").select("page_id", "host", "path", rule.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), "share", "deviation")
