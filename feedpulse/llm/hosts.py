"""Filter web addresses by rules and, where none fits, by what is known of their host."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedpulse.session import checkpointed

# Rules are a host, with all its subdomains, and the beginning of a path.
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
LEAST_GOOD_SHARE = 0.5
DEVIATIONS = 1.64  # how far the bound lies above the posterior mean: about 95% one-sided
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
# Suffixes of two labels under which domains are registered.
SECOND_LEVEL = r"(?:^|\.)((?:(?:co|com|org|net|ac|gov|edu)\.[a-z]{2}|[^.]*))$"


def host_of(url: Column) -> Column:
    """The lower-cased host of an address with a scheme; else an empty string."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 1), ascii_uppercase, ascii_lowercase)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), ADDRESS, 2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null. ``rules`` is a short list kept by hand."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)

    return F.coalesce(*(F.when(fits(r), F.lit(r)) for r in sorted(rules, key=lambda r: (-len(r), r))))


def _strength(groups: DataFrame, prior: str) -> float:
    """How many outcomes the prior weighs, from how much the groups' shares spread around it.

    The moment estimate of a beta-binomial: the correlation inside groups is 1 / (weight + 1).
    """
    spread = F.expr(f"{prior} * (1 - {prior})")
    row = groups.where("labelled > 0").agg(
        F.sum(F.expr(f"labelled * pow(good / labelled - {prior}, 2)")).alias("seen"),
        F.sum(spread).alias("chance"),
        F.sum((F.col("labelled") - 1) * spread).alias("room"),
    ).first()
    if not row["room"]:
        return 1.0
    correlation = min(max((row["seen"] - row["chance"]) / row["room"], 0.001), 0.999)
    return 1 / correlation - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """The posterior of good pages for every host: ``host``, ``good_share``, ``upper_bound``.

    ``outcomes`` has one row per page: ``host`` and ``good``, which is null for unlabelled pages.
    Each level borrows from the one above: a suffix from all pages, a registered domain from its
    suffix, a host from its domain. Without any labels every share is one half.
    """
    hosts = checkpointed(
        outcomes.groupBy("host")
        .agg(F.count("good").alias("labelled"), F.count_if("good").alias("good"))
        .withColumn("suffix", F.regexp_extract("host", SECOND_LEVEL, 1))
        .withColumn("label", F.expr("regexp_extract(left(host, length(host) - length(suffix) - 1), '([^.]*)$', 1)"))
        .withColumn("domain", F.concat_ws(".", "label", "suffix"))
        .drop("label")
    )
    total = hosts.agg(F.sum("labelled").alias("labelled"), F.sum("good").alias("good")).first()
    known = hosts.withColumn("prior", F.lit((total["good"] or 0) + 1.0) / F.lit((total["labelled"] or 0) + 2.0))
    for level in ("suffix", "domain"):
        # Sums per level are far fewer rows than hosts; Spark broadcasts them while they are small.
        sums = known.groupBy(level).agg(
            F.sum("labelled").alias("labelled"), F.sum("good").alias("good"), F.first("prior").alias("prior")
        )
        weight = _strength(sums, "prior")
        shares = sums.select(level, ((F.col("good") + F.col("prior") * weight) / (F.col("labelled") + weight)).alias("prior"))
        known = known.drop("prior").join(shares, level)
    weight = _strength(known, "prior")
    good, bad = F.expr(f"good + prior * {weight}D"), F.expr(f"labelled - good + (1 - prior) * {weight}D")
    return known.select("host", good.alias("a"), bad.alias("b")).select(
        "host",
        F.expr("a / (a + b)").alias("good_share"),
        F.expr(f"a / (a + b) + {DEVIATIONS}D * sqrt(a * b / (pow(a + b, 2) * (a + b + 1)))").alias("upper_bound"),
    )


def judge_pages(pages: DataFrame, rules: dict[str, str], outcomes: DataFrame | None = None) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``good_share`` of every page.

    A rule's verdict stands. Other pages are blocked when even the upper bound of their host's
    share of good pages is low. ``outcomes`` (``host``, ``good``) are labelled pages; without
    them, the pages that a rule allows or blocks serve as labels. A null address, or one without
    a scheme, has an empty host and path, which are judged like any other.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    parts = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    ruled = reduce(lambda c, r: c.when(F.col("rule") == r[0], F.lit(r[1])), rules.items(), F.when(F.lit(False), ""))
    parts = parts.withColumn("ruled", ruled)
    if outcomes is None:
        labelled = parts.select("host", (F.col("ruled") == "allow").alias("good"))
    else:
        labelled = outcomes.select("host", "good").unionByName(parts.select("host", F.lit(None).cast("boolean").alias("good")))
    judged = parts.join(host_reputation(labelled), "host", "left")
    verdict = F.coalesce("ruled", F.when(F.col("upper_bound") < LEAST_GOOD_SHARE, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "good_share")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep by their address."""
    return judge_pages(spark.read.parquet(f"{data_dir}/pages.parquet"), RULES)
