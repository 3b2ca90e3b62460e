"""URL filters: explicit rules first, then what the labelled pages of a host say about it.

Hosts with few labelled pages are judged mostly by their registered domain, domains
by their suffix, suffixes by all pages: an empirical-Bayes chain of beta-binomial
priors. How strongly a child is drawn to its parent is estimated from how much the
children of that level differ in the data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from melodex.llm.storage import written


class Rule(NamedTuple):
    """Allows or blocks a host and its subdomains, where the URL's path starts with the rule's."""

    host: str
    path: str  # from the first slash on
    verdict: str  # allow or block


#: Rules of ``url_verdicts``.
RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
         Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))
#: Common public suffixes of two labels, for callers that don't pass the whole list.
SUFFIXES = tuple(f"{kind}.{country}" for country, kinds in {
    "ar": "com edu gob net org", "au": "com edu gov net org", "br": "com edu gov net org", "cn": "ac com edu gov net org",
    "hk": "com edu gov net org", "id": "ac co go or", "il": "ac co gov org", "in": "ac co gov net org", "jp": "ac co go ne or",
    "kr": "ac co go or", "mx": "com edu gob net org", "my": "com edu gov net org", "nz": "ac co govt net org",
    "pl": "com edu gov net org", "sg": "com edu gov net org", "th": "ac co go or", "tr": "com edu gov net org",
    "tw": "com edu gov net org", "ua": "com edu gov net org", "uk": "ac co gov ltd me net nhs org plc sch",
    "za": "ac co gov net org"}.items() for kind in kinds.split())
#: Added to the size of a suffix that an exception sets, so that it exceeds all others.
EXCEPTION = 1000
#: A host is blocked once its share of bad pages exceeds this even at the lower end of the posterior.
MAX_BAD = 0.5
#: Standard deviations between the posterior mean and its lower bound.
BOUND = 1.645
LEVELS = ("suffix", "domain", "host")
#: Strength of a prior, in pages, stays within these limits when a level has too few groups to estimate it.
STRENGTH = (1.0, 1e6)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct (size, rule, verdict); null if none does."""
    fits = [F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("size"), F.lit(r.host + r.path).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    return F.array_max(F.array(*fits)) if fits else F.lit(None).cast("struct<size:int,rule:string,verdict:string>")


def suffix_sizes(suffixes: Iterable[str]) -> dict[int, dict[str, int]]:
    """How many labels the suffix has where a host ends in a name, for all names of one label, two and so on."""
    sizes: dict[int, dict[str, int]] = defaultdict(dict)
    for rule in map(str.strip, suffixes):
        if rule and not rule.startswith("//"):
            name = rule.removeprefix("!").removeprefix("*.").lower()
            n = rule.count(".") + 1 if rule[0] != "!" else rule.count(".") + EXCEPTION
            same = sizes[name.count(".") + 1]
            same[name] = max(n, same.get(name, 0))
    return sizes


def with_levels(df: DataFrame, suffixes: Iterable[str] = SUFFIXES) -> DataFrame:
    """Adds ``domain`` (the label before the suffix, and the suffix) and ``suffix`` to a table of hosts.

    ``suffixes`` are lines as in the Public Suffix List, with its wildcards, exceptions
    and comments. The longest that fits counts; without any, the last label.
    """
    labels = F.split("host", r"\.")
    last = lambda k: F.array_join(F.reverse(F.slice(F.reverse(labels), 1, k)), ".")
    columns, n = df.columns, [F.lit(1), F.lit(1)]
    for k, sizes in suffix_sizes(suffixes).items():
        lines = F.explode(F.split(F.lit("\n".join(f"{name} {size}" for name, size in sizes.items())), "\n"))
        table = df.sparkSession.range(1).select(lines.alias("line")).select(
            F.split_part("line", F.lit(" "), F.lit(1)).alias(f"name_{k}"),
            F.split_part("line", F.lit(" "), F.lit(2)).cast("int").alias(f"size_{k}"))
        df = df.join(F.broadcast(table), last(F.lit(k)) == F.col(f"name_{k}"), "left")
        n.append(F.col(f"size_{k}"))
    n = F.greatest(*n) % EXCEPTION
    return df.select(*columns, last(n).alias("suffix"), last(n + 1).alias("domain"))


def prior_strength(groups: DataFrame) -> float:
    """Pages that a parent's mean is worth, from the spread of ``bad / n`` between groups and within them.

    The analysis-of-variance estimate of the intra-class correlation, turned into the
    beta distribution's total weight. One row comes to the driver.
    """
    share = F.col("bad") / F.col("n")
    s = groups.agg(F.count("*").alias("g"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("nn"),
                   F.sum(F.col("n") * F.pow(share - F.col("mean"), 2)).alias("between"),
                   F.sum(F.col("bad") * (1 - share)).alias("within")).first()
    if s.g < 2 or s.n <= s.g:
        return STRENGTH[0]
    between, within = s.between / (s.g - 1), s.within / (s.n - s.g)
    each = (s.n - s.nn / s.n) / (s.g - 1)
    spread = between + (each - 1) * within
    correlation = (between - within) / spread if spread > 0 else 0.0
    return min(max((1 - correlation) / correlation, STRENGTH[0]), STRENGTH[1]) if correlation > 0 else STRENGTH[1]


def reputation(outcomes: DataFrame, suffixes: Iterable[str] = SUFFIXES) -> dict[str, DataFrame | float]:
    """Posterior of the share of bad pages for every suffix, domain and host of ``outcomes`` (host, bad).

    Also the mean over ``all`` pages and the strength of each level's prior. Each table has one row per group: its name, ``mean`` and ``weight`` (pages, prior
    included). Rows with a null outcome don't count. ``outcomes`` is reduced to one
    row per host before anything else.
    """
    hosts = written(with_levels(outcomes.where(F.col("bad").isNotNull()).groupBy("host")
                                .agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad")), suffixes), "hosts")
    total = hosts.agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")).first()
    start = ((total.bad or 0) + 0.5) / ((total.n or 0) + 1)  # the mean over all pages
    found: dict[str, DataFrame | float] = {"all": start}
    parent = None
    for level in LEVELS:
        keys = LEVELS[: LEVELS.index(level) + 1][-2:]  # the parent and the level itself
        groups = hosts.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
        groups = (groups.withColumn("mean", F.lit(start)) if parent is None
                  else groups.join(found[parent].select(parent, "mean"), parent))
        k = prior_strength(groups)
        found[level] = groups.select(level, ((F.col("bad") + k * F.col("mean")) / (F.col("n") + k)).alias("mean"),
                                     (F.col("n") + k).alias("weight"))
        found[f"{level} strength"] = k
        parent = level
    return found


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: tuple[Rule, ...] = RULES,
               suffixes: tuple[str, ...] = SUFFIXES) -> DataFrame:
    """One row per row of ``pages`` (page_id, url): host, path, the rule that fits and the verdict.

    Without a rule, the verdict is ``block`` if the lower posterior bound of the host's
    share of bad pages exceeds ``MAX_BAD``; a host without labelled pages takes its
    domain's mean, else its suffix's, else that of all pages, at the weight of a prior.
    A null or malformed URL has an empty host and path, which is judged like any host.
    ``suffixes`` are the lines of the Public Suffix List, which tell registered domains apart.
    """
    seen = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    found = reputation(outcomes, suffixes)
    hosts = with_levels(seen.select("host").distinct(), suffixes)
    for level in LEVELS:
        hosts = hosts.join(found[level].select(level, F.struct("mean", "weight").alias(f"of_{level}")), level, "left")
    mean = F.coalesce("of_host.mean", "of_domain.mean", "of_suffix.mean", F.lit(found["all"]))
    weight = F.coalesce(F.col("of_host.weight"), F.lit(found["host strength"]))
    bound = mean - BOUND * F.sqrt(mean * (1 - mean) / (weight + 1))
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    # stored, so that the join below shuffles both sides and can split a host with very many pages
    record = written(hosts.select("host", mean.alias("bad_share"), bound.alias("bad_share_bound")), "records")
    return (seen.join(record, "host").withColumn("fit", rule)
            .select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                    F.coalesce("fit.verdict", F.when(F.col("bad_share_bound") > MAX_BAD, "block").otherwise("allow"))
                    .alias("verdict"), "bad_share", "bad_share_bound"))


def url_verdicts(spark, sf_dir: str) -> DataFrame:
    """Which pages a crawl may keep, by rule or by their host's record of low-quality or toxic pages.

    A page's address ends in the number of the document it shows, whose label is the page's outcome.
    """
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    shown = F.regexp_extract(path_of(F.col("url")), r"/(\d{1,18})(?:\.html)?/?$", 1)
    bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    outcomes = (pages.select(host_of(F.col("url")).alias("host"), F.when(shown != "", shown.cast("long")).alias("doc_id"))
                .join(labels.select("doc_id", bad.alias("bad")), "doc_id"))
    return judge_urls(pages, outcomes.select("host", "bad"))
