"""URL verdicts from host rules and from the reputation of hosts.

Explicit rules come first.  Every other page is judged by its host: labelled pages are counted
as good or bad per host, and each level's rate is shrunk towards the level above it (host,
registered domain, public suffix) with a beta prior whose strength is fitted to how much the
members of a level differ.  A host is blocked if even the favourable bound of its posterior rate
of bad pages is above the limit, so hosts with few labels follow their domain and are not
blocked by chance.  A host without labels is judged by its domain's bound, or else its suffix's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Public suffixes of more than one label that hosts are registered under.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "co.nz", "com.br", "co.in", "co.za")

# Hosts that are numeric addresses have no domain above them.
ADDRESS = r"^([0-9]+\.){3}[0-9]+$|^\["


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains, for paths that start with the rule's."""

    verdict: str
    pattern: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return "/" + self.pattern.partition("/")[2]


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A-Z lower-cased; empty for null or other urls."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or other urls."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of pattern and verdict, or null."""
    out = F.lit(None).cast("struct<pattern:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: len(r.pattern)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, F.struct(F.lit(rule.pattern).alias("pattern"), F.lit(rule.verdict).alias("verdict"))).otherwise(out)
    return out


def registered_domain(host: Column, suffixes: Sequence[str] = LONG_SUFFIXES) -> Column:
    """The public suffix with one more label, without a port.

    A host without a dot is its own domain, and so is a numeric address.
    """
    name = F.regexp_replace(host, r":[0-9]*$", "")
    long = F.substring_index(name, ".", -2).isin(*suffixes)
    domain = F.when(long, F.substring_index(name, ".", -3)).otherwise(F.substring_index(name, ".", -2))
    return F.when(name.rlike(ADDRESS), name).otherwise(domain)


def suffix_of(domain: Column) -> Column:
    """A registered domain without its first label; one without a dot, or an address, is its own suffix."""
    return F.when(domain.rlike(ADDRESS), domain).otherwise(F.regexp_replace(domain, r"^[^.]*\.", ""))


def prior_strength(level: DataFrame, mean: float) -> float:
    """How many pages the level above counts for, by moments: between 1 and 1000.

    ``level`` has ``pages`` and ``bad`` per member.  The more the members' rates differ beyond what
    chance gives, the weaker the prior.  One row comes back, whatever the number of members.
    """
    pages, rate = F.col("pages"), F.col("bad") / F.col("pages")
    m = level.agg(
        F.count("*").alias("members"), F.sum(pages).alias("total"), F.sum(pages * pages).alias("squares"),
        F.sum(pages * F.pow(rate - mean, 2)).alias("spread"),
    ).first()
    if m.members < 2:
        return 1000.0
    between = (m.spread - mean * (1 - mean) * (m.members - 1)) / (m.total - m.squares / m.total)
    return min(max(mean * (1 - mean) / between - 1, 1.0), 1000.0) if between > 0 else 1000.0


def reputations(outcomes: DataFrame, z: float = 1.645) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Posterior rates of bad pages per host, registered domain and suffix from labelled pages.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1); rows with a null label are left out.  Each table
    has its members' ``rate`` and ``lowest``, the bound that the rate exceeds with the confidence that
    ``z`` stands for.
    """
    counts = (F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
    hosts = (
        outcomes.where(F.col("bad").isNotNull()).groupBy("host")
        .agg(F.count("*").cast("double").alias("pages"), F.sum("bad").cast("double").alias("bad"))
        .withColumn("domain", registered_domain(F.col("host")))
    )
    domains = hosts.groupBy("domain").agg(*counts).withColumn("suffix", suffix_of(F.col("domain")))
    suffixes = domains.groupBy("suffix").agg(*counts)
    whole = suffixes.agg(*counts).first()
    mean = ((whole.bad or 0) + 0.5) / ((whole.pages or 0) + 1)

    def posterior(level: DataFrame, with_above: DataFrame) -> DataFrame:
        seen = F.col("pages") + prior_strength(level, mean)
        rate = (F.col("bad") + (seen - F.col("pages")) * F.col("_above")) / seen
        return with_above.withColumn("rate", rate).withColumn(
            "lowest", F.col("rate") - z * F.sqrt(F.col("rate") * (1 - F.col("rate")) / (seen + 1))
        ).drop("_above")

    suffix_rates = posterior(suffixes, suffixes.withColumn("_above", F.lit(mean)))
    domain_rates = posterior(domains, domains.join(suffix_rates.select("suffix", F.col("rate").alias("_above")), "suffix"))
    host_rates = posterior(hosts, hosts.join(domain_rates.select("domain", F.col("rate").alias("_above")), "domain"))
    return host_rates, domain_rates, suffix_rates


def host_reputation(outcomes: DataFrame, z: float = 1.645) -> DataFrame:
    """``host, domain, pages, bad, rate, lowest`` of every host with labelled pages (see ``reputations``)."""
    return reputations(outcomes, z)[0].select(
        "host", "domain", F.col("pages").cast("long").alias("pages"), F.col("bad").cast("long").alias("bad"), "rate", "lowest"
    )


def blocked_hosts(hosts: DataFrame, outcomes: DataFrame, most_bad: float) -> DataFrame:
    """Those of the distinct ``host`` values whose own bound, or else the next level's, is above ``most_bad``."""
    found = hosts.withColumn("domain", registered_domain(F.col("host"))).withColumn("suffix", suffix_of(F.col("domain")))
    levels = ("host", "domain", "suffix")
    for name, level in zip(levels, reputations(outcomes)):
        bounds = level.select(name, F.col("lowest").alias(f"_{name}"))
        # Dealt out by both columns first, so that Spark can split a domain or suffix of many hosts.
        found = found.join(bounds.repartition(f"_{name}", name), name, "left")
    return found.where(F.coalesce(*(f"_{name}" for name in levels)) > most_bad).select("host")


def judge_urls(
    pages: DataFrame, outcomes: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url",
    most_bad: float = 0.5,
) -> DataFrame:
    """Host, path, matching rule and verdict (``allow`` or ``block``) of every page.

    ``outcomes`` holds labelled pages (``host``, ``bad``).  Where no rule fits, a host is blocked if
    its rate of bad pages is above ``most_bad`` with confidence.  Without labels its registered
    domain's rate counts, then its suffix's; a host whose suffix has no labels either is allowed.
    """
    url = F.col(url_col)
    judged = pages.select(F.col(id_col), host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    hosts = pages.select(host_of(url).alias("host")).distinct()
    blocked = blocked_hosts(hosts, outcomes, most_bad).select(F.col("host").alias("_host"), F.lit(True).alias("_bad"))
    # Dealt out evenly first, so that the join sees a plain shuffle on both sides and can split
    # the partition of a host that holds many of the pages.
    blocked = blocked.repartition(F.col("_bad"), F.col("_host"))
    verdict = F.when(F.col("_bad"), "block").otherwise("allow")
    return judged.join(blocked, F.col("host") == F.col("_host"), "left").select(
        id_col, "host", "path", F.col("_rule.pattern").alias("rule"), F.coalesce("_rule.verdict", verdict).alias("verdict")
    )
