"""URL filter: explicit rules, and host reputations shrunk towards domain and suffix."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.common import staged

#: Pattern of the suffixes of two labels under which names are registered: most countries that have them
#: use these labels.  All other suffixes count as one label.
TWO_LABEL_SUFFIXES = r"(ac|co|com|edu|go|gob|gouv|gov|gv|ltd|me|mil|ne|net|nom|or|org|plc|sch)\.[a-z]{2}"
_ADDRESS = r"^(\[.*|[0-9.]+)$"

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), capitals, capitals.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Iterable[str]) -> Column:
    """The longest rule (``host/path`` text) that fits the host or a parent of it and starts the path; else null."""
    fits = F
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        of_host = (host == name) | host.endswith("." + name)
        fits = fits.when(of_host & path.startswith(slash + rest), F.lit(rule))
    return F.lit(None).cast("string") if fits is F else fits


def domain_of(host: Column, two_labels: str = TWO_LABEL_SUFFIXES) -> Column:
    """Registered domain of a host: the suffix and one label more.  A numeric address is a domain of its own.

    ``two_labels`` is a pattern of the suffixes that have two labels.
    """
    name = F.regexp_replace(F.regexp_replace(host, r"^.*@", ""), r":\d*$", "")
    last_two = F.substring_index(name, ".", -2)
    return F.when(name.rlike(_ADDRESS), name).when(last_two.rlike(f"^({two_labels})$"), F.substring_index(name, ".", -3)).otherwise(last_two)


def suffix_of(domain: Column) -> Column:
    """What follows the first label of a domain; numeric addresses share an empty suffix."""
    return F.when(domain.rlike(_ADDRESS), F.lit("")).otherwise(F.regexp_replace(domain, r"^[^.]*\.", ""))


def _strength(level: DataFrame, least: float = 1.0, most: float = 1000.0) -> float:
    """How many pages a parent's rate counts for in a unit's prior, by the method of moments.

    The more the units' rates differ, beyond what chance in few pages explains, the weaker the prior.
    """
    rate = F.col("bad") / F.col("pages")
    mean = F.sum("bad") / F.sum("pages")
    found = level.where("pages > 0").agg(mean.alias("m"), F.var_pop(rate).alias("v"), F.avg(1 / F.col("pages")).alias("noise")).first()
    if found.m is None:
        return least
    spread = found.m * (1 - found.m)
    between = found.v - spread * found.noise
    return min(most, max(least, spread / between - 1)) if between > 0 else most


def host_reputations(outcomes: DataFrame, z: float = 1.645, two_labels: str = TWO_LABEL_SUFFIXES) -> dict[str, DataFrame]:
    """Posterior chance that a page is bad, for each suffix, domain and host in ``outcomes``.

    ``outcomes`` has ``host`` and ``bad`` (0 or 1) per labelled page.  The rate of
    all pages is the prior of every suffix, a suffix's posterior mean that of its domains,
    and a domain's that of its hosts.  Each table has ``name``, ``mean``, and ``lower``, the
    bound that the chance exceeds with the probability that ``z`` stands for.
    """
    hosts = staged(
        outcomes.groupBy("host").agg(F.count("*").alias("pages"), F.sum("bad").alias("bad"))
        .withColumn("domain", domain_of(F.col("host"), two_labels)).withColumn("suffix", suffix_of(F.col("domain"))),
        "host-outcomes",
    )
    total = hosts.agg(F.sum("bad"), F.sum("pages")).first()
    overall = ((total[0] or 0) + 1) / ((total[1] or 0) + 2)
    parents = None
    found = {}
    for key, parent in (("suffix", None), ("domain", "suffix"), ("host", "domain")):
        kept = [key] + ([parent] if parent else [])
        level = hosts.groupBy(*kept).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        weight = _strength(level)
        if parent:
            level = level.join(parents.select(F.col("name").alias(parent), F.col("mean").alias("prior")), parent)
        else:
            level = level.withColumn("prior", F.lit(overall))
        size = F.col("pages") + weight
        mean = (F.col("bad") + weight * F.col("prior")) / size
        level = level.select(F.col(key).alias("name"), mean.alias("mean"), (mean - z * F.sqrt(mean * (1 - mean) / (size + 1))).alias("lower"))
        parents = found[key] = staged(level, f"{key}-reputations")
    return found


def judge_urls(pages: DataFrame, rules: dict[str, str], outcomes: DataFrame | None = None, most_bad: float = 0.5,
               two_labels: str = TWO_LABEL_SUFFIXES) -> DataFrame:
    """Allow or block each page by its longest fitting rule, else by the reputation of its host.

    ``rules`` maps ``host/path`` texts to ``allow`` or ``block`` and is meant for a curated list.
    ``outcomes`` (``host``, ``bad``) are labelled pages; by default the pages that rules decide.
    A page without a rule is blocked if the chance that its host's pages are bad is above ``most_bad``
    with confidence.  ``two_labels`` is as for :func:`domain_of`.  An unseen host is judged by its domain, then its suffix, and allowed if none is known.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``lower_bound`` per row.  A null
    or malformed url has an empty host and path.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = staged(parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules)), "ruled-urls")
    of_rule = F
    for rule, verdict in rules.items():
        of_rule = of_rule.when(F.col("rule") == rule, F.lit(verdict))
    of_rule = F.lit(None).cast("string") if of_rule is F else of_rule
    if outcomes is None:
        outcomes = ruled.where("rule is not null").select("host", (of_rule == "block").cast("int").alias("bad"))
    levels = host_reputations(outcomes, two_labels=two_labels)
    hosts = ruled.groupBy("host").count().select("host", domain_of(F.col("host"), two_labels).alias("domain"))
    hosts = hosts.withColumn("suffix", suffix_of(F.col("domain")))
    for key, table in levels.items():
        hosts = hosts.join(table.select(F.col("name").alias(key), F.col("lower").alias(f"{key}_lower")), key, "left")
    bounds = staged(hosts.select("host", F.coalesce("host_lower", "domain_lower", "suffix_lower").alias("lower_bound")), "host-bounds")
    by_method = F.when(F.col("lower_bound") > most_bad, F.lit("block")).otherwise(F.lit("allow"))
    return ruled.join(bounds, "host").select(
        "page_id", "host", "path", "rule", F.coalesce(of_rule, by_method).alias("verdict"), "lower_bound"
    )
