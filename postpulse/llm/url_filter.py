"""Filtering pages by the reputation of their hosts.

Some pages have a known outcome, good or bad. A host's share of bad pages is
estimated from its own outcomes and a beta prior, whose mean is the estimate for
its registered domain; that one's prior comes from the suffix, and the suffix's
from all pages. How strongly each level holds its members together is measured
from how far their shares scatter (the beta-binomial's moments), so hosts with
few outcomes follow their domain and hosts with many speak for themselves. A
host is blocked when even the lower bound of its estimate is bad. Hand-written
rules come first. Only built-in column functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.functions.lookup import broadcast_if_bounded
from postpulse.llm.words import ascii_lower
from postpulse.plans.common import store

# Each rule: what to do, host and start of the path.
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/")]

# Words in a host name that give its pages a bad outcome: adult content, gambling, medicine spam, advertising, malware.
FLAGGED_WORDS = [
    "adult", "porn", "sex", "xxx", "escort", "casino", "poker", "bet", "bets", "betting", "gambling", "slots",
    "pills", "viagra", "cialis", "pharma", "spam", "ad", "ads", "adserver", "banner", "malware", "phishing", "warez",
]

# Second-level labels under which a country's domains are registered, as in "co.uk".
SHARED_LABELS = ["ac", "co", "com", "edu", "gov", "ne", "net", "or", "org"]

# A host is blocked where its estimated share of bad pages, less so many standard deviations, is above the limit.
DEVIATIONS, LIMIT = 1.645, 0.5
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, A-Z in lower case; empty without it."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The path of ``url`` without query and fragment; empty where :func:`url_host` finds no ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def registered_domain(host: Column) -> Column:
    """The last two labels of ``host``, or three under a shared label such as "co.uk"; a numeric address is whole."""
    name = F.regexp_replace(host, ":[0-9]*$", "")
    labels = F.split(name, r"\.")
    shared = (F.length(F.element_at(labels, -1)) == 2) & F.try_element_at(labels, F.lit(-2)).isin(SHARED_LABELS)
    taken = F.least(F.size(labels), F.when(shared, 3).otherwise(2))
    return F.when(name.rlike("^[0-9.]+$"), name).otherwise(F.array_join(F.slice(labels, -taken, taken), "."))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """``(verdict, rule)`` of the longest of a short list of rules that fits, or null. A rule fits its host and
    all hosts below it, where the path starts with the rule's own."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def host_outcomes(pages: DataFrame, labels: DataFrame, flagged: list[str] = FLAGGED_WORDS) -> DataFrame:
    """``(host, n, bad)``: per host of ``pages``, pages with a known outcome and the bad ones among them.

    A page is bad if its host name holds a flagged word, or if the document that
    its path ends with is labelled toxic or of low quality. Pages without either are unknown.
    """
    judged = (labels.groupBy(F.col("doc_id").alias("document"))
              .agg(F.max(F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1).otherwise(0)).alias("outcome")))
    document = F.regexp_extract(url_path(F.col("url")), r"/([0-9]{1,18})(\.[a-z]+)?/?$", 1).try_cast("bigint")
    # Counted first, so that neither a frequent host nor a frequent document meets its label row by row.
    counted = (pages.select(url_host(F.col("url")).alias("host"), document.alias("document"))
               .groupBy("host", "document").agg(F.count("*").alias("n")))
    named = F.arrays_overlap(F.split("host", "[^a-z0-9]+"), F.array(*map(F.lit, flagged)))
    outcome = F.when(named, 1).otherwise(F.col("outcome"))
    return (counted.join(judged, "document", "left").withColumn("outcome", outcome).groupBy("host")
            .agg(F.sum(F.when(F.col("outcome").isNotNull(), F.col("n")).otherwise(0)).alias("n"),
                 F.sum(F.when(F.col("outcome") == 1, F.col("n")).otherwise(0)).alias("bad")))


def _prior_strength(groups: DataFrame) -> float:
    """Pages that the prior of ``groups`` (``n``, ``bad``, ``prior``) is worth: many where their shares lie close to
    it, few where they scatter. From the Pearson statistic, whose excess measures the correlation within groups."""
    expected = F.col("n") * F.col("prior")
    excess = (F.col("bad") - expected) ** 2 / (expected * (1 - F.col("prior"))) - 1
    found = groups.where("n > 0").agg(F.sum(excess).alias("excess"), F.sum(F.col("n") - 1).alias("pairs")).first()
    correlation = found.excess / found.pairs if found.pairs else 0.5
    return 1 / min(max(correlation, 0.001), 0.9) - 1


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """``host``, estimated share of bad pages ``risk`` and its lower bound ``least_risk``, from :func:`host_outcomes`.

    Hosts without outcomes get the estimate of their domain. Only the overall share and
    the strength of each level reach the driver.
    """
    hosts = outcomes.select("host", registered_domain(F.col("host")).alias("domain"), "n", "bad")
    domains = hosts.groupBy("domain").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad")) \
        .withColumn("suffix", F.regexp_replace("domain", r"^[^.]*\.(?=[^.])", ""))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    n, bad = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((bad or 0) + 1) / ((n or 0) + 2)

    def shrunk(level: DataFrame) -> DataFrame:
        strength = _prior_strength(level)
        return (level.withColumn("a", F.col("bad") + strength * F.col("prior"))
                .withColumn("b", F.col("n") - F.col("bad") + strength * (1 - F.col("prior")))
                .withColumn("risk", F.col("a") / (F.col("a") + F.col("b"))))

    suffixes = shrunk(suffixes.withColumn("prior", F.lit(overall)))
    domains = shrunk(domains.join(suffixes.select("suffix", F.col("risk").alias("prior")), "suffix"))
    hosts = shrunk(hosts.join(domains.select("domain", F.col("risk").alias("prior")), "domain"))
    deviation = F.sqrt(F.col("risk") * (1 - F.col("risk")) / (F.col("a") + F.col("b") + 1))
    return hosts.select("host", "risk", (F.col("risk") - DEVIATIONS * deviation).alias("least_risk"))


def judge_urls(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str]] = RULES) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``least_risk`` for every row of ``pages``.

    The verdict is that of the longest fitting rule, else "block" for hosts whose
    pages are surely bad (:func:`host_reputation`) and "allow" for the rest. Null
    urls and urls without ``://`` have an empty host, judged like any other.
    """
    spark = pages.sparkSession
    outcomes = store(spark, host_outcomes(pages, labels), "host_outcomes")
    reputation = broadcast_if_bounded(store(spark, host_reputation(outcomes), "host_reputation"))
    host, path = url_host(F.col("url")), url_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), matching_rule(host, path, rules).alias("by"))
    own = F.when(F.col("least_risk") > LIMIT, "block").otherwise("allow")
    return judged.join(reputation, "host", "left").select(
        "page_id", "host", "path", F.col("by.rule").alias("rule"),
        F.coalesce(F.col("by.verdict"), own).alias("verdict"), "least_risk")
