"""URL filter: explicit rules first, then the reputation of the host.

Reputation is an empirical-Bayes estimate of how often a host's pages are bad.  Labelled outcomes are
summed for each host, registered domain and suffix.  The rate of a suffix is shrunk towards the overall rate,
that of a domain towards its suffix's, that of a host towards its domain's, each with a beta prior
whose strength is fitted to how much rates differ at that level.  A host is blocked only when even the lower
bound of its posterior rate is above the limit, so a few bad pages never condemn a host.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# verdict and rule; a rule is a host, which stands for its subdomains too, and the start of a path
RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

# Labels below which a two-letter country suffix registers names, as in co.uk.
SECOND_LEVEL = ["ac", "co", "com", "edu", "gov", "net", "org"]


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path``; both are empty where the url is null or has no ``://``."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), UPPER, LOWER),
        "path": F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1)})


def longest_rule(rules=RULES) -> Column:
    """A struct of the longest fitting rule and its verdict, or null, for columns ``host`` and ``path``."""
    def fits(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        at = (F.col("host") == host) | F.col("host").endswith("." + host)
        return at & F.col("path").startswith(slash + path)

    ranked = sorted(rules, key=lambda r: (-len(r[1]), -len(r[1].partition("/")[0])))
    found = [F.when(fits(rule), F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))) for verdict, rule in ranked]
    return F.coalesce(*found, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _strength(groups: DataFrame) -> DataFrame:
    """One row: the overall rate and the weight, in pages, of a prior for groups with counts (n, bad).

    The method of moments for a beta-binomial: the spread of group rates beyond what chance gives.
    """
    total = groups.agg(F.sum("n").alias("N"), F.sum("bad").alias("B"), F.count("*").alias("G"),
                       F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("kept"))
    rate = (F.coalesce("B", F.lit(0)) + 0.5) / (F.coalesce("N", F.lit(0)) + 1)
    total = total.withColumn("rate", rate)
    chance = F.col("rate") * (1 - F.col("rate"))
    spread = F.col("kept") - F.col("B") * F.col("B") / F.nullif("N", F.lit(0))
    room = F.col("N") - F.col("squares") / F.nullif("N", F.lit(0)) - (F.col("G") - 1)
    alike = F.coalesce((spread / chance - (F.col("G") - 1)) / F.when(room > 0, room), F.lit(0.0))
    alike = F.least(F.greatest(alike, F.lit(0.01)), F.lit(0.5))
    return total.select("rate", (1 / alike - 1).alias("strength"))


def host_reputation(hosts: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Posterior of the bad rate for counts (host, n, bad): host, bad_rate and its lower bound ``bad_rate_low``."""
    labels = F.split("host", r"\.")
    country = (F.length(F.element_at(labels, -1)) == 2) & F.coalesce(F.get(labels, F.size(labels) - 2).isin(SECOND_LEVEL), F.lit(False))
    tail = F.when(country, 2).otherwise(1)
    h = hosts.withColumns({"suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)})
    h = h.withColumns({"suffix": F.when(tail == 2, F.col("domain")).otherwise(F.col("suffix")),
                       "domain": F.when(tail == 2, F.substring_index("host", ".", -3)).otherwise(F.col("domain"))})
    count = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    domains = h.groupBy("domain", "suffix").agg(*count)
    suffixes = domains.groupBy("suffix").agg(*count)

    def shrunk(level: DataFrame, prior: Column) -> DataFrame:
        level = level.join(F.broadcast(_strength(level.where("n > 0"))))  # the right side is one row
        return level.withColumns({"alpha": prior * F.col("strength") + F.col("bad"), "weight": F.col("strength") + F.col("n")})

    rate = F.col("alpha") / F.col("weight")
    suffixes = shrunk(suffixes, F.col("rate")).select("suffix", rate.alias("prior"))
    domains = shrunk(domains.join(suffixes, "suffix"), F.col("prior")).select("domain", rate.alias("prior"))
    h = shrunk(h.join(domains, "domain"), F.col("prior")).select("host", rate.alias("bad_rate"), "weight")
    error = F.sqrt(F.col("bad_rate") * (1 - F.col("bad_rate")) / (F.col("weight") + 1))
    return h.select("host", "bad_rate", (F.col("bad_rate") - deviations * error).alias("bad_rate_low"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, rules=RULES, limit: float = 0.5, key: str = "page_id") -> DataFrame:
    """Allow or block every page (page_id, url), given labelled outcomes (page_id, bad boolean).

    ``key`` names another column that both tables have, if outcomes belong to what pages show instead of to pages.

    The longest fitting rule decides; without one, a page is blocked if the lower bound of its host's bad
    rate is over ``limit``.  A page without a host is judged by the reputation of all such pages.
    Outcomes that are null or lack a key are left out; a page labelled twice counts twice.  Repeated
    pages stay, empty tables work, and other columns are ignored.
    """
    pages = with_host_and_path(pages.select(*dict.fromkeys(["page_id", "url", key])))
    outcomes = outcomes.where(F.col(key).isNotNull() & F.col("bad").isNotNull()).select(key, F.col("bad").cast("long").alias("bad"))
    labelled = pages.select(key, "host").join(outcomes, key).groupBy("host").agg(
        F.count("*").alias("n"), F.sum("bad").alias("bad"))
    hosts = pages.select("host").distinct().join(labelled, "host", "left").fillna(0, ["n", "bad"])
    judged = pages.join(host_reputation(hosts), "host", "left").withColumn("found", longest_rule(rules))
    method = F.when(F.col("bad_rate_low") > limit, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", method).alias("verdict"), "bad_rate")


def shown_document() -> Column:
    """The id of the document that a page shows: the number that ends the path of its ``url``, as in /en/12, /en/12/ or /en/12.html."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    return F.regexp_extract(url, r"://[^/?#]*(?:/[^/?#]*)*?/([0-9]+)(?:\.[a-z]+)?/?(?:[?#]|$)", 1).try_cast("long")


def page_verdicts(spark, tables: str) -> DataFrame:
    """Verdicts for all pages; a page is bad where the document that it shows is labelled as low quality or toxic."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    outcomes = labels.select("doc_id", reduce(Column.__or__, [F.col("quality") == 0, F.col("toxic") == 1]).alias("bad"))
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    return judge_urls(pages.withColumn("doc_id", shown_document()), outcomes, key="doc_id")
