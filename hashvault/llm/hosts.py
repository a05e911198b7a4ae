"""Judging web pages by URL rules and by the hosts that link to each other.

Rules decide first. Pages without a rule are judged by their host: trust flows from hosts
that the rules allow along their links (personalised PageRank), distrust flows backwards
from hosts that the rules block to the hosts that link to them. A host is a source of trust by
the share of allowed pages among those that rules decide, and of distrust by the share of
blocked pages among all its pages. A host takes on the distrust of what it
links to by the share of its links, however many other hosts link there too. It is blocked
if that is more than `DISTRUSTED` and more than its trust. All of it is DataFrame joins over
hosts and host links, and scores depend on a host's surroundings, not on the number of hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hashvault.llm.rows import saved

# (verdict, host with path): fits the host and its subdomains where the path starts alike.
RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
DAMPING = 0.85
# What a host gathers when a twentieth of its links lead to hosts with blocked pages only.
DISTRUSTED = DAMPING * (1 - DAMPING) / 20
# Relative change of a score at which propagation ends; after 60 rounds it is below 0.0001.
TOLERANCE = 1e-3
MOST_ROUNDS = 60

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: str):
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: str):
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def host_links(pages: DataFrame) -> DataFrame:
    """source, target and weight (the share of the source's links) for all links between
    different hosts in `pages` (host, html)."""
    found = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("target"))
    links = found.select("source", F.translate("target", _UPPER, _LOWER).alias("target")).where("source <> '' AND source <> target")
    counts = links.groupBy("source", "target").agg(F.count("*").alias("n"))
    return counts.join(counts.groupBy("source").agg(F.sum("n").alias("all")), "source").select("source", "target", (F.col("n") / F.col("all")).alias("weight"))


def propagate(seeds: DataFrame, links: DataFrame, damping: float = DAMPING, tolerance: float = TOLERANCE) -> DataFrame:
    """Personalised PageRank: host and score, from `seeds` (host, score) along `links`
    (source, target, weight). Stops when no score changes by more than the share `tolerance`."""
    base = seeds.select("host", (F.col("score") * (1 - damping)).alias("score"))
    ranks = base
    for _ in range(MOST_ROUNDS):
        passed = ranks.join(links, ranks["host"] == links["source"]).select(F.col("target").alias("host"), (F.col("score") * F.col("weight") * damping).alias("score"))
        after = saved(base.union(passed).groupBy("host").agg(F.sum("score").alias("score")))
        old = ranks.select("host", F.col("score").alias("old"))
        change = after.join(old, "host", "left").agg(F.max(1 - F.coalesce("old", F.lit(0.0)) / F.col("score"))).first()[0]
        ranks = after
        if change is None or change <= tolerance:
            break
    return ranks


def _host_rules(hosts: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """For every host the rules that may fit its pages, the longest first."""
    table = F.array(*(F.struct(F.lit(v).alias("verdict"), F.lit(r.split("/")[0]).alias("host"), F.lit("/" + r.split("/", 1)[1]).alias("path"), F.lit(r).alias("rule")) for v, r in sorted(rules, key=lambda x: (-len(x[1]), x[1], x[0] == "allow"))))
    fits = F.filter(table, lambda r: (F.col("host") == r["host"]) | F.endswith("host", F.concat(F.lit("."), r["host"])))
    return hosts.select("host", fits.alias("host_rules"))


def judge_pages(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES) -> DataFrame:
    """page_id, host, path, rule and verdict of every row of `pages` (page_id, url, html).

    Host and path are empty for a null url and one without `://`; such pages are allowed, as
    are pages of hosts about which nothing is known. A host's own blocked pages count against
    its other pages only if they are the majority. Of several fitting rules the longest
    wins, then the blocking one. Null html has no links. Other columns are not used.
    `rules` must not be empty.
    """
    rows = pages.select("page_id", "url", host_of("url").alias("host"), path_of("url").alias("path"))
    counts = saved(_host_rules(rows.select("host").distinct(), rules))
    fitting = F.get(F.filter("host_rules", lambda r: F.startswith("path", r["path"])), F.lit(0))
    ruled = rows.join(counts, "host").withColumn("by_rule", fitting)
    share = lambda verdict: F.avg((F.coalesce(F.col("by_rule.verdict"), F.lit("")) == verdict).cast("double"))
    hosts = saved(ruled.groupBy("host").agg(share("allow").alias("allowed"), share("block").alias("blocked")))
    links = saved(host_links(pages.select(host_of("url").alias("host"), "html")))
    trust = propagate(hosts.where("allowed > 0").select("host", (F.col("allowed") / (F.col("allowed") + F.col("blocked"))).alias("score")), links)
    back = links.select(F.col("target").alias("source"), F.col("source").alias("target"), "weight")
    distrust = propagate(hosts.where("blocked > 0").select("host", F.col("blocked").alias("score")), back)
    # What a host passes to others is no reason to block its own remaining pages.
    own = F.when(F.col("blocked") <= 0.5, F.col("blocked") * (1 - DAMPING)).otherwise(0.0)
    against = distrust.join(hosts, "host", "left").select("host", (F.col("score") - F.coalesce(own, F.lit(0.0))).alias("distrust"))
    # Equal sums may differ by rounding and by what later rounds would add.
    trusted = F.coalesce("score", F.lit(0.0)) * (1 + 2 * TOLERANCE)
    bad = against.join(trust, "host", "left").where((F.col("distrust") > DISTRUSTED) & (F.col("distrust") > trusted))
    judged = ruled.join(bad.select("host", F.lit("block").alias("by_links")), "host", "left")
    return judged.select("page_id", "host", "path", F.col("by_rule.rule").alias("rule"), F.coalesce("by_rule.verdict", "by_links", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page in the folder."""
    return judge_pages(spark.read.parquet(f"{folder}/pages.parquet"))
