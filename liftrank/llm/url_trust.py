"""URL filtering by rules, and by trust that spreads over links where no rule applies.

Rules name a host and the start of a path, and hold for the host's subdomains; the longest that
fits a URL decides.  The pages they decide make their hosts seeds.  Trust starts at hosts with
allowed pages and follows links (personalised PageRank); distrust starts at hosts with blocked
pages and follows links backwards, to the hosts that link to them.  Both are weighted by the number
of those pages and measured on one scale, so pages without a rule, however many, dilute neither.  A
host whose distrust is the greater is blocked.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
ROUNDS = 12

_LINK = r"""(?i)<a\s[^<>]*?href\s*=\s*["']?\s*((?:https?:)?//[^\s"'<>]+)"""


class Rule(NamedTuple):
    """``site`` is a host and the start of a path, like ``example.org/de/``."""

    verdict: str
    site: str


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty if there is none."""
    return _lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def match_rules(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; null fields if none does."""
    found = F.when(F.lit(False), F.struct(F.lit("").alias("rule"), F.lit("").alias("verdict")))
    for rule in sorted(rules, key=lambda r: -len(r.site)):
        site, slash, start = rule.site.partition("/")
        fits = ((host == site) | host.endswith(f".{site}")) & path.startswith(slash + start)
        found = found.when(fits, F.struct(F.lit(rule.site).alias("rule"), F.lit(rule.verdict).alias("verdict")))
    return found


def host_links(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """``(host, to_host, links)`` for links between different hosts; ``pages`` has a ``host`` column."""
    targets = F.explode(F.regexp_extract_all(F.col(html_col), F.lit(_LINK), F.lit(1)))
    target = pages.where("host != ''").select("host", targets.alias("url"))
    to_host = host_of(F.regexp_replace("url", "^//", "http://"))
    return target.select("host", to_host.alias("to_host")).where("host != to_host and to_host != ''").groupBy("host", "to_host").agg(F.count("*").alias("links"))


def spread_trust(seeds: DataFrame, links: DataFrame, rounds: int = ROUNDS, damping: float = DAMPING) -> DataFrame:
    """``(host, trust, distrust)`` of every host reached from the seeds.

    ``seeds`` holds ``(host, trust, distrust)`` with non-negative weights; all of them together are
    scaled to a sum of one, so the two kinds can be compared.  ``links`` holds ``(host, to_host, links)``.
    """
    total = F.lit(float(seeds.agg(F.sum(F.col("trust") + F.col("distrust"))).first()[0] or 1))
    kinds = F.explode(F.create_map(F.lit("trust"), F.col("trust") / total, F.lit("distrust"), F.col("distrust") / total))
    start = seeds.select("host", kinds.alias("kind", "score")).where("score > 0").checkpoint()
    ways = links.select(F.lit("trust").alias("kind"), "host", "to_host", "links").union(
        links.select(F.lit("distrust"), "to_host", "host", "links")
    )
    sums = ways.groupBy("kind", "host").agg(F.sum("links").alias("all_links"))
    shares = ways.join(sums, ["kind", "host"]).select("kind", "host", "to_host", (F.col("links") / F.col("all_links")).alias("share")).checkpoint()
    scores = start
    if not shares.isEmpty():
        for _ in range(rounds):
            passed = scores.join(shares, ["kind", "host"]).select(F.col("to_host").alias("host"), "kind", (damping * F.col("score") * F.col("share")).alias("score"))
            kept = start.select("host", "kind", ((1 - damping) * F.col("score")).alias("score"))
            scores = passed.union(kept).groupBy("host", "kind").agg(F.sum("score").alias("score")).checkpoint()
    of = lambda kind: F.sum(F.when(F.col("kind") == kind, F.col("score")).otherwise(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_urls(pages: DataFrame, rules: Sequence[Rule], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Every page's host, path, rule and verdict, with its host's trust and distrust.

    A page without a rule is blocked if its host has more distrust than trust, and allowed
    otherwise, also where nothing is known of the host or the URL is null.
    """
    parsed = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"), F.col(html_col).alias("html"))
    judged = parsed.withColumn("found", match_rules(F.col("host"), F.col("path"), rules))
    by_host = judged.where("host != ''").groupBy("host").agg(
        F.count_if(F.col("found.verdict") == "allow").alias("trust"), F.count_if(F.col("found.verdict") == "block").alias("distrust")
    )
    # The rule for a host's front page speaks for the host, so it counts as one more page.
    front = match_rules(F.col("host"), F.lit("/"), rules)["verdict"]
    with_front = lambda kind, verdict: (F.col(kind) + F.when(front == verdict, 1).otherwise(0)).alias(kind)
    seeds = by_host.select("host", with_front("trust", "allow"), with_front("distrust", "block")).where("trust + distrust > 0")
    hosts = spread_trust(seeds, host_links(parsed))
    return judged.join(hosts, "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
