"""URL judging: host rules first, then trust spread over the link graph."""

from __future__ import annotations

import functools
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spruce.session import materialize

_LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s>]+)"""


class Rule(NamedTuple):
    """``verdict`` (allow or block) for a host with its subdomains, where the
    url's path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of ``url``; both empty without ``://``."""
    part = functools.partial(F.regexp_extract, F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)([^?#]*)")
    return _lower(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as ``(rule, verdict)``; else null."""
    fits = []
    for r in sorted(rules, key=lambda r: -len(r.host + r.path)):
        fit = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        fits.append(F.when(fit, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))))
    return F.coalesce(*fits)


def host_edges(pages: DataFrame) -> DataFrame:
    """``(source, target, links)`` between the hosts of ``pages(host, html)``:
    how often pages of one host link to another. Hosts of one domain are tied
    only by their links, as a domain may be a suffix that strangers share."""
    links = pages.select(F.col("host").alias("source"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), 1)).alias("target"))
    links = links.select("source", _lower(F.col("target")).alias("target"))
    return links.filter("source <> '' and source <> target").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(edges: DataFrame, seeds: DataFrame, follow: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """Personalised PageRank of trust and distrust: ``(kind, host, rank)``.

    ``seeds(kind, host, weight)`` start both. Trust follows links; distrust runs
    against them, from a blocked host to those that link to it. What a host
    received in one step is passed on in the next, until all that still moves is
    less than ``tolerance`` of the whole. Every few steps are written out, which
    keeps the plan short."""
    ways = [("trust", "source", "target"), ("distrust", "target", "source")]
    steps = functools.reduce(DataFrame.union, (edges.select(F.lit(k).alias("kind"), F.col(a).alias("host"), F.col(b).alias("next"), "links") for k, a, b in ways))
    shares = steps.join(steps.groupBy("kind", "host").agg(F.sum("links").alias("all")), ["kind", "host"])
    shares = materialize(shares.select("kind", "host", "next", (F.lit(follow) * F.col("links") / F.col("all")).alias("share")), "shares")
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    begin = (1 - F.lit(follow)) * F.col("weight") / F.col("total")
    ranks = materialize(seeds.join(total, "kind").select("kind", "host", begin.alias("rank"), begin.alias("moving")), "seeds")
    while (ranks.agg(F.sum("moving")).first()[0] or 0) >= tolerance:
        for _ in range(4):
            moved = shares.join(ranks.filter("moving > 0"), ["kind", "host"]).select("kind", F.col("next").alias("host"), (F.col("share") * F.col("moving")).alias("moving"))
            both = moved.select("kind", "host", F.col("moving").alias("rank"), "moving").union(ranks.select("kind", "host", "rank", F.lit(0.0)))
            ranks = both.groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("moving").alias("moving"))
        ranks = materialize(ranks, "ranks")
    return ranks.drop("moving")


def judge(pages: DataFrame, rules: list[Rule], threshold: float = 1.0) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    The longest fitting rule decides. Other urls follow their host: it is
    blocked if its distrust exceeds ``threshold`` times its trust, where the
    hosts of allowed and blocked pages are the seeds. A host that neither
    reaches is allowed, as are null urls and urls without a host."""
    host, path = url_parts(F.col("url"))
    read = pages.select("page_id", host.alias("host"), path.alias("path"), F.coalesce("html", F.lit("")).alias("html"))
    read = read.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    kind = F.when(F.col("found.verdict") == "allow", "trust").otherwise("distrust").alias("kind")
    seeds = read.filter("found is not null").groupBy(kind, "host").agg(F.count("*").alias("weight"))
    ranks = spread(materialize(host_edges(read), "edges"), seeds)
    trust, distrust = (F.coalesce(F.sum(F.when(F.col("kind") == k, F.col("rank"))), F.lit(0.0)) for k in ("trust", "distrust"))
    blocked = ranks.groupBy("host").agg(trust.alias("trust"), distrust.alias("distrust")).filter(F.col("distrust") > threshold * F.col("trust"))
    judged = read.drop("html").join(blocked.select("host", F.lit("block").alias("spread")), "host", "left")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "spread", F.lit("allow")).alias("verdict"))
