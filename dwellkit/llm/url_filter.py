"""URL filter: host and path rules, and trust that spreads over the links between hosts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dwellkit.sources.storage import durable

#: Rounds of the propagation that run as one Spark job before their result is stored.
ROUNDS_PER_STORE = 8
#: Up to so many links are broadcast, and the hosts stay in one partition, so rounds need no shuffle.
SMALL_GRAPH = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` (allow or block) for a host, its subdomains and paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class PropagationConfig:
    """Damping and accuracy of the propagation, and when a host is blocked.

    It ends when all that could still arrive, summed over all hosts, is below ``tolerance``.
    A host is blocked if its distrust exceeds ``ratio`` times its trust and
    ``share`` of what a single blocked seed starts with.
    """

    damping: float = 0.85
    tolerance: float = 0.001
    ratio: float = 1.0
    share: float = 0.05


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, with A to Z in lower case."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _matched(host: Column, path: Column, rules: Sequence[UrlRule], value) -> Column:
    """``value(rule)`` of the longest fitting rule, or NULL."""
    out = None
    for rule in sorted(rules, key=lambda r: (-len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        out = F.when(fits, value(rule)) if out is None else out.when(fits, value(rule))
    return F.lit(None).cast("string") if out is None else out


def host_links(pages: DataFrame) -> DataFrame:
    """Distinct links ``(source, target)`` between hosts, from ``host`` and ``html``.

    A page links to the hosts of its absolute addresses; relative ones stay on its
    host.  A host and the domain above it (of two labels or more) link each other,
    as they have one owner.
    """
    address = F.explode(F.regexp_extract_all("html", F.lit(r"(?i)\b(?:href|src)\s*=\s*[\"']?\s*((?:https?:)?//[^\"'\s>]+)"), F.lit(1)))
    linked = pages.select("host", address.alias("url")).select(
        F.col("host").alias("source"),
        url_host(F.when(F.col("url").startswith("//"), F.concat(F.lit("http:"), "url")).otherwise(F.col("url"))).alias("target"))
    labels = F.split("host", r"\.")
    names = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - 1)), lambda k: F.array_join(F.slice(labels, k, 100), "."))
    steps = F.transform("names", lambda name, k: F.array(name, F.get("names", k + 1)))
    upward = pages.select("host").distinct().select(names.alias("names")).select(F.explode(steps).alias("step"))
    both = F.explode(F.array(F.col("step"), F.reverse("step"))).alias("link")
    owned = upward.select(both).select(F.col("link")[0].alias("source"), F.col("link")[1].alias("target"))
    return (linked.union(owned)
            .where("source <> target AND source <> '' AND target <> ''").distinct())


def propagate_trust(links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()) -> DataFrame:
    """Personalised PageRank from trusted seeds, and against the links from blocked ones.

    ``seeds`` has ``host, kind`` (trust or distrust).  Returns ``host, trust,
    distrust``; every seed starts with 1.  Trust follows links from a host to its
    targets; distrust goes from a host to those that link to it.  Each round passes
    on only what arrived in the one before, so values rise steadily to the settled ones.
    """
    links = durable(links)
    flows = links.select(F.lit("trust").alias("kind"), "source", "target").union(
        links.select(F.lit("distrust"), F.col("target"), F.col("source")))
    degree = flows.groupBy("kind", "source").agg((config.damping / F.count("*")).alias("share"))
    now = durable(seeds.select("kind", F.col("host").alias("source")).distinct().withColumns({"value": F.lit(1.0), "fresh": F.lit(1.0)}))
    # A link of each host to itself, without a share, carries on what has arrived so far.
    hosts = flows.select("kind", "source").union(flows.select("kind", "target")).union(now.select("kind", "source")).distinct()
    edges = durable(flows.join(degree, ["kind", "source"]).select("kind", "source", "target", "share").union(
        hosts.select("kind", "source", "source", F.lit(None).cast("double"))))
    small = edges.count() <= SMALL_GRAPH
    edges = F.broadcast(edges) if small else edges.hint("shuffle_hash")
    kept = F.col("share").isNull()
    left = now.count()
    while left * config.damping / (1 - config.damping) >= config.tolerance:
        now = now.coalesce(1) if small else now
        for _ in range(ROUNDS_PER_STORE):
            moved = F.col("fresh") * F.col("share")
            now = (now.join(edges, ["kind", "source"]).where(kept | (F.col("fresh") > 0))
                   .groupBy("kind", F.col("target").alias("source"))
                   .agg(F.sum(F.when(kept, F.col("value")).otherwise(moved)).alias("value"),
                        F.sum(F.when(kept, 0.0).otherwise(moved)).alias("fresh")))
        now = durable(now)
        left = now.agg(F.sum("fresh")).first()[0] or 0.0
    now = now.withColumnRenamed("source", "host")
    return now.groupBy("host").agg(
        *[F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0)).alias(kind)
          for kind in ("trust", "distrust")])


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], config: PropagationConfig = PropagationConfig(),
               id_column: str = "page_id") -> DataFrame:
    """Allow or block every page by its ``url``.

    Returns id, ``host``, ``path``, ``rule`` (the longest fitting rule, or NULL),
    ``verdict``, ``trust`` and ``distrust`` of the host.  Where no rule fits, the
    host decides: hosts with mostly allowed pages are trusted seeds, those with
    mostly blocked pages blocked seeds, and both spread over ``html`` links.  A host
    with as many allowed as blocked pages is no seed; one that neither reaches is allowed.

    Pages without a usable URL have an empty host and path and are allowed.
    Repeated rows are judged alike; an empty table gives no rows.
    """
    parts = pages.select(F.col(id_column).alias("id"), url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"), F.col("html").cast("string").alias("html"))
    judged = parts.withColumns({"rule": _matched(F.col("host"), F.col("path"), rules, lambda r: F.lit(r.name)),
                                "ruled": _matched(F.col("host"), F.col("path"), rules, lambda r: F.lit(r.verdict))})
    share = judged.groupBy("host").agg(F.avg(F.when(F.col("ruled") == "allow", 1.0).otherwise(0.0)).alias("allowed"),
                                       F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)).alias("blocked"))
    seeds = share.select("host", F.when(F.col("allowed") > 0.5, "trust").when(F.col("blocked") > 0.5, "distrust").alias("kind")
                         ).where("kind IS NOT NULL AND host <> ''")
    ranks = propagate_trust(host_links(parts), seeds, config)
    bad = (F.col("distrust") > config.ratio * F.col("trust")) & (F.col("distrust") > config.share)
    return (judged.drop("html").join(ranks, "host", "left")
            .select(F.col("id").alias(id_column), "host", "path", "rule",
                    F.coalesce("ruled", F.when(bad, "block"), F.lit("allow")).alias("verdict"),
                    F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust")))
