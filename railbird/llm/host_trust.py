"""URL verdicts from host rules and from trust carried along links between hosts.

Rules decide first. The pages that no rule fits are judged by their host.
Trust is the personalised PageRank of the hosts that the rules allow: it
follows links. Distrust is that of the hosts that the rules block, with all
links reversed: it reaches those that point at them. Ranks grow with the number
of links, so each is divided by the PageRank that the same links carry when all
hosts are seeds. That gives shares from 0 to 1, and one bad link among many good
ones weighs little. A host whose distrust outweighs its trust by more than a
threshold is blocked.

Everything is plain DataFrame work. Links are reduced to one edge for each
pair of hosts before any iteration, and each iteration is cut off by a
checkpoint in the folder that ``spark.checkpoint.dir`` names.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railbird.session import shared_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
DAMPING = 0.85
ITERATIONS = 20
TOLERANCE = 1e-6
# More than half of the rank behind a host's links must come from blocked hosts, and no trust make up for it.
THRESHOLD = 0.5


class Rule(NamedTuple):
    """``allow`` or ``block`` for a host, its subdomains and all paths that start with ``path``."""
    action: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a host part."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[Rule], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else null. Meant for a short list of rules."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path), F.lit(value(r)))
            for r in sorted(rules, key=lambda r: -len(r.host + r.path))]
    return F.coalesce(*fits, F.lit(None).cast("string"))


def host_edges(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """One ``source``, ``target`` row for each pair of different hosts joined by a link on some page."""
    links = F.regexp_extract_all(html_col, F.lit(r"""(?i)\bhref\s*=\s*["']?((?:https?:)?//[^"'\s>]+)"""), F.lit(1))
    found = pages.select(F.col("host").alias("source"), F.explode(links).alias("link"))
    target = url_host(F.regexp_replace("link", r"^//", "http://"))
    return (found.select("source", target.alias("target"))
            .where((F.col("source") != "") & (F.col("target") != "") & (F.col("source") != F.col("target")))
            .distinct())


def personalised_rank(seeds: DataFrame, edges: DataFrame, damping: float = DAMPING, iterations: int = ITERATIONS,
                      tolerance: float = TOLERANCE) -> DataFrame:
    """``host``, ``seed``, ``rank`` and ``share`` of every host after spreading the seeds over the edges.

    ``seeds`` has one row per host with a ``seed`` from 0 to 1, ``edges`` the
    different pairs of ``source`` and ``target``. In each round a host keeps a
    part of its seed and passes its rank on to its targets in equal parts.
    ``share`` tells how much of what a host received would also have come if
    every host were a full seed; a host's own seed is the least it can be.
    Stops after ``iterations`` rounds, or once no host's rank moves by more
    than ``tolerance``.
    """
    edges = edges.join(edges.groupBy("source").agg(F.count("*").alias("targets")), "source").checkpoint()
    hosts = (seeds.select("host").union(edges.select("source")).union(edges.select("target")).distinct()
             .join(seeds, "host", "left").select("host", F.coalesce("seed", F.lit(0.0)).alias("seed")).checkpoint())
    ranks = hosts.select("host", "seed", F.col("seed").alias("rank"), F.lit(1.0).alias("whole"), F.lit(0.0).alias("share"))
    for _ in range(iterations):
        received = (edges.join(ranks, edges["source"] == ranks["host"]).groupBy(F.col("target").alias("host"))
                    .agg(F.sum(damping * F.col("rank") / F.col("targets")).alias("gained"),
                         F.sum(damping * F.col("whole") / F.col("targets")).alias("gained_whole")))
        new = (hosts.join(received, "host", "left").fillna(0.0, ["gained", "gained_whole"])
               .select("host", "seed", ((1 - damping) * F.col("seed") + F.col("gained")).alias("rank"),
                       (1 - damping + F.col("gained_whole")).alias("whole"),
                       F.greatest("seed", F.try_divide("gained", "gained_whole")).alias("share")).checkpoint())
        moved = (new.alias("n").join(ranks.alias("o"), "host")
                 .agg(F.max(F.greatest(F.abs(F.expr("n.rank - o.rank")), F.abs(F.expr("n.whole - o.whole"))))).first()[0])
        ranks = new
        if (moved or 0.0) <= tolerance:
            break
    return ranks.select("host", "seed", "rank", "share")


def spread_trust(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, as shares, from one row per host with its own ``trust`` and ``distrust``.

    What is known of a seed isn't mended by its neighbours: links to trusted
    hosts don't dilute the trust these give, and links on distrusted hosts
    count for nothing.
    """
    known = seeds.checkpoint()
    trusted = known.where("trust > 0").select(F.col("host").alias("target"))
    distrusted = known.where("distrust > 0").select(F.col("host").alias("source"))
    edges = edges.join(distrusted, "source", "left_anti").checkpoint()
    onward = edges.join(trusted, "target", "left_anti").select("source", "target")
    back = edges.select(F.col("target").alias("source"), F.col("source").alias("target"))
    trust = personalised_rank(known.select("host", F.col("trust").alias("seed")), onward)
    distrust = personalised_rank(known.select("host", F.col("distrust").alias("seed")), back)
    share = lambda name: F.coalesce(F.col(name), F.lit(0.0)).alias(name)
    return (trust.select("host", F.col("share").alias("trust"))
            .join(distrust.select("host", F.col("share").alias("distrust")), "host", "full")
            .select("host", share("trust"), share("distrust")))


def judge_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url",
               html_col: str = "html", threshold: float = THRESHOLD) -> DataFrame:
    """The id, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` of every page.

    A null url, or one without ``://``, has an empty host and path; no rule
    fits it and it is allowed. ``rule`` is the longest fitting rule as host
    plus path, else null. Repeated rows are judged each on their own, other
    columns are ignored and an empty table gives an empty result.
    """
    shared_dir(pages.sparkSession)
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"),
                         F.col(html_col).alias("html"))
    host, path = F.col("host"), F.col("path")
    judged = parts.select(id_col, "host", "path", fitting_rule(host, path, rules, lambda r: r.host + r.path).alias("rule"),
                          fitting_rule(host, path, rules, lambda r: r.action).alias("action"))
    # A rule that blocks some paths says nothing about the rest of a host; one that blocks its root does.
    blocked = F.coalesce(fitting_rule(host, F.lit("/"), rules, lambda r: r.action) == "block", F.lit(False))
    seeds = judged.where(host != "").groupBy("host").agg(
        F.avg(F.col("action").eqNullSafe("allow").cast("double")).alias("trust"),
    ).withColumn("distrust", F.when(blocked, 1 - F.col("trust")).otherwise(0.0))
    scores = spread_trust(seeds, host_edges(parts, "html"))
    # The threshold is for hosts that only links speak against.
    needed = F.when(blocked, 0.0).otherwise(threshold)
    verdict = F.coalesce(F.col("action"), F.when(F.col("distrust") - F.col("trust") > needed, "block"), F.lit("allow"))
    return (judged.join(scores, "host", "left")
            .select(id_col, "host", "path", "rule", verdict.alias("verdict"), "trust", "distrust"))
