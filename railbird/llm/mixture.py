"""Mixing a corpus to target weights over a tree of groups, such as domain, language and source.

The token budget is shared out from the root: siblings get it in proportion
to their weights, but none more than its texts can fill in ``max_epochs``
passes. What a full node leaves over goes to its siblings; only when all of
them are full does their parent take less, and the parent's own siblings get
the rest. Each leaf then contributes a prefix of its epochs: as many whole
passes over its documents as fit, and of one more pass, in seeded random
order, the documents up to the budget.

A leaf with a third of all documents is never sorted as a whole. Its order is
cut into ranges whose token sums are known, and only the documents of the
range in which the budget ends are put in exact order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railbird.llm.samples import share_of
from railbird.llm.tables import stored

RANGES = 4096
UNKNOWN = "unknown"


def word_count(text: Column) -> Column:
    """The number of runs of non-space characters; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Adds ``budget``: each parent's ``available`` tokens over its children, by ``weight``, up to ``capacity``.

    Children are filled in order of capacity per weight. A child is full if
    its capacity is below its share of what the fuller ones before it leave.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    left = F.col("available") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0))
    full = F.col("capacity") / F.col("weight") <= left / F.sum("weight").over(rest)
    siblings = Window.partitionBy(*parent)
    spare = F.col("available") - F.sum(F.when(F.col("full"), F.col("capacity")).otherwise(0.0)).over(siblings)
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight")).otherwise(0.0)).over(siblings)
    return (nodes.where(F.col("weight") > 0).withColumn("full", full)
            .withColumn("budget", F.when(F.col("full"), F.col("capacity")).otherwise(spare * F.col("weight") / open_weight))
            .drop("full"))


def leaf_budgets(leaves: DataFrame, levels: int, weights: dict[tuple[str, ...], float], total: float,
                 max_epochs: int) -> DataFrame:
    """``path``, ``supply`` and ``budget`` in tokens of each leaf that gets any.

    ``leaves`` has ``path`` (an array of ``levels`` names) and ``supply``.
    """
    given = F.create_map(*[x for path, w in weights.items() for x in (F.lit("\n".join(path)), F.lit(float(w)))]) if weights else None
    upto = lambda depth: F.slice("path", 1, depth)
    parents = None
    for depth in range(1, levels + 1):
        nodes = leaves.groupBy(upto(depth).alias("node")).agg((F.sum("supply") * max_epochs).cast("double").alias("capacity"))
        weight = F.coalesce(given[F.array_join("node", "\n")], F.lit(1.0)) if weights else F.lit(1.0)
        nodes = nodes.select("node", F.slice("node", 1, depth - 1).alias("parent"), "capacity", weight.alias("weight"))
        nodes = nodes.join(parents, "parent") if parents else nodes.withColumn("available", F.lit(float(total)))
        parents = share_budget(nodes, ["parent"]).select(F.col("node").alias("parent"), F.col("budget").alias("available"))
    return leaves.join(parents.toDF("path", "budget"), "path").where(F.col("budget") > 0)


def mix_to_weights(docs: DataFrame, levels: list[Column], weights: dict[tuple[str, ...], float], total: float | None = None,
                   max_epochs: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The chosen documents, each as often as it is used, with the number of its ``epoch`` from 1.

    ``levels`` are the names of a document's groups from the root down; null
    counts as ``unknown``. ``weights`` maps a path of names to its weight
    among its siblings; a path that isn't listed weighs 1, and weight 0 leaves
    a group out. Tokens are words between white space. Texts without tokens
    cost nothing: they come with each whole pass, and in a part pass up to
    where the budget ends; a group of such texts only is left out. An input column ``epoch`` is replaced; repeated
    rows are chosen each on their own, and an empty table stays empty.
    """
    kept = docs.drop("epoch")
    place = share_of(F.col(id_col), 1000 + seed)
    rows = kept.select(
        F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row"),
        F.array(*[F.coalesce(level.cast("string"), F.lit(UNKNOWN)) for level in levels]).alias("path"),
        word_count(F.col(text_col)).alias("tokens"), F.coalesce(place, F.lit(0.0)).alias("place"),
        F.floor(F.coalesce(place, F.lit(0.0)) * RANGES).cast("int").alias("range"))

    ranges = stored(rows.groupBy("path", "range").agg(F.sum("tokens").alias("tokens")), "mixture-ranges")
    if total is None:
        total = ranges.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(ranges.groupBy("path").agg(F.sum("tokens").alias("supply")), len(levels), weights, total, max_epochs)
    # Rounding may lift a full leaf's budget a hair above or below its whole passes.
    passes = F.when(F.col("supply") > 0, F.floor(F.col("budget") / F.col("supply") + 1e-9)).otherwise(max_epochs)
    plans = budgets.select("path", passes.cast("int").alias("passes"),
                           F.greatest(F.col("budget") - passes * F.col("supply"), F.lit(0.0)).alias("part"))
    ended = Window.partitionBy("path").orderBy("range")
    ends = (ranges.join(plans, "path").withColumn("after", F.sum("tokens").over(ended))
            .where(F.col("after") > F.col("part")).groupBy("path")
            .agg(F.min(F.struct("range", (F.col("part") - F.col("after") + F.col("tokens")).alias("rest"))).alias("end")))
    plans = plans.join(ends, "path", "left").select("path", "passes", F.col("end.range").alias("end_range"), "end.rest")
    planned = rows.join(stored(plans, "mixture-plans"), "path")

    at_end = F.col("range") == F.col("end_range")
    inside = planned.where(~F.coalesce(at_end, F.lit(False))).withColumn(
        "times", F.col("passes") + F.coalesce((F.col("range") < F.col("end_range")).cast("int"), F.lit(0)))
    exact = Window.partitionBy("path").orderBy("place", F.xxhash64("row")).rowsBetween(Window.unboundedPreceding, 0)
    ending = planned.where(at_end).withColumn(
        "times", F.col("passes") + (F.sum("tokens").over(exact) <= F.col("rest")).cast("int"))
    chosen = (inside.select("row", "times").union(ending.select("row", "times"))
              .withColumn("times", F.least("times", F.lit(max_epochs))).where(F.col("times") > 0))
    return chosen.select("row.*", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("epoch"))
