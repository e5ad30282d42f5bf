"""How document filters interact: what each removes in every order, and its fair share.

The filters that a document fails are one combination, so the corpus shrinks to
a count per part and combination. Every order of the filters is a path through
the subsets already applied, from none to all. The paths that reach a subset
are counted forwards and those that leave it backwards; the product is the
number of orders that share an edge. An edge's removals are counted once, then
weighted by that number for the filter's share over all orders, and read again
for the steps of each single order.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LAST_ID = (1 << 63) - 1


def count_combinations(docs: DataFrame, conditions: list[Column], part: Column, marked: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text") -> DataFrame:
    """``part``, ``failed`` and ``documents``: how many documents fail which filters, in all and of each mark.

    ``conditions`` are true for documents that fail a filter and may use only
    the text, of which null counts as empty. A last filter fails every document
    whose text another one with a smaller id has too, in whatever part.
    ``failed`` has one bit per filter. ``marked`` has a row per id and true or
    false columns; the documents of each are counted in a column of its name.

    A null part is the empty string. Of rows that share text and id, one is the
    original and the others are copies; a null id comes after all others. An
    empty table gives no rows.
    """
    lost = [c for c in marked.columns if c != id_col]
    bits = F.lit(0)
    for place, failing in enumerate(conditions):
        bits = bits + F.when(failing, 1 << place).otherwise(0)
    judged = docs.select(
        F.coalesce(F.col(id_col), F.lit(LAST_ID)).alias("id"), F.coalesce(part, F.lit("")).alias("part"), bits.alias("bits"),
        F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("digest"))
    marks = marked.select(F.col(id_col).alias("id"), *[F.col(c).cast("int").alias(c) for c in lost])
    judged = judged.join(marks, "id", "left").fillna(0, lost)
    # Copies are counted before they move, so a text that fills a third of the corpus is a few rows here.
    kinds = judged.groupBy("digest", "bits", "part", *lost).agg(F.count("*").alias("n"), F.min("id").alias("id"))
    own = F.struct("id", "part", *lost)
    original = F.when(own == F.min(own).over(Window.partitionBy("digest")), 1).otherwise(0)
    split = F.array(F.struct(F.col("bits").alias("failed"), F.col("original").alias("n")),
                    F.struct((F.col("bits") + (1 << len(conditions))).alias("failed"), (F.col("n") - F.col("original")).alias("n")))
    return (kinds.withColumn("original", original).select("part", *lost, F.inline(split)).where("n > 0")
            .groupBy("part", "failed").agg(F.sum("n").alias("documents"), *[F.sum(F.col("n") * F.col(c)).alias(c) for c in lost]))


def paths_through(filters: int) -> dict[tuple[int, int], int]:
    """For each subset of filters already applied and each filter that may follow, the number of orders that go this way."""
    places, everything = range(filters), (1 << filters) - 1
    reaching, leaving = {0: 1}, {everything: 1}
    for applied in range(1, everything + 1):
        reaching[applied] = sum(reaching[applied & ~(1 << i)] for i in places if applied >> i & 1)
    for applied in range(everything - 1, -1, -1):
        leaving[applied] = sum(leaving[applied | 1 << i] for i in places if not applied >> i & 1)
    return {(applied, i): reaching[applied] * leaving[applied | 1 << i]
            for applied in range(everything) for i in places if not applied >> i & 1}


def audit_filters(combinations: DataFrame, filters: str, lost: list[str]) -> DataFrame:
    """What every filter does at each step of every order, per part.

    ``combinations`` comes from :func:`count_combinations`; ``filters`` has one
    letter per bit of ``failed``. Counts per ``part``, ``filter_order`` and
    ``step``: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing,
    but removed earlier), ``unique_fails`` (failing this filter only), the losses
    named in ``lost`` as ``<name>_lost``, and ``shapley``, the filter's removals
    summed over all orders. Orders grow as a factorial: meant for up to 7 filters.
    """
    edges = F.array(*[F.struct(F.lit(applied).alias("applied"), F.lit(place).alias("filter"), F.lit(1 << place).alias("own"),
                               F.lit(orders).alias("orders"))
                      for (applied, place), orders in paths_through(len(filters)).items()])
    fails, before = F.col("failed").bitwiseAND(F.col("own")) != 0, F.col("failed").bitwiseAND(F.col("applied")) != 0

    def count(condition: Column, of: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(of)).otherwise(0))

    per_edge = (combinations.select("*", F.inline(edges)).groupBy("part", "applied", "filter", "orders").agg(
        count(~fails & ~before).alias("kept"), count(fails & ~before).alias("removed"), count(fails & before).alias("redundant"),
        count(F.col("failed") == F.col("own")).alias("unique_fails"), *[count(fails & ~before, c).alias(f"{c}_lost") for c in lost]))
    share = F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "filter"))

    steps = []
    for order in permutations(range(len(filters))):
        applied = 0
        for step, place in enumerate(order, 1):
            steps.append(("".join(filters[i] for i in order), step, applied, place))
            applied |= 1 << place
    steps = combinations.sparkSession.createDataFrame(steps, "filter_order string, step int, applied int, filter int")
    return per_edge.withColumn("shapley", share).join(F.broadcast(steps), ["applied", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{c}_lost" for c in lost], "shapley")
