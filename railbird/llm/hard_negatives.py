"""Hard negatives by inner product: vectors of other labels that score almost like an anchor's positives.

Vectors are grouped by length. A score of at least t is out of reach for a
whole group once t exceeds the anchor's length times the group's greatest. In
a group that is left, t asks for a least cosine, and that confines every single
coordinate of a vector's direction to a range around the anchor's. Each group
keeps its directions sorted by every coordinate, so the ranges of the anchor's
few largest coordinates, its focus, are looked up, and only vectors inside all
of them are scored exactly. As better vectors are found, t rises.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railbird.llm.tables import stored

MOST_RANGES = 32
GROUP_ROWS = 2_048
FOCUS = 3
SLACK = 1e-9  # covers the rounding of lengths and directions, never of scores
EVERY_SCORE = float(1 << 60)


class LengthGroup:
    """Vectors of similar length, their directions, and for each coordinate the order of its values."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        self.ids, self.labels, self.vectors, self.longest = ids, labels, vectors, lengths[0]
        self.directions = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, 0)

    def within_reach(self, direction: np.ndarray, focus: np.ndarray, least_cosine: float) -> np.ndarray | slice:
        """The vectors whose focus coordinates all lie where a cosine of at least ``least_cosine`` allows."""
        angle = np.arccos(min(1.0, max(-1.0, least_cosine - SLACK)))
        own = np.arccos(np.clip(direction[focus], -1, 1))
        low, high = np.cos(np.minimum(np.pi, own + angle)) - SLACK, np.cos(np.maximum(0, own - angle)) + SLACK
        ends = [(self.sorted[:, f].searchsorted(a, "left"), self.sorted[:, f].searchsorted(b, "right"))
                for f, a, b in zip(focus, low, high)]
        fewest = min(range(len(focus)), key=lambda i: ends[i][1] - ends[i][0])
        if 2 * (ends[fewest][1] - ends[fewest][0]) > len(self.ids):
            return slice(None)
        found = self.order[slice(*ends[fewest]), focus[fewest]]
        others = self.directions[found][:, focus]
        return found[((others >= low) & (others <= high)).all(1)]


def length_groups(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[LengthGroup]:
    """Groups of falling length."""
    lengths = np.sqrt((vectors ** 2).sum(1))
    order = np.argsort(-lengths, kind="stable")
    return [LengthGroup(ids[part], labels[part], vectors[part], lengths[part])
            for part in (order[at:at + GROUP_ROWS] for at in range(0, len(order), GROUP_ROWS))]


def best_in_bands(groups: list[LengthGroup], anchor: int, label, vector: np.ndarray, lows: np.ndarray, highs: np.ndarray,
                  k: int, same_label: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each band of scores, the ids and scores of the ``k`` highest in it, ties to the smaller id."""
    best = [(np.empty(0, np.int64), np.empty(0)) for _ in lows]
    needed = np.array(lows, dtype=float)
    length = float(np.sqrt(vector @ vector))
    direction = vector / max(length, 1e-300)
    focus = np.argsort(-np.abs(direction), kind="stable")[:FOCUS]
    for group in groups:
        least, reach = needed.min(), length * group.longest * (1 + SLACK)
        if least > reach:
            break
        inside = group.within_reach(direction, focus, least / reach) if least > 0 else slice(None)
        ids = group.ids[inside]
        fitting = ((group.labels[inside] == label) == same_label) & (ids != anchor)
        ids, scores = ids[fitting], (group.vectors[inside] @ vector)[fitting]
        for band, (known_ids, known) in enumerate(best):
            new = (scores >= needed[band]) & (scores <= highs[band])
            if new.any():
                all_ids, all_scores = np.append(known_ids, ids[new]), np.append(known, scores[new])
                order = np.lexsort((all_ids, -all_scores))[:k]
                best[band] = all_ids[order], all_scores[order]
                if len(order) == k:
                    needed[band] = max(lows[band], best[band][1][-1])
    return best


def search_bands(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, rows_per_shard: int,
                 anchors_per_block: int) -> DataFrame:
    """``anchor_id``, ``band`` (from 0), ``rank`` (from 1), ``id`` and ``score``: the ``k`` highest scores in each band.

    ``rows`` have ``id``, ``label`` and ``vector``; ``anchors`` also ``lows``
    and ``highs``, the ends of their bands. Rows are dealt by ranges of length
    and then by id, so equal vectors spread over shards, and an anchor visits
    only the ranges that reach its lowest band. A task compares at most about
    ``rows_per_shard`` rows with ``anchors_per_block`` anchors.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    sized = lambda df: df.withColumn("size", F.size("vector")).withColumn("length", length)
    count = min(MOST_RANGES, -(-rows.count() // rows_per_shard))
    edges = sized(rows).approxQuantile("length", [i / count for i in range(1, count)], 0.01) if count > 1 else []
    place = sum((F.when(F.col("length") > edge, 1).otherwise(0) for edge in set(edges)), F.lit(0))
    placed = sized(rows).withColumn("range", place)
    ranges = stored(placed.groupBy("size", "range").agg(
        F.ceil(F.count("*") / rows_per_shard).cast("int").alias("shards"), F.max("length").alias("longest")), "length-ranges")
    blocks = max(1, -(-anchors.count() // anchors_per_block))

    deal = lambda n: F.pmod(F.xxhash64("id"), n).cast("int")
    key = ["size", "range", "shard", "block"]
    left = (placed.join(ranges.drop("longest"), ["size", "range"]).withColumn("shard", deal(F.col("shards")))
            .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(*key, "id", "label", "vector"))
    reaches = F.col("length") * F.col("longest") * (1 + SLACK) >= F.array_min("lows")
    right = (sized(anchors).join(ranges, "size").where(reaches).withColumn("block", deal(F.lit(blocks)))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
             .select(*key, "id", "label", "vector", "lows", "highs"))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            groups = length_groups(shard["id"].to_numpy(), shard["label"].to_numpy(), np.stack(shard["vector"].to_list()))
            for anchor, label, vector, lows, highs in zip(*(block[c] for c in ("id", "label", "vector", "lows", "highs"))):
                bands = best_in_bands(groups, anchor, label, np.asarray(vector), np.asarray(lows), np.asarray(highs), k, same_label)
                found += [pd.DataFrame({"anchor_id": anchor, "band": band, "id": ids, "score": scores.astype(np.int64)})
                          for band, (ids, scores) in enumerate(bands) if len(ids)]
        return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "band": [], "id": [], "score": []})

    candidates = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        search, "anchor_id long, band int, id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id"))
    return candidates.withColumn("rank", rank).where(F.col("rank") <= k).select("anchor_id", "band", "rank", "id", "score")


def mine_hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, lowest_percent: int = 80,
                        highest_percent: int = 100, rows_per_shard: int = 16_384, anchors_per_block: int = 16_384) -> DataFrame:
    """For each anchor and each of its best ``positives``, the ``negatives`` highest-scoring rows of other labels in reach.

    Both inputs have ``id``, ``label`` and ``vector`` with whole-numbered
    components, so that scores (inner products below 2^53) are exact. Positives
    are the anchor's highest-scoring rows of its own label. A negative scores
    from ``lowest_percent`` to ``highest_percent`` of its positive. Columns:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score``, ``negative_score``. No row is missed.

    Rows with a null id, label or vector take no part; vectors meet only those
    of their own size. Ties go to the smaller id. A row with the anchor's own id
    is no candidate, repeated rows are candidates each on their own, and an
    anchor given twice counts once. A positive without a negative in reach, such
    as one with a score below 0, gives no row; empty inputs give no rows.
    """
    complete = F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    rows = rows.where(complete).select("id", "label", "vector")
    anchors = stored(anchors.where(complete).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("own"))
                     .select("id", "own.*"), "anchors")

    everything = anchors.withColumns({"lows": F.array(F.lit(-EVERY_SCORE)), "highs": F.array(F.lit(EVERY_SCORE))})
    best = stored(search_bands(rows, everything, positives, True, rows_per_shard, anchors_per_block)
                  .where("score >= 0").select("anchor_id", (F.col("rank") - 1).alias("band"), F.col("id").alias("positive_id"),
                                              F.col("score").alias("positive_score")), "positives")
    # Whole-numbered scores: the least one that is enough, and the greatest that isn't too much.
    low, high = (F.expr(f"cast((positive_score * {share}) div 100 as double)")
                 for share in (f"{lowest_percent} + 99", highest_percent))
    bands = (best.groupBy(F.col("anchor_id").alias("id"))
             .agg(F.array_sort(F.collect_list(F.struct("band", low.alias("low"), high.alias("high")))).alias("bands"))
             .select("id", F.col("bands.low").alias("lows"), F.col("bands.high").alias("highs")))
    found = search_bands(rows, anchors.join(bands, "id"), negatives, False, rows_per_shard, anchors_per_block)
    return found.join(best, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
