"""Approximate nearest neighbours through low-dimensional stable projections.

Every vector is projected on a few random Gaussian directions. The Gaussian
distribution is 2-stable: the squared projected distance of two vectors,
divided by their squared true distance, follows a chi-square distribution
with as many degrees of freedom as there are directions. A kd-tree over the
projections hands out rows in growing projected distance; these are verified
on the original vectors. The search stops when the chi-square distribution
says that a row at least as near as the k-th found so far would, with
probability ``confidence``, have come up already. That probability bounds
the share of true neighbours missed from below.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import DataFrame

from railbird.llm.vectors import best_of, search_in_blocks

DIRECTIONS = 8
CONFIDENCE = 0.97
LEAF_ROWS = 64


def chi_square_cdf(x: float, degrees: int) -> float:
    """The chi-square distribution function for an even number of degrees of freedom."""
    if x == math.inf:
        return 1.0
    term = total = 1.0
    for i in range(1, degrees // 2):
        term *= x / 2 / i
        total += term
    return 1.0 - math.exp(-x / 2) * total


class ProjectedTree:
    """A kd-tree over projected points, split at medians; leaves hold ranges of ``order``."""

    def __init__(self, points: np.ndarray):
        self.order = np.arange(len(points))
        self.low, self.high, self.children, self.spans = [], [], [], []
        pending = [(0, len(points), -1)]
        while pending:
            start, end, parent = pending.pop()
            rows = self.order[start:end]
            own = points[rows]
            node = len(self.spans)
            self.low.append(own.min(0))
            self.high.append(own.max(0))
            self.children.append([])
            self.spans.append((start, end))
            if parent >= 0:
                self.children[parent].append(node)
            axis = int(np.argmax(self.high[node] - self.low[node]))
            if end - start > LEAF_ROWS and self.high[node][axis] > self.low[node][axis]:
                middle = (end - start) // 2
                self.order[start:end] = rows[np.argpartition(own[:, axis], middle)]
                pending += [(start, start + middle, node), (start + middle, end, node)]
        self.low, self.high = np.array(self.low), np.array(self.high)

    def leaves_from(self, point: np.ndarray):
        """Leaves as (smallest squared projected distance, row numbers), nearest box first."""
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0.0)
        bounds = np.einsum("ij,ij->i", gaps, gaps).tolist()
        queue = [(bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (bounds[child], child))
            else:
                start, end = self.spans[node]
                yield bound, self.order[start:end]


def nearest_neighbours(rows: DataFrame, queries: DataFrame, k: int = 10, directions: int = DIRECTIONS,
                       confidence: float = CONFIDENCE, seed: int = 7, rows_per_shard: int = 16_384,
                       queries_per_block: int = 16_384) -> DataFrame:
    """Each query's ``k`` nearest rows by Euclidean distance: ``query_id``, ``rank``, ``id``, ``score``.

    Both inputs have ``id`` and ``vector`` as from ``usable_vectors``. Every
    row is indexed. ``score`` is the exact distance of the original vectors.
    A query with fewer than ``k`` candidates gets all of them; one without
    candidates, none. Repeated rows count each on their own, ties go to the
    smaller id, and empty inputs give an empty result. ``directions`` must be
    even.
    """
    if directions < 2 or directions % 2:
        raise ValueError("directions must be an even number of at least 2")

    def prepare(ids: np.ndarray, vectors: np.ndarray, k: int):
        basis = np.random.default_rng(seed).standard_normal((vectors.shape[1], directions))
        tree = ProjectedTree(vectors @ basis)

        def search(query_id: int, query: np.ndarray):
            best_ids, best = np.empty(0, dtype=np.int64), np.empty(0)
            for bound, leaf in tree.leaves_from(query @ basis):
                if len(best) == k:
                    kth = best[-1]
                    ratio = bound / kth ** 2 if kth > 0 else (math.inf if bound > 0 else 0.0)
                    if chi_square_cdf(ratio, directions) >= confidence:
                        break
                leaf = leaf[ids[leaf] != query_id]
                distances = np.sqrt(((vectors[leaf] - query) ** 2).sum(1))
                best_ids, best = best_of(np.append(best_ids, ids[leaf]), np.append(best, distances), k)
            return best_ids, best

        return search

    return search_in_blocks(rows, queries, k, prepare, False, "double", rows_per_shard, queries_per_block)
