"""Exact top-k search by inner product with a table of distances to pivots.

For a query q, a row x and a pivot p the triangle inequality gives
|q - x| >= | |q - p| - |x - p| |. The largest such bound over many pivots is a
lower bound of the distance, and since q.x = (|q|^2 + |x|^2 - |q - x|^2) / 2
it is an upper bound of the inner product. Rows are evaluated from the
highest bound down, until the k-th best product exceeds every bound that is
left. The distances of all rows to the pivots are computed once per shard.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from railbird.llm.vectors import best_of, search_in_blocks

PIVOTS = 16
ROWS_PER_STEP = 512


def choose_pivots(vectors: np.ndarray, count: int) -> np.ndarray:
    """The origin, then vectors that each lie as far as possible from the pivots before them."""
    pivots = [np.zeros(vectors.shape[1])]
    nearest = np.full(len(vectors), np.inf)
    while len(pivots) < count:
        nearest = np.minimum(nearest, ((vectors - pivots[-1]) ** 2).sum(1))
        farthest = int(nearest.argmax())
        if nearest[farthest] == 0:
            break
        pivots.append(vectors[farthest])
    return np.array(pivots)


def distances_to(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.stack([np.sqrt(((vectors - p) ** 2).sum(1)) for p in pivots])


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 5, pivots: int = PIVOTS,
                       rows_per_shard: int = 16_384, queries_per_block: int = 16_384) -> DataFrame:
    """Each query's ``k`` highest inner products: ``query_id``, ``rank``, ``id``, ``score`` (long).

    Both inputs have ``id`` and ``vector`` with whole-numbered components, so
    that products below 2^53 are exact. No row is missed. A query with fewer
    than ``k`` candidates gets all of them. Repeated rows count each on their
    own, ties go to the smaller id, and empty inputs give an empty result.
    """

    def prepare(ids: np.ndarray, vectors: np.ndarray, k: int):
        points = choose_pivots(vectors, pivots)
        table = distances_to(vectors, points)
        squares = (vectors ** 2).sum(1)

        def search(query_id: int, query: np.ndarray):
            own = distances_to(query[None], points)
            gap = np.abs(table - own).max(0)
            square = float(query @ query)
            # The products are whole numbers; the margin covers the rounding of the distances.
            bound = (square + squares - gap ** 2) / 2 + 1e-9 * (square + squares) + 0.5
            left = np.flatnonzero(ids != query_id)
            best_ids, best = np.empty(0, dtype=np.int64), np.empty(0)
            while len(left):
                if len(left) > ROWS_PER_STEP:
                    cut = np.argpartition(-bound[left], ROWS_PER_STEP)
                    step, left = left[cut[:ROWS_PER_STEP]], left[cut[ROWS_PER_STEP:]]
                else:
                    step, left = left, left[:0]
                best_ids, best = best_of(np.append(best_ids, ids[step]), np.append(best, -(vectors[step] @ query)), k)
                if len(best) == k:
                    left = left[bound[left] >= -best[-1]]
            return best_ids, np.rint(-best).astype(np.int64)

        return search

    return search_in_blocks(rows, queries, k, prepare, True, "long", rows_per_shard, queries_per_block)
