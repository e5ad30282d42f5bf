"""Helpers of the vector searches: usable rows, blocks of queries against shards of rows, top k.

A search compares every query with every row in blocks. Rows are dealt over
shards and queries over blocks by a hash of their ids, so no vector value,
however often it repeats, can make one block large. Each pair of a shard and
a query block is one task's work and holds at most about ``rows_per_shard``
rows and ``queries_per_block`` queries. Only the best ``k`` of each shard and
query leave the task.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, allow_zero: bool, keep: tuple[str, ...] = ()) -> DataFrame:
    """``id``, ``vector`` (doubles) and the columns ``keep`` of the rows whose vector can be compared.

    Left out: null ids, null or empty vectors, vectors with a null or
    non-finite component, and all-zero vectors unless ``allow_zero``.
    """
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = (rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), *keep)
            .where(F.col("id").isNotNull() & (F.size("vector") > 0) & finite))
    return kept if allow_zero else kept.where(F.exists("vector", lambda x: x != 0))


def keep_lowest_ids(ids: np.ndarray, vectors: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows sorted by id, without those that have ``most`` equal vectors of smaller id before them.

    Ties go to the smaller id, so the rows left out can't be among a query's
    best ``most - 1`` even after the query's own row is taken away.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order]) + 0.0
    keys = vectors.view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    _, group = np.unique(keys, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    kept = np.sort(by_group[place < most])
    return ids[kept], vectors[kept]


# Given the ids and vectors of a shard and k, a function from one query's id and vector to its best ids and scores.
Searcher = Callable[[np.ndarray, np.ndarray, int], Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]]


def search_in_blocks(rows: DataFrame, queries: DataFrame, k: int, prepare: Searcher, largest_first: bool,
                     score_type: str, rows_per_shard: int, queries_per_block: int) -> DataFrame:
    """Each query's best ``k`` rows: ``query_id``, ``rank`` from 1, ``id`` and ``score``.

    ``rows`` and ``queries`` have ``id`` and ``vector``. Vectors are compared
    only with vectors of their own length. Rows with the query's own id are no
    candidates. Ties go to the smaller id.
    """
    shards = max(1, -(-rows.count() // rows_per_shard))
    blocks = max(1, -(-queries.count() // queries_per_block))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    key = ["length", "shard", "block"]
    sized = lambda df: df.withColumn("length", F.size("vector"))
    left = sized(rows).withColumn("shard", deal(shards)).withColumn("block", each(blocks))
    right = sized(queries).withColumn("block", deal(blocks)).withColumn("shard", each(shards))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(shard) and len(block):
            best = prepare(*keep_lowest_ids(shard["id"].to_numpy(), np.stack(shard["vector"].to_list()), k + 1), k)
            for query_id, vector in zip(block["id"], block["vector"]):
                ids, scores = best(query_id, np.asarray(vector))
                found.append(pd.DataFrame({"query_id": query_id, "id": ids, "score": scores}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "id": [], "score": []})

    candidates = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(
        search, f"query_id long, id long, score {score_type}")
    order = F.desc("score") if largest_first else F.asc("score")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(order, "id"))
    return candidates.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def best_of(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` smallest scores with their ids, ties to the smaller id."""
    if len(ids) > 4 * k:
        near = scores <= np.partition(scores, k - 1)[k - 1]
        ids, scores = ids[near], scores[near]
    order = np.lexsort((ids, scores))[:k]
    return ids[order], scores[order]
