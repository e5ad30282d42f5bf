"""Vector searches against brute force, on small made-up vectors."""

import numpy as np
import pytest

from railbird.llm.pivot_search import top_inner_products
from railbird.llm.projected_neighbours import nearest_neighbours
from railbird.llm.vectors import usable_vectors

SCHEMA = "vec_id long, embedding array<float>, id string, vector string"


def _rows(count=600, length=12):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((6, length)) * 2
    vectors = (centres[rng.integers(0, 6, count)] + rng.standard_normal((count, length))).astype(np.float32)
    vectors[100:160] = vectors[100]  # many rows with one vector
    return [(i, [float(x) for x in v], "x", "y") for i, v in enumerate(vectors)]


ODD = [(9001, None, None, None), (9002, [], "a", "b"), (9003, [float("nan")] * 12, "a", "b"), (9004, [None] * 12, "a", "b"),
       (9005, [float("inf")] * 12, "a", "b"), (None, [1.0] * 12, "a", "b"), (9006, [1.0, 2.0], "a", "b")]


def _answers(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    return out


def test_neighbours_reach_brute_force(spark):
    rows = _rows()
    usable = usable_vectors(spark.createDataFrame(rows + ODD + [(9007, [0.0] * 12, "a", "b")], SCHEMA), "vec_id", "embedding", False)
    found = _answers(nearest_neighbours(usable, usable.where("id % 20 = 0"), k=10, rows_per_shard=150, queries_per_block=10))
    vectors = np.array([r[1] for r in rows])
    hits = total = 0
    for query in range(0, 600, 20):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10]
        hits += len({i for i, _ in found[query]} & set(best.tolist()))
        total += 10
        assert all(score == pytest.approx(distance[i]) for i, score in found[query])
    assert hits / total >= 0.9
    assert [i for i, _ in found[120]] == [*range(100, 110)]  # ties go to the smaller id


def test_products_equal_brute_force(spark):
    rows = [(i, [float(round(x * 20)) for x in v], a, b) for i, v, a, b in _rows()]
    usable = usable_vectors(spark.createDataFrame(rows + ODD + [(9007, [0.0] * 12, "a", "b")], SCHEMA), "vec_id", "embedding", True)
    found = _answers(top_inner_products(usable, usable.where("id % 20 = 0"), k=5, rows_per_shard=150, queries_per_block=10))
    vectors = np.array([r[1] for r in rows] + [[0.0] * 12])
    ids = np.array([*range(600), 9007])
    for query in range(0, 600, 20):
        products = vectors @ vectors[query]
        others = ids != query
        best = np.lexsort((ids[others], -products[others]))[:5]
        assert found[query] == [(ids[others][i], products[others][i]) for i in best]


def test_few_and_no_candidates(spark):
    three = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "id long, vector array<double>")
    assert _answers(nearest_neighbours(three, three.where("id = 0"), k=10)) == {0: [(2, 1.0), (1, pytest.approx(2 ** 0.5))]}
    assert _answers(top_inner_products(three, three.where("id = 0"), k=10)) == {0: [(2, 1), (1, 0)]}
    none = three.where("id > 5")
    assert nearest_neighbours(none, none).count() == 0
    assert top_inner_products(none, none).count() == 0
    assert nearest_neighbours(three.where("id = 0"), three.where("id = 0")).count() == 0
