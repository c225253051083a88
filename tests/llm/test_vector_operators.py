"""Vector operators against brute force, on invented vectors with copies, near copies and unusable rows."""

import numpy as np
import pytest

from citewise.llm.neighbours import nearest_vectors
from citewise.llm.vectors import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(900, 16))
    rows[100:160] = rows[:60] + rng.normal(scale=0.15, size=(60, 16))
    rows[200:230] = rows[5]
    return rows.astype(np.float32).astype(float)


@pytest.fixture(scope="module")
def frame(spark, vectors):
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [float("inf")] * 16]
    rows = [(k, v.tolist(), 0) for k, v in enumerate(vectors)] + [(1000 + k, v, None) for k, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA)


def test_links_match_brute_force(frame, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    component = np.arange(len(vectors))
    for _ in range(20):
        component = np.minimum(component, np.where(linked, component[None, :], len(vectors)).min(axis=1))
    rows = {r.vec_id: r for r in near_duplicate_vectors(frame, per_list=50).collect()}
    assert [rows[k].n_links for k in range(len(vectors))] == linked.sum(axis=1).tolist()
    assert [rows[k].component_id for k in range(len(vectors))] == component.tolist()
    assert all(rows[1000 + k].n_links == 0 and rows[1000 + k].kept for k in range(6))


def test_neighbours_have_high_recall_and_exact_scores(frame, vectors):
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = nearest_vectors(frame, frame.where("vec_id % 10 = 0")).toPandas()
    hits = 0
    for query, rows in found.groupby("query_id"):
        near = unit @ unit[query]
        near[query] = -2
        assert list(rows.sort_values("rank")["rank"]) == [1, 2, 3, 4, 5]
        assert np.allclose(rows["score"], near[rows["vec_id"]])
        hits += (rows["score"] >= np.sort(near)[-5] - 1e-12).sum()
    assert found["query_id"].nunique() == 90 and hits >= 0.95 * 450


def test_queries_repeated_for_every_graph_are_not_broadcast(frame):
    found = nearest_vectors(frame, frame.where("vec_id % 10 = 0"))
    assert len(found.collect()) == 450
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_ties_of_vectors_with_one_direction_go_to_smaller_ids(spark):
    direction = np.arange(1.0, 17.0)
    rows = [(k, (direction * 2.0 ** (k % 7)).tolist(), 0) for k in range(100, 160)] + [(k, np.eye(16)[k].tolist(), 0) for k in range(16)]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = nearest_vectors(frame, frame.where("vec_id = 150")).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [100, 101, 102, 103, 104]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicate_vectors(empty).count() == 0
    assert nearest_vectors(empty, empty).count() == 0
