"""Vector search against a comparison with every vector."""

import numpy as np
import pytest

from panelcast.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, score double"


def search(spark, rows, k=20, every=20):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], 1.0) for i, v in rows], SCHEMA)
    vectors = vector_search.usable(table, "vec_id", "embedding")
    found = vector_search.nearest(vectors.where(f"vec_id % {every} = 0"), vectors, k).orderBy("query_id", "rank").collect()
    lists = {}
    for r in found:
        assert r["rank"] == len(lists.setdefault(r["query_id"], [])) + 1
        lists[r["query_id"]].append((r["vec_id"], r["score"]))
    return lists


def plain_search(rows, query, k):
    """Nearest first, ties to the smaller id."""
    vectors = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows}
    scores = [(-(vectors[query] * v).sum(), i) for i, v in vectors.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


@pytest.mark.parametrize("lengths", ["equal", "different"])
def test_nine_of_ten_nearest_vectors_are_found(spark, monkeypatch, lengths):
    monkeypatch.setattr(vector_search, "PART", 64)  # several parts a list
    rng = np.random.default_rng(1)
    values = rng.standard_normal((3_000, 40)) + 1.5 * rng.standard_normal((12, 40))[rng.integers(0, 12, 3_000)]
    if lengths == "equal":
        values /= np.linalg.norm(values, axis=1)[:, None]
    rows = list(enumerate(values))
    found = search(spark, rows)
    assert len(found) == 150
    hits = 0
    for query, got in found.items():
        exact = plain_search(rows, query, 20)
        hits += len({i for i, _ in got} & {i for i, _ in exact})
        assert len(got) == 20 and got == sorted(got, key=lambda x: (-x[1], x[0]))
        known = dict(plain_search(rows, query, len(rows)))
        assert all(abs(known[i] - score) < 1e-12 for i, score in got)
    assert hits >= 0.9 * 20 * len(found)


def test_ties_repeated_rows_and_unusable_vectors(spark):
    same, nan, infinite = [1, 2, 0], [1, float("nan"), 0], [float("inf"), 1, 0]
    rows = [(i, same) for i in range(30)] + [(3, same), (None, same)]
    rows += [(40, None), (60, []), (80, [0, 0, 0]), (100, [1, None, 2]), (120, nan), (140, infinite), (160, [1, 2])]
    found = search(spark, rows)
    assert {q: [i for i, _ in got] for q, got in found.items()} == {0: list(range(1, 21)), 20: list(range(20))}


def test_few_vectors_are_all_returned(spark):
    rows = [(0, [1, 0]), (1, [0, 1]), (2, [-1, 0]), (3, [5, 5])]
    assert search(spark, rows) == {0: [(3, 5.0), (1, 0.0), (2, -1.0)]}
    assert search(spark, rows[:1]) == {}
    assert search(spark, []) == {}
