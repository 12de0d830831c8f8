"""The embedding join against a comparison of all pairs, on made-up vectors."""

import numpy as np
import pytest

from basketlake.llm.embedding_join import join_near_embeddings

SCHEMA = "vec_id bigint, embedding array<float>, job string, rep int"


def expected(rows, cosine=0.95):
    """Links and components by comparing every vector with every other."""
    def sound(v):
        return v is not None and any(v) and all(x is not None and np.isfinite(x) for x in v)

    ids, vectors = [r[0] for r in rows], [r[1] for r in rows]
    near = np.zeros((len(rows), len(rows)), bool)
    for i, x in enumerate(vectors):
        for j, y in enumerate(vectors):
            if i != j and sound(x) and sound(y) and len(x) == len(y):
                x64, y64 = (np.array(v, np.float32).astype(float) for v in (x, y))
                near[i, j] = x64 @ y64 >= cosine * np.linalg.norm(x64) * np.linalg.norm(y64)
    root = list(ids)
    for _ in rows:
        root = [min([root[i]] + [root[j] for j in np.flatnonzero(near[i])]) for i in range(len(rows))]
    return sorted((i, int(n), r, i == r) for i, n, r in zip(ids, near.sum(axis=1), root))


def made_up_vectors(dims):
    rng = np.random.default_rng(dims)
    base = rng.normal(size=(25, dims))
    rows = [v for v in base]
    for k in range(120):   # neighbours on both sides of the threshold, of any length
        v = base[k % 25] / np.linalg.norm(base[k % 25])
        noise = rng.normal(size=dims)
        noise *= rng.uniform(0.05, 0.5) / np.linalg.norm(noise)
        rows.append((v + noise) * 10 ** rng.uniform(-3, 3))
    rows += [rows[3]] * 5 + [rows[30]] * 2
    return [v.tolist() for v in rows]


@pytest.mark.parametrize("dims", [3, 64])
def test_links_equal_those_of_all_pairs(spark, dims):
    odd = [None, [], [0.0] * dims, [None] * dims, [float("nan")] + [1.0] * (dims - 1),
           [float("inf")] + [1.0] * (dims - 1), [1.0, 2.0], [2.0, 4.0]]
    rows = [((k * 37) % 1009, v, "x", 1) for k, v in enumerate(made_up_vectors(dims) + odd)]
    found = join_near_embeddings(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_cells_divided_among_tasks_give_the_same_links(spark, monkeypatch):
    monkeypatch.setattr("basketlake.llm.embedding_join.TILE", 40)
    rows = [(k, v, "x", 1) for k, v in enumerate(made_up_vectors(16))]
    found = join_near_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == expected(rows)


def test_no_vectors_and_no_ids(spark):
    assert join_near_embeddings(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, [1.0, 0.0], "x", 1), (4, [1.0, 0.0], "x", 1)]
    found = join_near_embeddings(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in found} == {(None, 0, None, True), (4, 0, 4, True)}
