"""Vector search and dedup against brute force, on vectors made up for the tests."""

import numpy as np
import pytest

from lograft.llm.neighbours import nearest_neighbours
from lograft.llm.vector_dedup import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, score string, shard int"
ODD = [(9001, None, 1), (9002, [0.0] * 16, 1), (9003, [float("nan")] * 16, 1), (9004, [None] * 16, 1), (None, [1.0] * 16, 1), (9005, [1.0] * 16, None)]


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((300, 16))
    near = base[:40] + rng.standard_normal((40, 16)) * 0.03
    many = np.repeat(base[:1], 60, axis=0)  # one vector that many rows repeat
    m = np.concatenate([base, near, many]).astype(np.float32)
    return [(i, v.tolist(), i % 2 if i >= 340 else i % 3) for i, v in enumerate(m)]


def cosines(rows):
    m = np.array([r[1] for r in rows], dtype=float)
    m /= np.linalg.norm(m, axis=1)[:, None]
    return m @ m.T


def test_neighbours_reach_the_recall_asked(spark, rows):
    df = spark.createDataFrame([(*r, "", 0) for r in rows + ODD], SCHEMA)
    got = {}
    for r in nearest_neighbours(df, df.where("vec_id % 20 = 0"), shard_rows=100, query_rows=7).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    cos, hits = cosines(rows), 0
    for q in range(0, len(rows), 20):
        true = sorted((-round(cos[q, i], 12), i) for i in range(len(rows)) if i != q)[:5]
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
        assert all(abs(s - cos[q, i]) < 1e-9 for i, s in got[q].values())
        hits += len({i for _, i in true} & {i for i, _ in got[q].values()})
    assert hits >= 0.9 * 5 * len(got)


def test_few_candidates_are_all_returned(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    got = [(r.vec_id, r.score) for r in nearest_neighbours(df, df.where("vec_id = 1")).orderBy("rank").collect()]
    assert got == [(2, 0.0), (3, -1.0)]
    assert nearest_neighbours(df.limit(0), df).count() == 0


@pytest.mark.parametrize("shard_rows", [8192, 120])
def test_duplicate_vectors_equal_brute_force(spark, rows, shard_rows):
    df = spark.createDataFrame([(*r, "", 0) for r in rows + ODD], SCHEMA)
    got = {r.vec_id: r for r in near_duplicate_vectors(df, shard_rows=shard_rows).collect()}
    label = np.array([r[2] for r in rows])
    linked = (cosines(rows) >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.array([min([root[i], *root[linked[i]]]) for i in range(len(rows))])
    assert [got[i].n_links for i in range(len(rows))] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(len(rows))] == root.tolist()
    assert all(got[i[0]].n_links == 0 for i in ODD) and len(got) == len(rows) + len(ODD)
    assert near_duplicate_vectors(df.limit(0)).count() == 0


@pytest.mark.parametrize("shard_rows", [8192, 150])
def test_clumps_joined_by_their_farthest_links_are_one_group(spark, shard_rows):
    rng = np.random.default_rng(5)
    angle = np.concatenate([rng.uniform(0, 0.04, 150), rng.uniform(0.2, 0.24, 150), rng.uniform(0.9, 0.94, 150)])
    m = np.stack([np.cos(angle), np.sin(angle), *rng.normal(0, 0.001, (6, len(angle)))], axis=1)
    df = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(m)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_duplicate_vectors(df, shard_rows=shard_rows).collect()}
    linked = cosines([(i, v) for i, v in enumerate(m)]) >= 0.98
    assert linked[:150, 150:300].any()
    assert [got[i].n_links for i in range(len(m))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i].component_id for i in range(len(m))] == [0] * 300 + [300] * 150
