"""Clusters and nearest neighbours against comparing everything."""

import numpy as np
import pytest

from tablework.llm import centroids, neighbours


@pytest.mark.parametrize("axes,bits", [(2, 4), (3, 3), (5, 2)])
def test_curve_steps_between_neighbouring_cells(axes, bits):
    cells = np.stack(np.meshgrid(*[np.arange(1 << bits)] * axes), -1).reshape(-1, axes)
    keys = centroids.hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def plain_clusters(x, c, rounds):
    for turn in range(rounds + 1):
        far = ((x[:, None] - c) ** 2).sum(2)
        nearest = far.argmin(1)
        if turn < rounds:
            c = np.array([x[nearest == i].sum(0) // max(1, (nearest == i).sum()) if (nearest == i).any() else c[i] for i in range(len(c))])
    return nearest, far.min(1), c


@pytest.mark.parametrize("spread", [4, 60])
def test_clusters(spark, spread):
    rng = np.random.default_rng(spread)
    x = np.rint(60 * rng.standard_normal((6, 12)))[rng.integers(0, 6, 3000)] + np.rint(spread * rng.standard_normal((3000, 12)))
    x = np.concatenate([x, x[:5]]).astype(np.int64)
    starts = x[[0, 1, 2, 3, 0, 5]]  # a repeated centroid stays without vectors
    odd = [(None, x[0].tolist()), (9000, None), (9001, [1]), (9002, [None] * 12)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "id long, vector array<long>")
    found, moved = centroids.cluster(table, starts, 3)
    nearest, far, c = plain_clusters(x, starts, 3)
    assert (moved == c).all()
    assert sorted(map(tuple, found.collect())) == list(zip(range(len(x)), nearest, far))


def test_blocks_of_similar_vectors_rule_out_centroids():
    rng = np.random.default_rng(1)
    middles = 100 * rng.standard_normal((16, 64))
    for i in range(16):
        block = np.rint(middles[i] + 5 * rng.standard_normal((256, 64))).astype(np.int64)
        nearest, compared = centroids.assign_block(block, block.min(0), block.max(0), np.rint(middles).astype(np.int64))
        assert compared == 0 and (nearest == i).all()


def test_embedding_clusters(spark, tmp_path):
    rng = np.random.default_rng(0)
    table = [(i, v.tolist(), 1) for i, v in enumerate(rng.standard_normal((50, 64)))]
    odd = [(100, None, 1), (101, [1.0] * 63, 1), (102, [float("nan")] * 64, None), (None, [1.0] * 64, 1)]
    for name, rows, n in [("some", table + odd, 50), ("few", table[:3] + odd, 3), ("none", odd, 0)]:
        # columns with the names that the job uses itself
        spark.createDataFrame([(*r, 7, 8) for r in rows], "vec_id long, embedding array<double>, label int, id int, cluster int").write.parquet(
            f"{tmp_path}/{name}/embeddings.parquet")
        found = centroids.embedding_clusters(spark, f"{tmp_path}/{name}").collect()
        assert sorted(r.vec_id for r in found) == list(range(n))
        assert {r.inertia for r in found} == ({sum(r.distance for r in found)} if n else set())
        assert all(r.cluster_inertia == sum(o.distance for o in found if o.cluster == r.cluster) for r in found)


def plain_neighbours(ids, x, queries, k):
    want = set()
    for q in queries:
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        order = [i for i in np.lexsort((ids, far)) if ids[i] != ids[q]][:k]
        want |= {(int(ids[q]), rank, int(ids[i]), float(far[i])) for rank, i in enumerate(order, 1)}
    return want


def test_neighbours_in_one_leaf_are_exact(spark):
    rng = np.random.default_rng(2)
    x = np.concatenate([rng.standard_normal((300, 8)), np.ones((200, 8))])
    odd = [(None, [1.0] * 8), (900, None), (901, [0.0] * 8), (902, [float("inf")] * 8), (903, [None] * 8), (3, x[3].tolist())]
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(x)] + [(*r, 1) for r in odd], "id long, vector array<double>, leaf int")
    found = neighbours.nearest_neighbours(table.where("id % 20 = 0"), table, 5)
    assert set(map(tuple, found.collect())) == plain_neighbours(np.arange(500), x, range(0, 500, 20), 5)
    few = table.where("id < 3")
    assert neighbours.nearest_neighbours(few, few).count() == 6
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
    assert neighbours.nearest_neighbours(few, table.limit(0)).count() == 0


@pytest.mark.parametrize("groups", [1, 40])
def test_recall(spark, groups):
    rng = np.random.default_rng(groups)
    x = (3 * rng.standard_normal((groups, 24)))[rng.integers(0, groups, 12_000)] + rng.standard_normal((12_000, 24))
    x[::3] = x[0]  # a third are copies
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<double>")
    found = {tuple(r) for r in neighbours.nearest_neighbours(table.where("id % 100 = 0"), table, 10).collect()}
    want = {(q, i, score) for q, _, i, score in plain_neighbours(np.arange(len(x)), x, range(0, len(x), 100), 10)}
    assert len(found) == 1200
    assert len({(q, i, score) for q, _, i, score in found} & want) >= 0.9 * len(want)
