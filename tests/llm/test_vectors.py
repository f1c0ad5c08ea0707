"""Operators on vectors against comparing all pairs."""

import numpy as np
import pytest

from tablework.llm import embeddings, topk

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((150, 16))
    near = base[:60] + 0.05 * rng.standard_normal((60, 16))
    whole = np.concatenate([base, near, base[:20], np.repeat(base[:1], 30, 0) + 0.02 * rng.standard_normal((30, 16))]).astype(np.float32)
    return [(i, v.tolist(), i % 60 % 3) for i, v in enumerate(whole)]


# null, zero, non-finite, shorter and unlabelled vectors
ODD = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [1.0, 2.0], 1), (905, [1.0] * 16, None), (906, [1.0] * 16, None)]


def test_near_duplicates(spark, vectors):
    found = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(vectors + ODD, SCHEMA)).collect()}
    x, labels = np.array([v for _, v, _ in vectors], float), np.array([k for *_, k in vectors])
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    group = np.arange(len(x))
    for _ in x:
        group = np.where(links, group, len(x)).min(1)
    for i in range(len(x)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (links[i].sum() - 1, group[i], group[i] == i)
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, *_ in ODD)
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_that_share_a_direction(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((12_000, 64)) + 2.5 * np.ones(64)  # a mean cosine of about 0.86
    x /= np.linalg.norm(x, axis=1)[:, None]
    # a partner at cosine 0.96 for each of the first 1000
    side = rng.standard_normal((1000, 64))
    side -= (side * x[:1000]).sum(1)[:, None] * x[:1000]
    x = np.concatenate([x, 0.96 * x[:1000] + 0.28 * side / np.linalg.norm(side, axis=1)[:, None]])
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    links = (x @ x.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicate_vectors(table, min_cosine=0.95).collect()}
    assert links.sum() >= 2000
    assert sum(found[i] for i in range(len(x))) >= 0.999 * links.sum()


def test_top_k(spark, vectors):
    whole = [(i, [int(256 * c // 1) for c in v]) for i, v, _ in vectors]
    table = spark.createDataFrame([*whole, (900, None), (901, [None, 1])], "id long, vector array<long>")
    found = [tuple(r) for r in topk.top_k(table.where("id % 50 = 0"), table, 5).collect()]
    want = []
    for i, q in whole[::50]:
        best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in whole if j != i)[:5]
        want += [(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)]
    assert sorted(found) == sorted(want)
    few = table.where("id < 3")
    assert topk.top_k(few, few).count() == 6 and topk.top_k(table.limit(0), table).count() == 0 and topk.top_k(few, table.limit(0)).count() == 0


def test_top_k_skips_blocks_of_other_vectors():
    rng = np.random.default_rng(6)
    x = (np.rint(100 * rng.standard_normal((40, 32)))[rng.integers(0, 40, 20_480)] + np.rint(4 * rng.standard_normal((20_480, 32)))).astype(np.int64)
    x = x[np.argsort(topk.curve_keys(x), kind="stable")]
    ids, asked = np.arange(len(x)), x[::512]
    scores, found = np.full((40, 5), topk._NONE), np.zeros((40, 5), np.int64)
    compared = topk.search_blocks(ids[::512], asked, ids, x, scores, found)
    assert compared < 40 * 40 / 4  # there are 40 queries and 40 blocks
    products = asked @ x.T
    products[np.arange(40), ids[::512]] = -(10**12)
    assert (scores == -np.sort(-products, 1)[:, :5]).all()
