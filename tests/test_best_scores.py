import numpy as np
import pytest

from quarry.operators.best_scores import Shelf, best_unseen


def _plain(users, ids, vectors, seen, k):
    scores = np.cumsum(users[:, None] * vectors[None], axis=2, dtype=np.float32)[:, :, -1]
    best = {}
    for u, row in enumerate(scores):
        order = [i for i in np.lexsort((ids, -row)) if (u, ids[i]) not in seen]
        best[u] = [int(ids[i]) for i in order[:k]]
    return best


@pytest.mark.parametrize("n", [7, 3_000, 9_000])
def test_a_shelf_finds_the_best_unseen_items_with_ties_by_id(n):
    draw = np.random.default_rng(1)
    ids, vectors = draw.permutation(3 * n)[:n].astype(np.int32), draw.normal(size=(n, 8)).astype(np.float32)
    vectors[::5] = vectors[0]
    users = draw.normal(size=(20, 8)).astype(np.float32)
    users[3] = 0
    by, which = np.nonzero(draw.random((20, n)) < 0.4)
    rows, found, _ = Shelf(ids, vectors.ravel()).best(users, by, ids[which], 10)
    want = _plain(users, ids, vectors, set(zip(by, ids[which])), 10)
    assert {u: found[rows == u].tolist() for u in range(20)} == want


def test_several_shelves_give_the_same_ranks(spark, monkeypatch):
    monkeypatch.setattr("quarry.operators.best_scores.SHELF_ITEMS", 12)
    draw = np.random.default_rng(2)
    users, vectors = draw.normal(size=(9, 4)).astype(np.float32), draw.normal(size=(50, 4)).astype(np.float32)
    table = lambda v: spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(v)], "id int, features array<float>")
    seen = {(u, m) for u in range(9) for m in range(50) if (u * m) % 3 == 0}
    rows = best_unseen(table(users), table(vectors), spark.createDataFrame(sorted(seen), "user_id bigint, movie_id bigint"), 4).collect()
    got = {u: [r.movie_id for r in sorted(rows, key=lambda r: r["rank"]) if r.user_id == u] for u in range(9)}
    assert got == _plain(users, np.arange(50), vectors, seen, 4)
