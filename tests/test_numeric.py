"""Factorizations and similarities against NumPy on small matrices and the sample tables."""

import numpy as np
import pandas as pd
import pytest

from pressbox.operators import  spectral


def _dense(rows, users, items):
    a = np.zeros((len(users), len(items)))
    for u, t, r in rows:
        a[users.index(u), items.index(t)] = r
    return a


def _reference_factors(a, k):
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    v = vt.T[:, :k] * s[:k]
    for j in range(v.shape[1]):
        col = vt.T[:, j]
        if col[np.argmax(np.abs(col))] < 0:
            v[:, j] = -v[:, j]
    return v / np.linalg.norm(v, axis=1, keepdims=True)


@pytest.mark.parametrize("width, most", [(1024, 3072), (64, 192)])
def test_leading_vectors_match_numpy_over_several_blocks(spark, width, most):
    draw = np.random.default_rng(4)
    a = np.zeros((2300, 1300))
    np.add.at(a, (draw.integers(0, 2300, 30_000), draw.zipf(1.4, 30_000) % 1200), draw.random(30_000))
    i, j = np.nonzero(a)
    entries = spark.createDataFrame(pd.DataFrame({"row_idx": i, "col_idx": j, "value": a[i, j]}))
    singular, vectors = spectral.leading_vectors(spectral.tiles_of(entries).checkpoint(), 1300, 8, width, most)
    _, want, v = np.linalg.svd(a, full_matrices=False)
    assert singular == pytest.approx(want[:8], rel=1e-9)
    found = np.zeros((1300, 8))
    for row in spectral.factor_rows(vectors).collect():
        found[row.idx] = row.loadings
    assert np.abs((found * v[:8].T).sum(axis=0)) == pytest.approx(np.ones(8), abs=1e-8)


def test_inner_products_reach_the_driver_as_one_finished_sum(spark, monkeypatch):
    blocks = np.random.default_rng(5).random((6, spectral.BLOCK, 3))
    rows = spark.createDataFrame([(b, bytearray(x.tobytes())) for b, x in enumerate(blocks)], "b int, x binary").repartition(6, "b")
    received, to_arrow = [], type(rows).toArrow
    monkeypatch.setattr(type(rows), "toArrow", lambda df: received.append(to_arrow(df)) or received[-1])
    factor = spectral.Factor(rows, 3)
    found = spectral.product([factor], factor)
    assert found == pytest.approx(sum(x.T @ x for x in blocks))
    assert sum(map(len, received[0]["x"].to_pylist())) == found.nbytes


def test_many_factors_are_combined_by_one_shuffle(spark, monkeypatch, capsys):
    block = np.random.default_rng(6).random((spectral.BLOCK, 2))
    factor = spectral.Factor(spark.createDataFrame([(0, bytearray(block.tobytes()))], "b int, x binary"), 2)
    monkeypatch.setattr(spectral, "write_through", lambda table, job: table)
    found = spectral.combine([factor] * 6, [np.eye(2) * n for n in range(6)], "test").rows
    assert np.frombuffer(found.first()["x"]).reshape(-1, 2) == pytest.approx(15 * block)
    capsys.readouterr()
    found.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
