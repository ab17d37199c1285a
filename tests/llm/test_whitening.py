"""Whitened embeddings against numpy's own eigenvalues and exact fractions, on made-up vectors."""

import math

import numpy as np
import pytest

from vigil.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, id string, x string, k string"


def whitened(spark, rows, components=3):
    return whitening.whiten(spark.createDataFrame([(*r, "a", "b", "c") for r in rows], SCHEMA).repartition(3), components).collect()


def test_components_agree_with_numpy(spark):
    rng = np.random.default_rng(4)
    good = [(i, v.tolist()) for i, v in enumerate((rng.normal(size=(300, 6)) * [3, 2, 1, .5, .1, .1]).astype(np.float32))]
    good += [good[0], (None, good[1][1]), (3, good[2][1])]
    nan, inf = float("nan"), float("inf")
    odd = [(900, None), (901, []), (902, [1.0] * 5 + [None]), (903, [nan] * 6), (904, [inf] + [0.0] * 5), (905, [1.0])]
    found = whitened(spark, good + odd, 4)
    x = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v in good])
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, axes = (part[..., ::-1] for part in np.linalg.eigh(covariance))
    assert len(found) == 4 * n and {r["n"] for r in found} == {n}
    for k in range(4):
        mine = sorted((str(r["vec_id"]), int(r["deviation"]), r["whitened"]) for r in found if r["component"] == k + 1)
        plain = centred @ axes[:, k] / math.sqrt(values[k])
        for sign in (1, -1):
            other = sorted((str(i), int(((n * row - sums) ** 2).sum()), sign * p) for (i, _), row, p in zip(good, x, plain))
            if np.allclose([m[2] for m in mine], [o[2] for o in other], atol=1e-9):
                assert [m[:2] for m in mine] == [o[:2] for o in other]
                break
        else:
            raise AssertionError(f"component {k + 1} differs")
        assert next(r["explained"] for r in found if r["component"] == k + 1) == pytest.approx(values[k] / np.trace(covariance))
    assert max(r["identity_error"] for r in found) < 1e-9


def test_large_entries_stay_exact(spark):
    rows = [(i, [float(2**30 * (i % 3)), float(i), -1e9 * i]) for i in range(7)]
    found = whitened(spark, rows)
    x = [[math.floor(1024 * float(np.float32(c))) + 100_000 for c in v] for _, v in rows]
    sums = [sum(column) for column in zip(*x)]
    assert {r["vec_id"]: int(r["deviation"]) for r in found} == {
        i: sum((7 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}


def test_vectors_without_spread_give_no_rows(spark):
    assert whitened(spark, []) == [] and whitened(spark, [(1, [1.0, 2.0])]) == []
    assert whitened(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, None)]) == []
    # All variance lies in one direction, so there is one component.
    assert {r["component"] for r in whitened(spark, [(i, [float(i), 2.0 * i]) for i in range(5)])} == {1}


@pytest.mark.parametrize("values", [[4, 4, 4, 1, 0.5], [4, 4 - 1e-12, 3, 3, 1], [5, 0, 0, 0, 0], [2], [3, 1]])
def test_equal_eigenvalues_keep_their_vectors_apart(values):
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0]
    matrix = axes @ np.diag(values) @ axes.T
    found, vectors = whitening.leading_components(matrix, 4)
    assert found == pytest.approx([v for v in sorted(values, reverse=True)[:4] if v], abs=1e-12)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
