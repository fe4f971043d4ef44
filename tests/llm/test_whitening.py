import numpy as np
import pytest

from hazardcast.llm import spectra, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def polynomial(matrix):
    rests = [(p, spectra.polynomial_modulo(matrix, p).tolist()) for p in spectra.primes(2 * spectra.bound(matrix))]
    return spectra.combined(rests)


def test_polynomial_and_roots_of_known_eigenvalues():
    matrix = np.diag(np.array([5, 0, 5, 2, 5], object))
    assert polynomial(matrix) == [0, 250, -275, 105, -17, 1]
    roots = spectra.greatest_roots(polynomial(matrix), 8)
    assert [r / 2**spectra.PLACES for r in roots] == [5, 5, 5, 2]
    axes = spectra.eigenvectors(matrix, roots)
    assert axes @ axes.T == pytest.approx(np.eye(4)) and abs(axes[3]) == pytest.approx([0, 0, 0, 1, 0])


@pytest.mark.parametrize("width", [1, 2, 3, 17])
def test_roots_equal_those_of_floating_point(width):
    x = np.random.default_rng(width).integers(-90, 90, (60, width))
    matrix = (x.T @ x).astype(object)
    roots = [r / 2**spectra.PLACES for r in spectra.greatest_roots(polynomial(matrix), width)]
    assert roots == pytest.approx(np.linalg.eigvalsh(matrix.astype(float))[::-1], rel=1e-9)


def made_up_vectors():
    rng = np.random.default_rng(3)
    rows = [(i, (rng.normal(size=6) * [5, 3, 1, 1, .5, .1] + 40).tolist(), "x") for i in range(300)]
    odd = [(1, None, ""), (2, [1.0, None, 2.0, 3.0, 4.0, 5.0], ""), (3, [1.0] * 5 + [float("nan")], ""), (4, [float("inf")] * 6, ""),
           (5, [1.0, 2.0], ""), (6, [], "")]
    return rows + rows[:3] + [(None, rows[0][1], None)], odd


def test_whitened_vectors_equal_brute_force(spark):
    good, odd = made_up_vectors()
    found = whitening.whiten(spark.createDataFrame(good + odd, SCHEMA).repartition(5), 4, offset=100_000).collect()
    x = np.floor(1024 * np.array([v for _, v, _ in good], np.float32).astype(float)).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    assert sorted(int(r.deviation) for r in found) == sorted(((n * x - sums) ** 2).sum(axis=1).tolist())
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    wanted = {i: abs(w) for (i, _, _), w in zip(good, centred @ axes[:, :4] / np.sqrt(values[:4]), strict=True)}
    assert len(found) == n and all(abs(np.array(r.whitened)) == pytest.approx(wanted[r.vec_id], abs=1e-9) for r in found)
    assert found[0].explained == pytest.approx(values[:4] / values.sum()) and found[0].identity_error < 1e-12


def test_entries_beyond_machine_integers(spark):
    # Made-up entries whose products need more than 64 bits.
    rows = [(i, [float(i % 7) * 2**38, float(i % 5), 2.0**40]) for i in range(35)]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    x = [[1024 * int(c) for c in v] for _, v in rows]
    sums = [sum(column) for column in zip(*x, strict=True)]
    wanted = sorted(sum((35 * c - s) ** 2 for c, s in zip(v, sums, strict=True)) for v in x)
    assert sorted(int(r.deviation) for r in found) == wanted and found[0].identity_error < 1e-9 and len(found[0].whitened) == 2


def test_vectors_without_variance(spark):
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<float>")).collect()
    assert [(r.n, r.deviation, r.whitened, r.identity_error) for r in same] == [(2, 0, [], None)] * 2
    assert whitening.whiten(spark.createDataFrame(made_up_vectors()[1][:1], SCHEMA)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
