import numpy as np
import pytest
from actigrade.llm.spectrum import EigenvalueCounter, compute_top_eigenpairs
from actigrade.llm.whitening import identity_error

SPECTRA = {
    "spread": np.linspace(100, 1, 40),
    "graded": 10.0 ** -np.arange(10),
    "tied": [5, 5, 5, 3, 3, 1, 1, 1],
    "nearly tied": 1 + np.array([1e-3, 1e-6, 1e-9, 1e-12, 1e-13, 1e-14, 1e-15, 0]),
    "all equal": [2.0] * 20,
    "singular": [9, 4, 1, 0, 0, 0],
    "one": [7.0],
    "tiny": [3e-200, 1e-200],
}


def make_matrix_with_spectrum(spectrum, seed):
    """Build a symmetric matrix with the given eigenvalues. Seed 0 returns a diagonal matrix."""
    basis = (
        np.linalg.qr(np.random.default_rng(seed).normal(size=(len(spectrum),) * 2))[0]
        if seed
        else 1
    )
    return np.dot(
        np.dot(basis, np.diag(np.array(spectrum, float))), np.transpose(basis)
    )


def assert_valid_whitening(report_df, vectors):
    """Validate a whitening report against LAPACK and exact integer arithmetic. `vectors` maps ids to integer vectors."""
    unique_vectors = np.unique(list(vectors.values()), axis=0)
    rows = np.array([vectors[vec_id] for vec_id in sorted(vectors)])
    n = len(unique_vectors)
    sums = unique_vectors.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(unique_vectors.T, bias=True))
    num_components = min(16, np.count_nonzero(variances > 1e-9))
    expected = (
        (n * rows - sums) / n @ components / np.sqrt(np.maximum(variances, 1e-9))
    )[:, ::-1][:, :num_components]
    actual = report_df.toPandas().pivot(index="vec_id", columns="component")
    assert list(actual.index) == sorted(vectors) and list(actual.whitened) == list(
        range(1, num_components + 1)
    )
    signs = np.sign((actual.whitened.to_numpy() * expected).sum(axis=0))
    assert np.abs(actual.whitened.to_numpy() - signs * expected).max() < 1e-8
    assert np.allclose(
        actual.explained,
        variances[::-1][:num_components] / variances.sum(),
        rtol=1e-10,
        atol=0,
    )
    assert (
        actual.deviation[num_components].tolist()
        == ((n * rows - sums).astype(object) ** 2).sum(axis=1).tolist()
    )
    assert (actual.n == n).all(axis=None) and (actual.identity_error < 1e-10).all(
        axis=None
    )


@pytest.mark.parametrize("size", [1, 2, 3, 30])
def test_counts_eigenvalues_above_shift(size):
    random_matrix = np.random.default_rng(size).normal(size=(size, size))
    matrix = random_matrix + random_matrix.T
    counter = EigenvalueCounter(matrix)
    eigenvalues = np.linalg.eigvalsh(matrix)
    for shift in [*(eigenvalues - 1e-10), *(eigenvalues + 1e-10), *matrix.diagonal()]:
        assert counter.above(shift) == np.count_nonzero(eigenvalues > shift)


@pytest.mark.parametrize("name", SPECTRA)
def test_top_eigenpairs_are_sorted_and_accurate_to_double_precision(name):
    expected = np.array([value for value in SPECTRA[name] if value][:16], float)
    for seed in range(12):
        matrix = make_matrix_with_spectrum(SPECTRA[name], seed)
        eigenvalues, eigenvectors = compute_top_eigenpairs(matrix, 16)
        assert np.abs(eigenvalues - expected).max() < 1e-12 * expected[0]
        assert (
            np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
            < 1e-12 * expected[0]
        )
        assert (
            np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max()
            < 1e-13
        )


def test_isolated_eigenvalues_converge_in_few_iterations(monkeypatch):
    original_solve, solve_calls = np.linalg.solve, []
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: solve_calls.append(1) or original_solve(*args)
    )
    compute_top_eigenpairs(make_matrix_with_spectrum(SPECTRA["spread"], 1), 16)
    assert len(solve_calls) < 7 * 16
