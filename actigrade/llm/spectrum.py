"""Compute the top eigenpairs of a covariance matrix by spectrum slicing (Parlett, The Symmetric Eigenvalue Problem).

By Sylvester's law of inertia, the positive pivots in the LDL^T factorisation of `V - shift * I` count the eigenvalues
above the shift. Bisection on that count isolates an eigenvalue, Rayleigh quotient iteration converges to it cubically,
and two more counts verify its index. The counts are computed in an orthogonal basis in which V is tridiagonal: the
inertia is unchanged, and each factorisation is linear in the dimension and stable without pivoting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

EPSILON = np.finfo(float).eps
MAX_ITERATIONS = 200

# Eigenvalues below this fraction of the trace are indistinguishable from rounding error.
RELATIVE_TOLERANCE = 1e-11


class EigenvalueCounter:
    """Counts the eigenvalues of a symmetric matrix above a given shift."""

    def __init__(self, matrix: np.ndarray):
        reduced = matrix.copy()
        for column in range(len(matrix) - 2):
            reflector = reduced[column + 1 :, column].copy()
            submatrix = reduced[column + 1 :, column + 1 :]
            if (
                abs(signed_norm := np.copysign(np.linalg.norm(reflector), reflector[0]))
                > EPSILON**2
            ):
                reflector[0] += signed_norm
                reflector /= np.linalg.norm(reflector)
                product = submatrix @ reflector
                update = np.outer(
                    reflector, 2 * (product - (reflector @ product) * reflector)
                )
                submatrix -= update + update.T
                reduced[column + 1, column] = -signed_norm
        self.rows = list(
            zip(
                reduced.diagonal().tolist(),
                [0.0, *(reduced.diagonal(-1) ** 2).tolist()],
            )
        )

    def above(self, shift: float) -> int:
        """Count the eigenvalues above `shift`, as the positive entries of D where LDL^T is the shifted matrix."""
        num_positive, pivot = 0, 1.0
        for diagonal, subdiagonal_sq in self.rows:
            pivot = diagonal - shift - subdiagonal_sq / pivot or -(EPSILON**2)
            num_positive += pivot > 0
        return num_positive


@dataclass
class EigenvalueInterval:
    """An interval that brackets the `number`-th largest eigenvalue, with the eigenvalue counts above each endpoint."""

    inertia: EigenvalueCounter
    number: int
    low: float
    high: float

    def __post_init__(self):
        self.above_low, self.above_high = self.inertia.above(
            self.low
        ), self.inertia.above(self.high)

    @property
    def middle(self) -> float:
        """The midpoint, where the interval is bisected next."""
        return (self.low + self.high) / 2

    def is_certified(self) -> bool:
        """Return whether the counts prove that the interval contains the eigenvalue."""
        return self.above_high < self.number <= self.above_low

    def halve(self) -> None:
        """Bisect the interval, keeping the half that contains the eigenvalue."""
        if (num_above := self.inertia.above(self.middle)) >= self.number:
            self.low, self.above_low = self.middle, num_above
        else:
            self.high, self.above_high = self.middle, num_above


def compute_top_eigenpairs(
    covariance: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` eigenvalues in descending order, and their orthonormal eigenvectors as rows.

    Each eigenvector's largest-magnitude entry is positive. Zero-variance directions are omitted. Repeated eigenvalues
    get an arbitrary orthonormal basis of their eigenspace.
    """
    values = []
    vectors = np.zeros((0, len(covariance)))
    trace = covariance.trace()
    if not np.isfinite(trace):
        raise ValueError(
            "The covariance overflows double precision; scale the vectors down"
        )
    if trace <= 0:
        return np.zeros(0), vectors
    matrix = covariance / trace
    counter = EigenvalueCounter(matrix)
    tolerance = 8 * len(matrix) * EPSILON * np.linalg.norm(matrix)
    for index in range(1, min(count, counter.above(RELATIVE_TOLERANCE)) + 1):
        interval = EigenvalueInterval(
            counter, index, 0.0, values[-1] + 4 * tolerance if values else 2.0
        )
        while (
            interval.above_low - interval.above_high > 1
            and interval.high - interval.low > tolerance
        ):
            interval.halve()
        value, vector = _rayleigh_iteration(matrix, interval, vectors, tolerance)
        values.append(value)
        vectors = np.vstack(
            [vectors, vector * np.sign(vector[np.abs(vector).argmax()])]
        )
    return np.array(values) * trace, vectors


def _rayleigh_iteration(
    matrix: np.ndarray,
    interval: EigenvalueInterval,
    prev_vectors: np.ndarray,
    tolerance: float,
) -> tuple[float, np.ndarray]:
    """Find the eigenpair in `interval`, falling back to the midpoint when the quotient leaves the shrinking bracket."""

    def orthogonalize(vector: np.ndarray) -> np.ndarray:
        return vector - prev_vectors.T @ (prev_vectors @ vector)

    vector, shift = (
        np.random.default_rng(interval.number).standard_normal(len(matrix)),
        interval.middle,
    )
    for _ in range(MAX_ITERATIONS):
        try:
            vector = np.linalg.solve(
                matrix - shift * np.eye(len(matrix)), orthogonalize(vector)
            )
        except np.linalg.LinAlgError:
            shift += tolerance / 4
            continue
        # One pass is not enough if the vector is nearly parallel to a previous one with almost the same eigenvalue.
        vector = orthogonalize(orthogonalize(vector))
        vector /= np.linalg.norm(vector)
        quotient = vector @ matrix @ vector
        if (
            np.linalg.norm(orthogonalize(matrix @ vector - quotient * vector))
            <= tolerance
        ):
            margin = 2 * tolerance
            if EigenvalueInterval(
                interval.inertia, interval.number, quotient - margin, quotient + margin
            ).is_certified():
                return quotient, vector
        interval.halve()
        shift = (
            quotient if interval.low < quotient <= interval.high else interval.middle
        )
    raise ArithmeticError(f"Eigenvalue {interval.number} could not be certified")
