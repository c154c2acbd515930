"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. The
number of sign changes in its Sturm sequence tells how many eigenvalues lie
below a point, so bisection finds any of them; inverse iteration then gives
their vectors. Vectors of eigenvalues that lie close together are made
orthogonal to each other. The work grows with the cube of the matrix's width
and happens once, on the driver.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
#: Eigenvalues closer than this share of the matrix norm form a cluster.
CLUSTER = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, side diagonal and the reflections that lead there."""
    a = np.array(matrix, dtype=float)
    mirrors = []
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size > 0:
            mirror /= size
            a[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
        mirrors.append(mirror)
    return np.diag(a).copy(), np.diag(a, 1).copy(), mirrors


def count_below(diagonal: np.ndarray, side: np.ndarray, points: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix lie below each point."""
    least = EPS * EPS * max(1.0, float(np.max(side * side, initial=0.0)))
    pivot = np.full(len(points), np.inf)
    found = np.zeros(len(points), dtype=int)
    for d, e in zip(diagonal, np.r_[0.0, side]):
        pivot = d - points - e * e / pivot
        pivot = np.where(np.abs(pivot) < least, -least, pivot)
        found += pivot < 0
    return found


def leading_eigenvalues(diagonal: np.ndarray, side: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` greatest eigenvalues, falling, by bisection."""
    reach = np.abs(np.r_[0.0, side]) + np.abs(np.r_[side, 0.0])
    low = np.full(count, np.min(diagonal - reach))
    high = np.full(count, np.max(diagonal + reach))
    rank = len(diagonal) - np.arange(count)                 # that many eigenvalues are not greater
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, side, middle) >= rank
        high = np.where(above, middle, high)
        low = np.where(above, low, middle)


def solve_shifted(diagonal: np.ndarray, side: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` by elimination with row exchanges."""
    n = len(diagonal)
    main, up, up2, x = diagonal - shift, np.r_[side, 0.0], np.zeros(n), right.copy()
    for i in range(n - 1):
        below, main_next, up_next = side[i], main[i + 1], up[i + 1]
        if abs(below) > abs(main[i]):
            factor = main[i] / below
            main[i + 1], up[i + 1] = up[i] - factor * main_next, -factor * up_next
            main[i], up[i], up2[i] = below, main_next, up_next
            x[i], x[i + 1] = x[i + 1], x[i] - factor * x[i + 1]
        else:
            factor = below / (main[i] if abs(main[i]) > least else least)
            main[i + 1] -= factor * up[i]
            x[i + 1] -= factor * x[i]
    for i in range(n - 1, -1, -1):
        rest = x[i] - (up[i] * x[i + 1] if i + 1 < n else 0.0) - (up2[i] * x[i + 2] if i + 2 < n else 0.0)
        x[i] = rest / (main[i] if abs(main[i]) > least else least)
    return x


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues, falling, and their unit vectors as rows."""
    diagonal, side, mirrors = tridiagonal(matrix)
    size = len(diagonal)
    values = leading_eigenvalues(diagonal, side, min(count, size))
    norm = float(np.max(np.abs(diagonal), initial=0.0) + 2 * np.max(np.abs(side), initial=0.0)) or 1.0
    random = np.random.default_rng(0)
    found = np.empty((len(values), size))
    start = 0                                               # where the present cluster starts
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER * norm:
            start = k
        vector = random.standard_normal(size)
        for _ in range(4):
            vector = solve_shifted(diagonal, side, value, vector / np.linalg.norm(vector), EPS * norm)
            for _ in range(2):
                vector -= (found[start:k] @ vector) @ found[start:k]
        found[k] = vector / np.linalg.norm(vector)
    for k in range(len(mirrors) - 1, -1, -1):
        found[:, k + 1:] -= 2 * np.outer(found[:, k + 1:] @ mirrors[k], mirrors[k])
    return values, found
