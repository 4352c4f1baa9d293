"""Leading eigenvalues and eigenvectors of a symmetric matrix, by tridiagonal form, bisection and inverse iteration."""

from __future__ import annotations

import numpy as np

CLUSTER = 1e-3  # eigenvalues closer than this share of the largest one have their vectors made orthogonal explicitly
SOLVES = 4
_EPS = np.finfo(float).eps


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, off-diagonal and the orthogonal ``q`` with ``matrix = q @ t @ q.T``, by Householder reflections."""
    a, q = np.array(matrix, float), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if not length:
            continue
        end = -np.copysign(length, v[0])
        v[0] -= end
        v /= np.linalg.norm(v)
        rest = a[k + 1:, k + 1:]
        image = rest @ v
        w = 2 * (image - (v @ image) * v)
        rest -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k], a[k + 2:, k] = end, 0
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def _below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray, least: float) -> np.ndarray:
    """How many eigenvalues lie below each ``x``: the negative terms of the Sturm sequence."""
    count, term = np.zeros(len(x), int), np.ones(len(x))
    for d, b in zip(diagonal, np.concatenate([[0.0], off])):
        term = d - x - b * b / term
        term[np.abs(term) < least] = -least
        count += term < 0
    return count


def _leading_values(diagonal: np.ndarray, off: np.ndarray, count: int, scale: float) -> np.ndarray:
    low, high = np.full(count, -scale), np.full(count, scale)
    wanted = len(diagonal) - np.arange(count)  # eigenvalues up to the one looked for
    while (high - low).max() > 2 * _EPS * scale:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        enough = _below(diagonal, off, middle, scale * _EPS**2) >= wanted
        high, low = np.where(enough, middle, high), np.where(enough, low, middle)
    return (low + high) / 2


def _solve(diagonal: np.ndarray, off: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """The solution for a nearly singular tridiagonal matrix, by elimination with row exchanges."""
    n = len(diagonal)
    below = [*off.tolist(), 0.0]
    rows = []
    current = (float(diagonal[0]), below[0], 0.0, float(right[0]))
    for i in range(1, n):
        following = (below[i - 1], float(diagonal[i]), below[i], float(right[i]))
        if abs(following[0]) > abs(current[0]):
            current, following = following, current
        pivot = current[0] if abs(current[0]) > least else least
        factor = following[0] / pivot
        rows.append((pivot, *current[1:]))
        current = (following[1] - factor * current[1], following[2] - factor * current[2], 0.0, following[3] - factor * current[3])
    rows.append((current[0] if abs(current[0]) > least else least, *current[1:]))
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        pivot, one, two, value = rows[i]
        x[i] = (value - one * x[i + 1] - two * x[i + 2]) / pivot
    return x[:n]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get orthogonal vectors of their common space.
    """
    count, size = min(count, len(matrix)), np.abs(matrix).max(initial=0.0)
    if not count or not size:
        return np.zeros(count), np.eye(len(matrix))[:count]
    diagonal, off, q = tridiagonal(matrix / size)
    edges = np.abs(np.concatenate([off, [0.0]])) + np.abs(np.concatenate([[0.0], off]))
    scale = float((np.abs(diagonal) + edges).max()) * (1 + 8 * _EPS)
    values = _leading_values(diagonal, off, count, scale)
    rng, vectors = np.random.default_rng(5), np.zeros((count, len(matrix)))
    for k, value in enumerate(values):
        near = vectors[:k][np.abs(values[:k] - value) <= CLUSTER * scale]
        x = rng.standard_normal(len(matrix))
        for _ in range(SOLVES):
            x = _solve(diagonal - value, off, x, scale * _EPS)
            x /= np.abs(x).max()
            for _ in range(2):
                x -= near.T @ (near @ x)
            x /= np.linalg.norm(x)
        vectors[k] = x
    return values * size, vectors @ q.T
