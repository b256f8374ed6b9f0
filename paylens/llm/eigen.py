"""Leading eigenvalues and eigenvectors of a symmetric matrix.

The matrix is brought to tridiagonal form by Householder reflections. Counting
the sign changes of a Sturm sequence tells how many eigenvalues lie below a
number, and bisection closes in on those wanted. Inverse iteration gives their
vectors; vectors of eigenvalues that lie close together are made orthogonal to
each other as they are found.
"""

from __future__ import annotations

import numpy as np

CLOSE = 1e-3
ROUNDS = 4


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Diagonal, off-diagonal and the unit reflection vectors that lead back."""
    a = np.array(matrix, float)
    n, off, reflections = len(a), [], []
    for k in range(n - 1):
        column = a[k + 1 :, k].copy()
        length = np.linalg.norm(column)
        column[0] += np.copysign(length, column[0])
        size = np.linalg.norm(column)
        v = column / size if size else column
        off.append(-np.copysign(length, a[k + 1, k]))
        reflections.append(v)
        rest = a[k + 1 :, k + 1 :]
        p = rest @ v
        w = p - (v @ p) * v
        rest -= 2 * (np.outer(v, w) + np.outer(w, v))
    return np.diagonal(a).copy(), np.array(off), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """How many eigenvalues of the tridiagonal matrix are less than each limit."""
    pivot = diagonal[0] - limits
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off):
        least = np.finfo(float).eps * abs(e)
        pivot = d - limits - e * (e / np.where(np.abs(pivot) < least, -least, pivot)) if e else d - limits
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` largest eigenvalues, falling, each as close as doubles allow."""
    reach = np.abs(np.concatenate([off, [0]])) + np.abs(np.concatenate([[0], off]))
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    low, high = low - 1e-15 * np.abs(low), high + 1e-15 * np.abs(high)
    smaller = len(diagonal) - 1 - np.arange(k)
    while True:
        middle = low + (high - low) / 2
        if ((middle <= low) | (middle >= high)).all():
            return middle
        below = count_below(diagonal, off, middle) <= smaller
        low, high = np.where(below, middle, low), np.where(below, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray, least: float) -> np.ndarray:
    """Solve ``(T - shift) x = right`` with row exchanges; pivots are at least ``least``, so a singular matrix gives a long ``x``."""
    n = len(diagonal)
    upper = np.zeros((n, 3))
    x = right.astype(float).copy()
    row = [diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0]
    for i in range(n - 1):
        below = [off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0.0]
        if abs(below[0]) > abs(row[0]):
            row, below = below, row
            x[i], x[i + 1] = x[i + 1], x[i]
        if abs(row[0]) < least:
            row[0] = least
        factor = below[0] / row[0]
        upper[i] = row
        x[i + 1] -= factor * x[i]
        row = [below[1] - factor * row[1], below[2] - factor * row[2], 0.0]
    upper[-1] = [row[0] if abs(row[0]) >= least else least, 0, 0]
    for i in reversed(range(n)):
        x[i] = (x[i] - upper[i, 1] * (x[i + 1] if i + 1 < n else 0) - upper[i, 2] * (x[i + 2] if i + 2 < n else 0)) / upper[i, 0]
    return x


def leading_components(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    n, k = len(matrix), min(k, len(matrix))
    if not matrix.any():
        return np.zeros(k), np.eye(n, k)
    diagonal, off, reflections = tridiagonal(matrix)
    values = largest_eigenvalues(diagonal, off, k)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0), np.finfo(float).tiny)
    vectors, cluster, rng = np.zeros((n, k)), 0, np.random.default_rng(1)
    for i, value in enumerate(values):
        if i and values[i - 1] - value > CLOSE * norm:
            cluster = i
        x = rng.uniform(0.5, 1.0, n)
        for _ in range(ROUNDS):
            x = solve_shifted(diagonal, off, value, x, np.finfo(float).eps * norm)
            for _ in range(2):
                near = vectors[:, cluster:i]
                x = x / np.linalg.norm(x)
                x = x - near @ (near.T @ x)
            x = x / np.linalg.norm(x)
        vectors[:, i] = x
    for j in reversed(range(len(reflections))):
        v = reflections[j]
        vectors[j + 1 :] -= 2 * np.outer(v, v @ vectors[j + 1 :])
    return values, vectors
