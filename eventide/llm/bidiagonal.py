"""Largest singular values of a small matrix and their right vectors, to full relative accuracy.

The matrix is made bidiagonal with Householder reflections. Its squared singular values
come from the differential quotient-difference algorithm with shifts (Fernando and
Parlett, 1994), which never subtracts and so keeps small values accurate, and the vectors
from twisted factorisations (Dhillon and Parlett, 2004).
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny
NOTHING = 1e-11  # singular values at most this much of the largest are rounding


def _reflector(x: np.ndarray) -> np.ndarray:
    """Unit vector v such that x - 2 v (v.x) has only its first entry."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    size = np.linalg.norm(v)
    return v / size if size else v


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and upper diagonal of B, and V, where the square ``matrix`` is U B V^T."""
    a, n = np.array(matrix, dtype=float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v = _reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One transform of the squares ``q`` and ``e``; None if the shift was too large."""
    new_q, new_e, d = np.empty_like(q), np.empty_like(e), q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] > TINY else 0.0
        new_e[i] = e[i] * ratio
        d = (d * ratio if new_q[i] > TINY else q[i + 1]) - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squared singular values of an upper bidiagonal matrix, in falling order."""
    done, blocks = [], [(diagonal ** 2, upper ** 2, 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        if len(q) == 1:
            done.append(moved + q[0])
            continue
        if q[0] < q[-1]:  # the smallest value settles at the end, so start with the large ones
            q, e = _reversed(q, e)
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS ** 2 * (moved + q[1:]))
            if len(small):
                cut = small[-1] + 1
                blocks += [(q[:cut], e[:cut - 1], moved)]
                q, e = q[cut:], e[cut:]
                continue
            # The last place bounds the smallest value from above; half of the way there is tried first.
            below = q[-1] - np.sqrt(q[-1]) * np.sqrt(e[-1])
            for shift in (below, below / 4, 0.0):
                if shift >= 0 and (after := _step(q, e, shift)) is not None:
                    (q, e), moved = after, moved + shift
                    break
        done.append(moved + q[0])
    return np.sort(np.array(done))[::-1]


def _reversed(q: np.ndarray, e: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squares of a bidiagonal matrix with the same singular values, read from its other end."""
    after = _step(q, e, 0.0)
    return (after[0][::-1].copy(), after[1][::-1].copy()) if q[0] else (q, e)


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """Unit vector z with B^T B z = value z."""
    n, a2, b2, ab = len(diagonal), diagonal ** 2, upper ** 2, diagonal[:-1] * upper
    safe = np.abs(value) * EPS ** 2 + TINY
    down, up = np.empty(n), np.empty(n)  # what is left of each pivot, from the first and from the last row
    lower, higher = np.empty(n - 1), np.empty(n - 1)
    down[0] = -value
    for i in range(n - 1):
        pivot = down[i] + a2[i] or safe
        lower[i] = ab[i] / pivot
        down[i + 1] = b2[i] * down[i] / pivot - value
    up[-1] = a2[-1] - value
    for i in range(n - 2, -1, -1):
        pivot = b2[i] + up[i + 1] or safe
        higher[i] = ab[i] / pivot
        up[i] = up[i + 1] * a2[i] / pivot - value
    twist = int(np.argmin(np.abs(down + up + value)))
    z = np.zeros(n)
    z[twist] = 1
    for i in range(twist - 1, -1, -1):
        z[i] = -lower[i] * z[i + 1]
    for i in range(twist, n - 1):
        z[i + 1] = -higher[i] * z[i]
    return z / np.linalg.norm(z)


def leading_right_vectors(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest squared singular values of a square matrix and, as columns, their right vectors.

    Values that are zero but for rounding are left out, so there may be fewer. Values that agree in more than three digits share their vectors' accuracy; such vectors
    are made orthogonal by inverse iteration against those before them.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    diagonal, upper, right = bidiagonalise(matrix / scale)
    values = squared_singular_values(diagonal, upper)[:k]
    values = values[values > values.max(initial=0) * NOTHING ** 2]
    found = np.zeros((len(matrix), len(values)))
    tridiagonal = np.diag(diagonal ** 2 + np.append(0, upper ** 2)) + np.diag(diagonal[:-1] * upper, 1) + np.diag(diagonal[:-1] * upper, -1)
    for j, value in enumerate(values):
        z = _twisted(diagonal, upper, value)
        group = [i for i in range(j) if values[i] - value <= 1e-3 * values[i]]
        if group:
            near = found[:, group]
            shifted = tridiagonal - np.eye(len(matrix)) * (value + 4 * EPS * max(values[0], EPS))
            if np.linalg.norm(z - near @ (near.T @ z)) < 0.1:  # the same vector once more
                z = np.random.default_rng(j).normal(size=len(z))
            for _ in range(3):
                z -= near @ (near.T @ z)
                z = np.linalg.solve(shifted, z)
                z /= np.linalg.norm(z)
            z -= near @ (near.T @ z)
            z /= np.linalg.norm(z)
        found[:, j] = z
    return values * scale ** 2, right @ found
