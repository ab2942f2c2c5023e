"""Singular values and right singular vectors of a small square matrix, through its bidiagonal form.

Householder reflections make the matrix bidiagonal, the differential qd algorithm (dqds) finds the
singular values to high relative accuracy, and twisted factorisations of the bidiagonal's Gram matrix
give a vector for each.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(float).eps
# Off-diagonal squares below this part of their neighbours change no singular value.
NEGLIGIBLE = (10 * EPS) ** 2
# Squares that are relatively closer than this form a cluster, whose vectors are made orthogonal.
CLUSTER = 1e-3
INVERSE_STEPS = 4


def _reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
    """``v`` and ``tau`` such that x - tau * v * (v . x) is zero behind its first entry."""
    length = np.linalg.norm(x)
    v = x.copy()
    if length == 0:
        return v, 0.0
    v[0] += math.copysign(length, x[0])
    return v, 2 / float(v @ v)


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, upper diagonal and right factor V of ``matrix`` = U B V^T."""
    a, n = np.array(matrix, float), len(matrix)
    right = np.eye(n)
    for k in range(n):
        v, tau = _reflector(a[k:, k])
        a[k:, k:] -= tau * np.outer(v, v @ a[k:, k:])
        if k < n - 2:
            v, tau = _reflector(a[k, k + 1:])
            a[k:, k + 1:] -= tau * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= tau * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _safe_shift(q: list[float], e: list[float]) -> float:
    """A number just below the smallest eigenvalue: one over the trace of the inverse, a Newton step from 0."""
    d, inverse = q[0], 0.0
    for i, off in enumerate(e):
        if d <= 0:
            return 0.0
        inverse += 1 / d
        d *= q[i + 1] / (d + off)
    return (1 - 16 * len(q) * EPS) / (inverse + 1 / d) if d > 0 else 0.0


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], bool]:
    """One differential qd step with a shift, and whether the shift was below all eigenvalues."""
    d, new_q, new_e = q[0] - shift, [], []
    for i, off in enumerate(e):
        if d < 0:
            return q, e, False
        new_q.append(d + off)
        ratio = q[i + 1] / new_q[-1]
        new_e.append(off * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, d >= 0


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, the largest first."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(upper).max(initial=0))
    if scale == 0:
        return np.zeros(len(diagonal))
    found: list[float] = []
    parts = [(((diagonal / scale) ** 2).tolist(), ((upper / scale) ** 2).tolist(), 0.0)]
    while parts:
        q, e, shifted = parts.pop()
        while e:
            cut = next((i for i in reversed(range(len(e))) if e[i] <= NEGLIGIBLE * (shifted + min(q[i], q[i + 1]))), None)
            if cut is not None:
                parts.append((q[:cut + 1], e[:cut], shifted))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            shift = _safe_shift(q, e)
            new_q, new_e, below = _dqds(q, e, shift)
            if not below:
                shift = 0.0
                new_q, new_e, _ = _dqds(q, e, shift)
            q, e, shifted = new_q, new_e, shifted + shift
        found.append(q[0] + shifted)
    return np.sort(np.array(found))[::-1] * scale ** 2


class _Twisted:
    """B^T B - value as N D N^T, where N is lower bidiagonal above the twist and upper bidiagonal below it."""

    def __init__(self, diagonal: np.ndarray, upper: np.ndarray, value: float):
        n, tiny = len(diagonal), EPS ** 2 * max(value, np.finfo(float).tiny)
        squares = np.maximum(diagonal ** 2, tiny)
        ratio = upper / np.where(diagonal ** 2 < tiny, np.sqrt(tiny), diagonal)[:-1]
        down, up = np.zeros(n), np.zeros(n)
        self.low, self.high = np.zeros(n - 1), np.zeros(n - 1)
        s, rest = np.zeros(n), np.zeros(n)
        s[0] = -value
        for i in range(n):
            down[i] = s[i] + squares[i] or tiny
            if i < n - 1:
                self.low[i] = squares[i] * ratio[i] / down[i]
                s[i + 1] = self.low[i] * ratio[i] * s[i] - value
        rest[-1] = squares[-1] - value or tiny
        for i in reversed(range(n - 1)):
            up[i + 1] = squares[i] * ratio[i] ** 2 + rest[i + 1] or tiny
            part = squares[i] / up[i + 1]
            self.high[i] = ratio[i] * part
            rest[i] = rest[i + 1] * part - value or tiny
        gamma = s + rest + value
        self.twist = int(np.abs(gamma).argmin())
        pivots = np.concatenate((down[:self.twist], [gamma[self.twist]], up[self.twist + 1:]))
        self.pivots = np.copysign(np.maximum(np.abs(pivots), EPS * value), pivots)

    def ending_at_twist(self, start: np.ndarray) -> np.ndarray:
        """The last half of a solution: N^T z = start."""
        z = start.copy()
        for i in reversed(range(self.twist)):
            z[i] -= self.low[i] * z[i + 1]
        for i in range(self.twist + 1, len(z)):
            z[i] -= self.high[i - 1] * z[i - 1]
        return z / np.linalg.norm(z)

    def vector(self) -> np.ndarray:
        """The eigenvector of the value: the twist's unit vector solved for."""
        return self.ending_at_twist(np.eye(1, len(self.pivots), self.twist)[0])

    def solve(self, x: np.ndarray) -> np.ndarray:
        """One step of inverse iteration."""
        y = x.copy()
        for i in range(1, self.twist + 1):
            y[i] -= self.low[i - 1] * y[i - 1]
        for i in reversed(range(self.twist, len(y) - 1)):
            y[i] -= self.high[i] * y[i + 1]
        return self.ending_at_twist(y / self.pivots)


def leading_directions(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest squared singular values of a square matrix and their right vectors, as columns.

    Values at the level of rounding, which have no direction of their own, are left out.
    """
    diagonal, upper, right = bidiagonalise(matrix)
    values = squared_singular_values(diagonal, upper)
    values = values[:count][values[:count] > (10 * len(matrix) * EPS) ** 2 * values[:1].max(initial=0)]
    vectors, random = np.zeros((len(matrix), len(values))), np.random.default_rng(0)
    clusters = np.cumsum(np.concatenate(([0], values[:-1] - values[1:] > CLUSTER * values[:-1])))[:len(values)]
    for k, value in enumerate(values):
        twisted = _Twisted(diagonal, upper, value)
        vector = twisted.vector()
        if (clusters == clusters[k]).sum() > 1:
            # Close values share most of their vector. Solving again from elsewhere finds the others.
            close = vectors[:, clusters == clusters[k]]
            vector = random.normal(size=len(vector))
            for _ in range(INVERSE_STEPS):
                vector = twisted.solve(vector)
                for _ in range(2):
                    vector -= close @ (close.T @ vector)
                    vector /= np.linalg.norm(vector)
        vectors[:, k] = vector
    return values, right @ vectors
