"""The eigenvalues and eigenvectors of a scatter matrix, kept current as vectors are added.

Adding a vector changes the matrix by a symmetric matrix of rank one.  The new eigenvalues
are the roots of the secular equation of that update, one between every two old ones, and
the new eigenvectors follow from them (Bunch, Nielsen and Sorensen 1978; Gu and Eisenstat
1994).  The matrix itself is never formed.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

EPS = np.finfo(float).eps
#: The roots converge quadratically; bisection takes over where a step leaves its bracket.
ROUNDS = 60


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """All gaps ``poles[i] - root[k]``, as row i and column k, of 1 + sum(weights / (poles - root)) = 0.

    ``poles`` ascend without repeats and ``weights`` are positive, so root k lies between
    poles k and k + 1, and the last within sum(weights) of the last pole.  Each root is
    sought as its distance from the nearer pole, which keeps the gaps exact to the last digits.
    """
    m = len(poles)
    right = np.append(np.diff(poles), weights.sum())
    own = np.arange(m)
    # The sign halfway between the poles tells the nearer one.
    middle = 1 + (weights[:, None] / (poles[:, None] - poles - right / 2)).sum(0)
    near = np.where((middle < 0) & (own < m - 1), own + 1, own)
    gap = poles[:, None] - poles[near]
    low = np.where(near > own, -right / 2, np.where((middle < 0), right / 2, 0.0))
    high = np.where(near > own, 0.0, np.where((middle < 0), right, right / 2))
    at, below = (low + high) / 2, own[:, None] <= own
    left_pole = gap[own, own]
    right_pole = np.append(gap[own[1:], own[:-1]], np.inf)
    for _ in range(ROUNDS):
        rest = gap - at
        terms = weights[:, None] / rest
        slopes = terms / rest
        value = 1 + terms.sum(0)
        low, high = np.where(value < 0, at, low), np.where(value < 0, high, at)
        # Each side's sum is replaced by a constant and its nearest pole, with equal value and slope.
        down, up = left_pole - at, right_pole - at
        s = (slopes * below).sum(0) * down * down
        with np.errstate(invalid="ignore", over="ignore", divide="ignore"):
            t = np.where(own < m - 1, (slopes * ~below).sum(0) * up * up, 0.0)
            c = value - s / down - np.where(own < m - 1, t / up, 0.0)
            # c + s / (down - step) + t / (up - step) = 0
            b = c * (down + up) + s + t
            last = down + s / c
            q = c * down * up + s * up + t * down
            root = np.sqrt(np.maximum(b * b - 4 * c * q, 0))
            step = np.where(own < m - 1, np.where(b > 0, 2 * q / (b + root), (b - root) / (2 * c)), last)
        new = at + step
        new = np.where(np.isfinite(new) & (new > low) & (new < high), new, (low + high) / 2)
        found = (np.abs(value) <= m * EPS * (1 + np.abs(terms).sum(0))) | (np.abs(step) <= EPS * np.abs(at))
        if found.all():
            break
        at = np.where(found, at, new)
    return gap - at


class Spectrum:
    """Count, mean, and the eigenvalues (ascending) and eigenvectors (columns) of the scatter around the mean."""

    def __init__(self, count: int, mean: np.ndarray, values: np.ndarray, vectors: np.ndarray):
        self.count, self.mean, self.values, self.vectors = count, mean, values, vectors

    @classmethod
    def of(cls, rows: Iterable[np.ndarray], size: int) -> Spectrum:
        found = cls(0, np.zeros(size), np.zeros(size), np.eye(size))
        for row in rows:
            found.add(row)
        return found

    def add(self, row: np.ndarray) -> None:
        """Add one vector: the scatter grows by its distance from the mean, times itself."""
        off = row - self.mean
        self._grow(off, self.count / (self.count + 1))
        self.count += 1
        self.mean = self.mean + off / self.count

    def merge(self, other: Spectrum) -> None:
        """Add another set's scatter, one eigenvector after the other, and the distance between the means."""
        for value, vector in zip(other.values, other.vectors.T):
            self._grow(vector, value)
        both = self.count + other.count
        if both:
            off = other.mean - self.mean
            self._grow(off, self.count * other.count / both)
            self.mean = self.mean + off * (other.count / both)
        self.count = both

    def _grow(self, vector: np.ndarray, factor: float) -> None:
        """Add ``factor`` times the outer product of ``vector`` with itself."""
        z = (self.vectors.T @ vector) * np.sqrt(factor)
        size = z @ z
        if not size > 0:
            return
        values, vectors = self.values, self.vectors
        tiny = 8 * EPS * max(values[-1], size)
        # Deflation: among equal eigenvalues the basis is free, so it is turned until one vector takes the whole update.
        edges = np.flatnonzero(np.diff(values) > tiny) + 1
        for group in np.split(np.arange(len(values)), edges) if len(edges) < len(values) - 1 else ():
            if len(group) > 1 and (length := np.linalg.norm(z[group])) > 0:
                mirror, turned = z[group].copy(), np.copysign(length, -z[group[-1]])
                mirror[-1] -= turned
                part = vectors[:, group]
                vectors[:, group] = part - np.outer(part @ mirror, mirror * (2 / (mirror @ mirror)))
                z[group] = 0
                z[group[-1]] = turned
        # What the update hardly touches stays as it is.
        moved = np.flatnonzero(np.abs(z) * np.sqrt(size) > tiny)
        if not len(moved):
            return
        poles = values[moved]
        gaps = secular_roots(poles, z[moved] ** 2)
        # The update that has exactly these roots differs from z by rounding only and gives orthogonal vectors.
        apart = poles[:, None] - poles
        np.fill_diagonal(apart, 1)
        ratio = gaps / apart
        exact = np.copysign(np.sqrt(np.abs(np.prod(ratio, axis=1))), z[moved])
        turn = exact[:, None] / gaps
        turn /= np.linalg.norm(turn, axis=0)
        vectors[:, moved] = vectors[:, moved] @ turn
        near = np.abs(gaps).argmin(0)
        values = values.copy()
        values[moved] = poles[near] - gaps[near, np.arange(len(moved))]
        order = np.argsort(values, kind="stable")
        self.values, self.vectors = np.maximum(values[order], 0), vectors[:, order]
