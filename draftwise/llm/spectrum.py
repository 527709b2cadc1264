"""Leading eigenvectors of a symmetric matrix, by contour integration.

An integral of (z - A)**-1 around an interval of the real line projects any
vectors onto the eigenvectors whose values lie inside. A few shifted solves
approximate it; Rayleigh-Ritz then separates the eigenvectors. The signs of the
pivots of A - s count the eigenvalues above s, which tells where to put the
intervals and whether all were found.
"""

from __future__ import annotations

import numpy as np

# Eigenvalues for each contour, points of its upper half, and passes at most.
_TOGETHER = 16
_POINTS = 8
_PASSES = 30


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues exceed ``shift``: as many as elimination has positive pivots."""
    rest, found = matrix - shift * np.eye(len(matrix)), 0
    least = np.finfo(float).eps * (np.abs(matrix).max() + abs(shift))
    while len(rest):
        pivot = rest[0, 0] if abs(rest[0, 0]) > least else least
        found += pivot > 0
        rest = rest[1:, 1:] - np.outer(rest[1:, 0], rest[0, 1:]) / pivot
    return int(found)


def _inside(matrix: np.ndarray, low: float, high: float, count: int) -> np.ndarray:
    """The ``count`` eigenvectors with values between ``low`` and ``high``, as columns."""
    size, scale = len(matrix), np.abs(matrix).sum(axis=1).max()
    centre, radius = (low + high) / 2, (high - low) / 2
    points, weights = np.polynomial.legendre.leggauss(_POINTS)
    turns = np.exp(1j * np.pi / 2 * (points + 1))
    width = min(size, count + max(8, count // 2))
    while True:
        basis = np.random.default_rng(5).standard_normal((size, width))
        for _ in range(_PASSES):
            projected = np.zeros_like(basis)
            for turn, weight in zip(turns, weights):
                solved = np.linalg.solve((centre + radius * turn) * np.eye(size) - matrix, basis.astype(complex))
                projected += weight / 2 * (radius * turn * solved).real
            basis, _ = np.linalg.qr(projected)
            values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
            basis = basis @ turned
            found = (values > low) & (values < high)
            error = np.abs(matrix @ basis[:, found] - basis[:, found] * values[found]).max(initial=0)
            if found.sum() == count and error <= 8 * np.finfo(float).eps * scale:
                return basis[:, found]
        if width == size:
            return basis[:, np.argsort(np.abs(values - centre))[:count]]
        width = min(size, 2 * width)


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a matrix without negative ones.

    At most ``most``, and none that can't be told from zero.
    """
    scale = np.abs(matrix).sum(axis=1).max(initial=0)
    none = len(matrix) * np.finfo(float).eps * scale
    if not scale or not most:
        return np.empty(0), np.empty((len(matrix), 0))

    def split(low: float, high: float, above_low: int, above_high: int) -> list[np.ndarray]:
        """Eigenvectors between the two shifts, as far as they are among the leading ones."""
        count = above_low - above_high
        if not count or above_high >= most:
            return []
        if count <= _TOGETHER or high - low < 1e-9 * scale:
            return [_inside(matrix, low, high, count)]
        # A border that touches no eigenvalue.
        for part in (0.5, 0.45, 0.55, 0.4, 0.6, 0.35, 0.65):
            middle = low + part * (high - low)
            above = count_above(matrix, middle)
            if count_above(matrix, middle - 1e-7 * (high - low)) == above == count_above(matrix, middle + 1e-7 * (high - low)):
                break
        return split(middle, high, above, above_high) + split(low, middle, above_low, above)

    found = split(none, 1.01 * scale, count_above(matrix, none), 0)
    if not found:
        return np.empty(0), np.empty((len(matrix), 0))
    basis, _ = np.linalg.qr(np.hstack(found))
    values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
    return values[::-1][:most], (basis @ turned)[:, ::-1][:, :most]
