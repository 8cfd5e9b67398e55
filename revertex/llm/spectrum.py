"""Leading eigenpairs of a small symmetric matrix by spectrum slicing.

The signs of the pivots in the factorisation L D Lᵀ of ``matrix - shift`` tell how
many eigenvalues lie above ``shift`` (Sylvester's law of inertia).  Counting at
chosen shifts isolates each wanted eigenvalue in an interval of its own; Rayleigh
quotient iteration then converges cubically, and its result is taken only if it
lies in that interval, so every eigenvalue has its right number.
"""

from __future__ import annotations

import numpy as np

#: Pivots of one row are preferred unless an off-diagonal entry is larger by this factor (Bunch and Parlett).
PIVOT = (1 + 17**0.5) / 8
EPS = float(np.finfo(float).eps)


def eigenvalues_above(matrix: np.ndarray, shift: float) -> int:
    """The number of eigenvalues above ``shift``, from the pivots of L D Lᵀ with full pivoting."""
    a = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(a):
        off = np.abs(np.triu(a, 1))
        i, j = np.unravel_index(off.argmax(), off.shape)
        k = int(np.abs(a.diagonal()).argmax())
        if abs(a[k, k]) >= PIVOT * off[i, j]:
            if a[k, k] == 0:
                return above  # nothing is left but zeros
            above += a[k, k] > 0
            rest = np.arange(len(a)) != k
            column = a[rest, k]
            a = a[np.ix_(rest, rest)] - np.outer(column, column / a[k, k])
        else:
            above += 1  # a pivot of two rows with a negative determinant: one eigenvalue on each side
            pair, rest = [i, j], np.ones(len(a), bool)
            rest[pair] = False
            columns = a[np.ix_(rest, pair)]
            a = a[np.ix_(rest, rest)] - columns @ np.linalg.solve(a[np.ix_(pair, pair)], columns.T)
            a = (a + a.T) / 2
    return int(above)


def _refine(matrix: np.ndarray, start: float, known: np.ndarray) -> tuple[float, np.ndarray]:
    """An eigenpair near ``start``, orthogonal to the columns of ``known``."""
    n, size = len(matrix), np.abs(matrix).sum(axis=1).max()
    vector, value = np.random.default_rng(len(known.T)).normal(size=n), start
    for step in range(60):
        for _ in range(2):
            vector = vector - known @ (known.T @ vector)
        vector /= np.linalg.norm(vector)
        if step > 2:  # the first steps keep the shift, so that the iteration settles beside it
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 8 * EPS * size:
                break
        try:
            vector = np.linalg.solve(matrix - value * np.eye(n), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (value + EPS * size) * np.eye(n), vector)
    return value, vector


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    n = len(matrix)
    wanted = min(wanted, n)
    size = np.abs(matrix).sum(axis=1).max() if n else 0.0
    if size == 0:
        return np.zeros(wanted), np.eye(n)[:, :wanted]
    # Eigenvalue k lies in (low[k], high[k]]; the counts at both ends are kept.
    low, high = np.full(wanted, -2 * size), np.full(wanted, 2 * size)
    above_low, above_high = np.full(wanted, n), np.zeros(wanted, int)
    values, vectors = np.zeros(wanted), np.zeros((n, wanted))
    for k in range(wanted):
        while True:
            narrow = high[k] - low[k] <= 64 * EPS * size
            if narrow or (above_low[k] == k + 1 and above_high[k] == k):
                values[k], vectors[:, k] = _refine(matrix, (low[k] + high[k]) / 2, vectors[:, :k])
                if narrow or low[k] < values[k] <= high[k]:
                    break
            middle = (low[k] + high[k]) / 2
            count = eigenvalues_above(matrix, middle)
            reached = np.arange(wanted) < count
            raised, lowered = reached & (middle > low), ~reached & (middle < high)
            low[raised], above_low[raised] = middle, count
            high[lowered], above_high[lowered] = middle, count
    return values, vectors
