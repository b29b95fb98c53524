"""Singular values and right singular vectors of a small triangular matrix.

1. Householder reflections turn the matrix into an upper bidiagonal one.
2. The differential quotient-difference algorithm with shifts (dqds) finds the
   squared singular values.  It only multiplies, divides and adds positive
   numbers, so small values are as accurate as large ones.
3. A twisted factorisation for each value gives its vector in one sweep from
   both ends.  Values that lie too close together for that share a subspace,
   which a block inverse iteration finds.
"""

from __future__ import annotations

import numpy as np

EPS = float(np.finfo(float).eps)
#: Squared singular values whose relative distance is below this are treated as a group.
CLOSE = 1e-6


def _reflection(x: np.ndarray) -> np.ndarray | None:
    """Unit vector of the reflection that turns ``x`` into a multiple of the first axis; None for zeros."""
    size = np.linalg.norm(x)
    if not size:
        return None
    v = x.copy()
    v[0] += np.copysign(size, x[0])
    return v / np.linalg.norm(v)


def bidiagonalised(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of B, and the orthogonal W, where ``matrix`` = U B W' for some orthogonal U."""
    a = matrix.astype(float)
    n = len(a)
    right = np.eye(n)
    for i in range(n):
        if (v := _reflection(a[i:, i])) is not None:
            a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < n - 2 and (v := _reflection(a[i, i + 1 :])) is not None:
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return a.diagonal().copy(), a.diagonal(1).copy(), right


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], float, int]:
    """One transform of the quotients and differences.

    Also returns the least intermediate value, an upper bound for the smallest
    remaining value, and how many quotients were made: fewer than all if the
    shift was too large.
    """
    new_q, new_e = [], []
    d = q[0] - shift
    least = d
    for i, difference in enumerate(e):
        if d < 0:
            return new_q, new_e, d, i
        new_q.append(d + difference)
        ratio = q[i + 1] / new_q[-1]
        new_e.append(difference * ratio)
        d = d * ratio - shift
        least = min(least, d)
    return [*new_q, d], new_e, least, len(q) - (d < 0)


def _lower_bound(q: list[float], e: list[float]) -> float:
    """No value is smaller than this: the least diagonal entry of B'B less the sizes beside it (Gershgorin)."""
    beside = [0.0, *((x * y) ** 0.5 for x, y in zip(q, e, strict=False)), 0.0]
    inner = (x + y - beside[i] - beside[i + 1] for i, (x, y) in enumerate(zip(q, [0.0, *e], strict=True)))
    return max(min(inner) * (1 - 4 * EPS), 0.0)


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Those of the bidiagonal matrix, in falling order, by dqds."""
    q, e = (diagonal**2).tolist(), (above**2).tolist()
    largest = max(q + e, default=0.0)

    def negligible(i: int) -> bool:
        """Whether leaving out difference i moves no value by more than rounding does."""
        smaller = min(q[i], q[i + 1])
        return e[i] ** 0.5 * (e[i] + smaller) ** 0.5 <= EPS * (moved + smaller) + EPS**2 * largest

    found: list[float] = []
    blocks = [(q, e, 0.0, 0.0)]
    while blocks:
        q, e, moved, guess = blocks.pop()
        cut = next(filter(negligible, reversed(range(len(e)))), None)
        if cut is not None:
            blocks += [(q[: cut + 1], e[:cut], moved, 0.0), (q[cut + 1 :], e[cut + 1 :], moved, 0.0)]
        elif len(q) == 1:
            found.append(moved + q[0])
        elif q:
            bound, shift = _lower_bound(q, e), guess
            new_q, new_e, least, made = _step(q, e, shift)
            while made < len(q):
                # Failing only at the end, the last value corrects the shift to just below the smallest value.
                corrected = shift + least if made == len(q) - 1 else shift / 4
                shift = corrected if bound < corrected < shift and shift > guess / 50 else min(bound, shift / 2)
                new_q, new_e, least, made = _step(q, e, shift)
            blocks.append((new_q, new_e, moved + shift, max(least, 0.0)))
    return np.sort(np.array(found))[::-1]


def _twisted(a: list[float], b: list[float], value: float, tiny: float) -> np.ndarray:
    """Unit eigenvector of B'B for ``value``: factorised from the top and the bottom, joined where they agree best."""
    n = len(a)
    down, up = [0.0] * n, [0.0] * n  # multipliers to the next row, from the top and from the bottom
    top, bottom = [-value] * n, [0.0] * n
    for i in range(n - 1):
        pivot = a[i] ** 2 + top[i] or tiny
        down[i] = a[i] * b[i] / pivot
        top[i + 1] = down[i] * (b[i] / a[i]) * top[i] - value
    bottom[-1] = a[-1] ** 2 - value
    for i in range(n - 2, -1, -1):
        pivot = b[i] ** 2 + bottom[i + 1] or tiny
        up[i] = a[i] * b[i] / pivot
        bottom[i] = bottom[i + 1] * (a[i] ** 2 / pivot) - value
    at = min(range(n), key=lambda i: abs(top[i] + bottom[i] + value))
    z = np.zeros(n)
    z[at] = 1.0
    for i in range(at - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(at, n - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def _subspace(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal eigenvectors of B'B for a group of close values, as columns."""
    bidiagonal = np.diag(a) + np.diag(b, 1)
    square = bidiagonal.T @ bidiagonal
    shifted = square - np.eye(len(a)) * (values.mean() * (1 + CLOSE / 8) or EPS * square.max())
    basis = np.random.default_rng(1).standard_normal((len(a), len(values)))
    for _ in range(4):
        basis, _ = np.linalg.qr(np.linalg.solve(shifted, np.linalg.qr(basis)[0]))
    _, turned = np.linalg.eigh(basis.T @ square @ basis)
    return basis @ turned[:, ::-1]


def leading_directions(triangle: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """All squared singular values in falling order, and the right singular vectors of the first ``k`` as columns."""
    a, b, right = bidiagonalised(triangle)
    values = squared_singular_values(a, b)
    k = min(k, len(values))
    if not k or not values[0]:
        return values, right[:, :k]
    floor = EPS * values[0] ** 0.5
    a = np.where(np.abs(a) < floor, floor, a)  # within the rounding of the reflections
    columns: list[np.ndarray] = []
    while len(columns) < k:
        first = last = len(columns)
        while last + 1 < len(values) and values[last] - values[last + 1] <= max(CLOSE * values[last], EPS * values[0]):
            last += 1
        if first == last:
            columns.append(_twisted(a.tolist(), b.tolist(), float(values[first]), EPS * float(values[0])))
        else:
            columns.extend(_subspace(a, b, values[first : last + 1]).T)
    return values, right @ np.stack(columns[:k], axis=1)
