"""Singular values and right singular vectors of a small square matrix, each to high accuracy.

The matrix is made bidiagonal by Householder reflections.  The dqds iteration then finds the singular values,
the smallest first.  A vector comes from two factorisations of the shifted matrix, one from each end, that meet
where they fit best (a twisted factorisation).
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal a, entries b above it, and V with matrix = U B V^T for an orthogonal U."""
    m = np.array(matrix, float)
    n = len(m)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        size = np.linalg.norm(x)
        if size == 0 or not x[1:].any():
            return None
        w = x.copy()
        w[0] += np.copysign(size, x[0])
        return w / np.linalg.norm(w)

    for k in range(n):
        if (w := reflector(m[k:, k])) is not None:
            m[k:, k:] -= 2 * np.outer(w, w @ m[k:, k:])
        if k + 1 < n and (w := reflector(m[k, k + 1:])) is not None:
            m[k:, k + 1:] -= 2 * np.outer(m[k:, k + 1:] @ w, w)
            v[:, k + 1:] -= 2 * np.outer(v[:, k + 1:] @ w, w)
    return np.diag(m).copy(), np.diag(m, 1).copy(), v


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], list[float]] | None:
    """One step: squared entries of the bidiagonal matrix whose squared singular values are less by `shift`.

    Also returns the running differences; None if the shift was above the smallest value.
    """
    d = q[0] - shift
    new_q, new_e, seen = [], [], [d]
    for i, above in enumerate(e):
        if d < 0:
            return None
        pivot = d + above
        ratio = q[i + 1] / pivot if pivot else 0.0
        new_q.append(pivot)
        new_e.append(above * ratio)
        d = d * ratio - shift
        seen.append(d)
    return None if d < 0 else ([*new_q, d], new_e, seen)


def squared_singular_values(a: np.ndarray, b: np.ndarray) -> list[float]:
    """Squared singular values of the bidiagonal matrix, by dqds, in falling order."""
    found, blocks = [], [([float(x) ** 2 for x in a], [float(x) ** 2 for x in b], 0.0)]
    while blocks:
        q, e, moved = blocks.pop()
        while q:
            # An entry this small changes no value to double precision: the matrix falls apart there.
            cut = next((i for i in reversed(range(len(e))) if e[i] <= (EPS ** 2) * (moved + min(q[i], q[i + 1])) or e[i] < 1e-290), None)
            if len(q) == 1:
                found.append(moved + q[0])
                break
            if cut is not None:
                blocks.append((q[:cut + 1], e[:cut], moved))
                q, e = q[cut + 1:], e[cut + 1:]
                continue
            q, e, d = _dqds(q, e, 0.0)
            if min(d) <= 0:
                continue
            # 1/d are the diagonal of the inverse, so their sum bounds the smallest value from below; the
            # smallest d bounds it from above and is tried first.
            safe = (1 - 4 * len(q) * EPS) / sum(1 / x for x in d)
            for shift in (0.95 * min(d), 0.6 * min(d), safe):
                if shift >= safe and (step := _dqds(q, e, shift)) is not None:
                    q, e, moved = step[0], step[1], moved + shift
                    break
    return sorted(found, reverse=True)


def _twisted(off: np.ndarray, value: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pivots from the top and from the bottom of the tridiagonal matrix (0 on the diagonal) less `value`,
    and what is left at each place where the two can meet."""
    n = len(off) + 1
    top, bottom = np.empty(n), np.empty(n)
    tiny = EPS * max(value, 1e-290)
    top[0] = bottom[-1] = -value
    for i in range(1, n):
        top[i] = -value - off[i - 1] ** 2 / (top[i - 1] or tiny)
        bottom[n - 1 - i] = -value - off[n - 1 - i] ** 2 / (bottom[n - i] or tiny)
    top[top == 0], bottom[bottom == 0] = tiny, tiny
    return top, bottom, top + bottom + value


def _solve(off: np.ndarray, factors: tuple[np.ndarray, np.ndarray, np.ndarray], right: np.ndarray) -> np.ndarray:
    """Solves the shifted system with the factorisation twisted where the least is left; the result has length 1."""
    top, bottom, left = factors
    n, k = len(top), int(np.argmin(np.abs(left)))
    y = right.astype(float)
    for i in range(k):
        y[i + 1] -= off[i] / top[i] * y[i]
    for i in range(n - 1, k, -1):
        y[i - 1] -= off[i - 1] / bottom[i] * y[i]
    x = y / np.where(np.arange(n) < k, top, bottom)
    x[k] = y[k] / (left[k] or EPS * max(abs(top[k]), 1e-290))
    for i in range(k - 1, -1, -1):
        x[i] -= off[i] / top[i] * x[i + 1]
    for i in range(k, n - 1):
        x[i + 1] -= off[i] / bottom[i + 1] * x[i]
    return x / np.linalg.norm(x)


def right_vectors(a: np.ndarray, b: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Right singular vectors (columns) of the bidiagonal matrix for its largest singular `values`, in order.

    Works on the tridiagonal matrix with a1, b1, a2, ... beside a zero diagonal: its eigenvalues are the singular
    values and their negatives, and every other entry of its vectors is the right singular vector.  Vectors of
    close values start at random and are kept at right angles to each other.
    """
    off = np.empty(2 * len(a) - 1)
    off[::2], off[1::2] = a, b
    rng = np.random.default_rng(0)
    done: list[np.ndarray] = []
    for i, value in enumerate(values):
        factors = _twisted(off, float(value))
        close = [done[j] for j in range(i) if values[j] - value < 1e-3 * values[0]]
        x = np.zeros(len(off) + 1)
        x[int(np.argmin(np.abs(factors[2])))] = 1.0
        x = rng.standard_normal(len(x)) if close else x
        for _ in range(4 if close else 2):
            for _ in range(2):
                for other in close:
                    x -= (x @ other) * other
            x = _solve(off, factors, x)
        for _ in range(2):
            for other in close:
                x -= (x @ other) * other
        done.append(x / np.linalg.norm(x))
    found = np.array([x[::2] for x in done]).reshape(len(done), len(a)).T
    return found / np.linalg.norm(found, axis=0)


def singular_pairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """The `most` largest singular values, their right vectors as columns, and the sum of all squared values.

    Values that are zero to double precision are left out.
    """
    size = float(np.abs(matrix).max(initial=0))
    if size == 0:
        return np.zeros(0), np.zeros((len(matrix), 0)), 0.0
    a, b, v = bidiagonalise(matrix / size)
    squares = np.array(squared_singular_values(a, b))
    values = np.sqrt(squares[:most])
    values = values[values > 8 * len(a) * EPS * values[0]]
    return values * size, v @ right_vectors(a, b, values), float(squares.sum()) * size ** 2
