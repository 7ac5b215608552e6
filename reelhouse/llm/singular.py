"""Singular values and right singular vectors of a small matrix, by way of a bidiagonal one.

Householder reflections make the matrix bidiagonal. Differential quotient-difference steps find
its singular values to high relative accuracy, the small ones too. A twisted factorisation
gives each vector directly from its value.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

TINY = np.finfo(float).tiny
EPS = np.finfo(float).eps
NOTHING = 32 * EPS  # share of its neighbours from which on an entry counts


def _reflection(x: np.ndarray) -> np.ndarray:
    """A unit vector ``v`` for which ``x - 2 v (v.x)`` has only its first entry left."""
    v = x.copy()
    v[0] += np.copysign(np.linalg.norm(x), x[0])
    length = np.linalg.norm(v)
    return v / length if length else v


def bidiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(d, e, v)``: square ``a`` is some rotation times the upper bidiagonal of d and e times ``v.T``."""
    a, size = a.astype(float).copy(), len(a)
    right = np.eye(size)
    for i in range(size):
        v = _reflection(a[i:, i])
        a[i:, i:] -= 2 * np.outer(v, v @ a[i:, i:])
        if i < size - 1:
            v = _reflection(a[i, i + 1 :])
            a[i:, i + 1 :] -= 2 * np.outer(a[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def _step(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | float:
    """One quotient-difference step; a lower shift, if this one is above the smallest value."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return shift / 4
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] > 0 else 1.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift if new_q[i] > 0 else q[i + 1] - shift
    new_q[-1] = d
    return max(shift + d, 0.0) * (1 - 4 * EPS) if d < 0 else (new_q, new_e)


def squared_values(d: np.ndarray, e: np.ndarray) -> np.ndarray:
    """The squared singular values of an upper bidiagonal matrix, not sorted."""
    found, open_ = [], [(d**2, e**2, 0.0)]
    while open_:
        q, e, moved = open_.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= NOTHING**2 * (moved + np.minimum(q[:-1], q[1:])) + TINY)
            if len(small):  # falls apart here
                cut = small[-1] + 1
                open_.append((q[:cut], e[: cut - 1], moved))
                q, e = q[cut:], e[cut:]
                continue
            # The lower value of the last two by two is near the smallest one, but may be above it.
            top, low, side = q[-2] + e[-1], q[-1], np.sqrt(q[-1] * e[-1])
            shift = max((top + low) / 2 - np.hypot((top - low) / 2, side), 0.0)
            while isinstance(made := _step(q, e, shift), float):
                shift = made if made < shift and made > EPS * q[-1] else 0.0
            q, e = made
            moved += shift
        found.append(moved + q[0])
    return np.array(found)


def bidiagonal_vectors(d: np.ndarray, e: np.ndarray, value: float) -> Iterator[np.ndarray]:
    """Right singular vectors of an upper bidiagonal matrix for a squared singular value, best first.

    The matrix times its transpose, less the value, is factorised from the top and from the
    bottom. Where both meet with the least left over, the vector starts. Further ones matter
    only if other values lie so close that the first vector is theirs too.
    """
    size, q, ratio = len(d), d**2, e / np.where(d[:-1] == 0, TINY**0.5, d[:-1])
    down, s = np.zeros(size - 1), np.empty(size)
    s[0] = -value
    for i in range(size - 1):
        pivot = s[i] + q[i]
        down[i] = q[i] * ratio[i] / (pivot if abs(pivot) > TINY**0.5 else TINY**0.5)
        s[i + 1] = down[i] * ratio[i] * s[i] - value
    up, p = np.zeros(size - 1), np.empty(size)
    p[-1] = q[-1] - value
    for i in range(size - 2, -1, -1):
        pivot = q[i] * ratio[i] ** 2 + p[i + 1]
        part = q[i] / (pivot if abs(pivot) > TINY**0.5 else TINY**0.5)
        up[i] = ratio[i] * part
        p[i] = p[i + 1] * part - value
    for start in np.argsort(np.abs(s + p + value), kind="stable"):
        z = np.zeros(size)
        z[start] = 1.0
        for i in range(start - 1, -1, -1):
            z[i] = -down[i] * z[i + 1]
        for i in range(start, size - 1):
            z[i + 1] = -up[i] * z[i]
        yield z / np.linalg.norm(z)


def right_vectors(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, float]:
    """``(values, vectors, total)``: the largest squared singular values of ``a``, falling, and their vectors.

    Vectors are columns, with their largest entry above zero. ``total`` is the sum of all squared
    values. Values that are zero but for rounding are left out.
    """
    scale = np.abs(a).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((len(a), 0)), 0.0
    d, e, right = bidiagonal(a / scale)
    e[np.abs(e) <= NOTHING * (np.abs(d[:-1]) + np.abs(d[1:]))] = 0.0
    pairs, starts = [], [0, *(np.flatnonzero(e == 0) + 1), len(d)]
    for start, end in zip(starts[:-1], starts[1:], strict=True):  # equal values lie in different parts
        own = d[start:end], e[start : end - 1]
        pairs += [(value, start, end) for value in squared_values(*own)]
    total = sum(value for value, _, _ in pairs)
    pairs.sort(key=lambda p: (-p[0], p[1]))
    values, vectors = [], []
    for value, start, end in pairs[:most]:
        if value <= len(d) * EPS * pairs[0][0]:
            break
        for own in bidiagonal_vectors(d[start:end], e[start : end - 1], value):
            z = np.zeros(len(d))
            z[start:end] = own
            for other in 2 * vectors:
                z -= (other @ z) * other
            if np.linalg.norm(z) > 0.01:
                break
        values.append(value)
        vectors.append(z / np.linalg.norm(z))
    found = right @ np.array(vectors).T
    found *= np.sign(found[np.abs(found).argmax(axis=0), np.arange(len(values))])
    return np.array(values) * scale**2, found, float(total) * scale**2
