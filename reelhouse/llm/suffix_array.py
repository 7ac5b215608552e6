"""Suffix arrays of byte strings by two-stage sorting, compared up to a fixed depth."""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number (zeros past the end)."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    pairs = padded[:-1] << np.uint64(8) | padded[1:]
    fours = pairs[:-2] << np.uint64(16) | pairs[2:]
    return (fours[:-4] << np.uint64(32) | fours[4:])[: len(text)]


def _ascends(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each position is smaller than the next suffix."""
    n = len(text)
    changes = np.flatnonzero(text[1:] != text[:-1])  # last position of each run of a byte
    ends = np.append(changes, n - 1)
    up = np.append(text[changes] < text[changes + 1], False)
    return np.repeat(up, np.diff(ends, prepend=-1))


def _direct(positions: np.ndarray, words: np.ndarray, depth: int) -> np.ndarray:
    """``positions`` sorted by the ``depth`` bytes from each on; only ties are read further."""
    order = positions[np.argsort(words[positions], kind="stable")]
    first = words[order]
    new = np.append(True, first[1:] != first[:-1])
    for at in range(8, depth, 8):
        tied = ~new | ~np.append(new[1:], True)
        where = np.flatnonzero(tied)
        if not len(where):
            break
        group = np.cumsum(new[where])
        ahead = order[where] + at
        key = np.where(ahead < len(words), words[np.minimum(ahead, len(words) - 1)], np.uint64(0))
        sort = np.lexsort((key, group))
        order[where], key = order[where][sort], key[sort]
        new[where[1:]] |= key[1:] != key[:-1]
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of a ``uint8`` array, sorted by ``depth`` bytes or more.

    Only suffixes smaller than their successor are sorted directly. The others follow from
    one scan over the buckets of first bytes: the order of the suffixes seen so far is also
    the order of the larger suffixes that begin one byte earlier.
    """
    n = len(text)
    if n == 0:
        return np.zeros(0, np.int64)
    small = _direct(np.flatnonzero(_ascends(text)), _words(text), depth)
    bounds = np.searchsorted(text[small], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[text[n - 1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        waiting, bucket = induced[byte], []
        if waiting:
            now = np.concatenate(waiting)
            while len(now):  # a run of this byte: its suffixes fall into this very bucket
                bucket.append(now)
                before = now[now > 0] - 1
                now = before[text[before] == byte]
        bucket.append(small[bounds[byte] : bounds[byte + 1]])
        done = np.concatenate(bucket)
        out.append(done)
        before = done[done > 0] - 1
        heads = text[before]
        larger = heads > byte
        before, heads = before[larger], heads[larger]
        if len(before):
            order = np.argsort(heads, kind="stable")
            before, heads = before[order], heads[order]
            cuts = np.flatnonzero(heads[1:] != heads[:-1]) + 1
            for part in np.split(before, cuts):
                induced[text[part[0]]].append(part)
    return np.concatenate(out)


def repeats(text: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``starts`` begin a ``length``-byte string that another of them begins too.

    Returns the starts in suffix order and the number of the group of equal strings that
    each belongs to. Neighbours in the suffix array with a common prefix of ``length``
    bytes or more share a group. ``starts`` is a boolean mask over positions.
    """
    order = suffix_array(text, length)
    order = order[starts[order]]
    if len(order) < 2:
        return order[:0], order[:0]
    words = _words(text)
    same = np.arange(len(order) - 1)
    for at in [*range(0, length - 8, 8), max(0, length - 8)]:
        same = same[words[order[same] + at] == words[order[same + 1] + at]]
    linked = np.zeros(len(order) + 1, bool)
    linked[same + 1] = True  # linked[i]: equal to the one before
    member = linked[:-1] | linked[1:]
    return order[member], np.cumsum(~linked[:-1])[member]
