"""A run-compressed index of many short texts, and the matches that it shows between them.

The texts are sorted by all their suffixes, and the bytes before the suffixes form the Burrows-Wheeler transform.
Inside a run of equal bytes, a suffix matches its neighbour one byte less far than the suffix that begins one byte
earlier matches its own.  So match lengths are measured at the ends of the runs alone, and streaming through the
texts from one sample to the next gives all others.
"""

from __future__ import annotations

import numpy as np


#: Ends of runs whose matches are measured at once.
SAMPLES = 1 << 18


def _dense_groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted order of the keys, and where each new key begins in it."""
    order = np.argsort(keys, kind="stable").astype(np.int32)
    sorted_keys = keys[order]
    return order, np.concatenate([[True], sorted_keys[1:] != sorted_keys[:-1]])


def _group_starts(new: np.ndarray) -> np.ndarray:
    """For each place, where its group begins."""
    return np.maximum.accumulate(np.where(new, np.arange(len(new), dtype=np.int32), np.int32(0)))


def _ranks(words: np.ndarray, left: np.ndarray, number: np.ndarray) -> np.ndarray:
    """Place of each suffix among all; texts end with marks that sort by the number of the text, so no two are equal.

    ``words`` holds the 8 bytes from each place on, ``left`` the bytes up to the end of the text, ``number`` the text.
    """
    order, new = _dense_groups(words)
    rank = np.empty(len(words), np.int32)
    rank[order] = _group_starts(new)
    # Only suffixes that share their first bytes with others are looked at again.
    active, depth = order[~(new & np.append(new[1:], True))], 0
    del order, new
    # Suffixes that end within the first 8 bytes are told apart by their end.
    second = np.where(left[active] < 8, number[active], np.int32(0))
    while len(active):
        pair = rank[active].astype(np.int64)
        pair <<= 32
        pair |= second
        order, new = _dense_groups(pair)
        active = active[order]
        del pair, order
        old = rank[active]
        rank[active] = old + _group_starts(new) - _group_starts(np.concatenate([[True], old[1:] != old[:-1]]))
        active = active[~(new & np.append(new[1:], True))]
        depth = 2 * depth or 8
        second = rank[active + np.int32(depth)]
    return rank


def repeated_starts(texts: list[bytes], length: int) -> np.ndarray:
    """For each place of the joined ``texts`` (one more place after each text), whether the ``length`` bytes from there
    lie within its text and also start at another place.  The texts are UTF-8, cut anywhere, and have less than 2 GB in all:
    places take 32 bits."""
    # UTF-8 has no byte 255, so every byte can move up by one and leave 0 to the ends of texts.
    data = np.frombuffer(b"\xff".join(texts) + b"\xff" * 9, np.uint8) + np.uint8(1)
    n = len(data) - 8
    places = np.arange(n, dtype=np.int32)
    ends = (np.cumsum([len(t) + 1 for t in texts]) - 1).astype(np.int32)
    number = np.repeat(np.arange(1, len(texts) + 1, dtype=np.int32), np.diff(ends, prepend=np.int32(-1)))
    left = ends[number - 1] - places
    words = np.zeros(n, np.uint64)
    for i in range(8):
        words <<= np.uint64(8)
        words |= np.where(left > i, data[i : i + n], np.uint8(0))
    suffixes = np.empty(n, np.int32)
    suffixes[_ranks(words, left, number)] = places
    del number
    # The byte before each suffix; the ends of texts all differ.
    symbol = data[:n].astype(np.int32)
    symbol[ends] = -np.arange(1, len(texts) + 1)
    transform = symbol[suffixes - 1]
    run_end = np.append(np.flatnonzero(transform[1:] != transform[:-1]), n - 1).astype(np.int32)
    del symbol, transform
    found = np.zeros(n, bool)
    # At a run's first suffix the match with the suffix before is measured, at its last one that with the suffix after.
    for sampled, step in ((np.append(np.int32(0), run_end[:-1] + np.int32(1)), -1), (run_end, 1)):
        match = np.full(n, -1, np.int32)
        for begin in range(0, len(sampled), SAMPLES):
            some = sampled[begin : begin + SAMPLES]
            inside = (some + step >= 0) & (some + step < n)
            own, other = suffixes[some], suffixes[np.where(inside, some + step, 0)]
            match[own] = np.where(inside, _common(words, own, other, np.minimum(left[own], left[other])), 0)
        last = np.maximum.accumulate(np.where(match >= 0, places, np.int32(0)))
        found |= match[last] - (places - last) >= length
    return found


def _common(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Number of equal bytes from the places ``a`` and ``b`` on, at most ``most``."""
    common, active, at = most.copy(), np.flatnonzero(most > 0), 0
    while len(active):
        differ = words[a[active] + at] ^ words[b[active] + at]
        unequal = active[differ != 0]
        # The highest byte that differs follows the equal ones.
        equal = sum((differ[differ != 0] >> np.uint64(56 - 8 * i) == 0).astype(np.int64) for i in range(8))
        common[unequal] = np.minimum(at + equal, most[unequal])
        at += 8
        active = active[(differ == 0) & (most[active] > at)]
    return common
