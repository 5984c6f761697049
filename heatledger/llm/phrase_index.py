"""A bidirectional index of word sequences that counts phrases of a few words.

The words of many pieces of text, as numbers with 0 between pieces, are sorted by all their suffixes, once forwards and
once backwards.  The word before each suffix forms the Burrows-Wheeler transform of either direction.  A phrase is an
interval in both orders.  The transform of an interval lists the words that extend the phrase at one end, and the
interval of each extension follows from it in both orders.  No text is looked at again.

Phrases are at most ``DEPTH`` words long, so suffixes are told apart by as many words only.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np

DEPTH = 5
_BASE = 0xD6E8FEB86659FD93
_POWERS = np.array([pow(_BASE, i, 2**64) for i in range(DEPTH)], np.uint64)
_UNDO = np.uint64(pow(_BASE, -1, 2**64))


def _ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs of numbers."""
    return np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)[1]


def _later(values: np.ndarray, by: int) -> np.ndarray:
    return np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])


def transform(ids: np.ndarray) -> np.ndarray:
    """The number before each suffix of ``ids``, in the order of the suffixes; ``ids`` begins and ends with 0."""
    two = _ranks(ids, _later(ids, 1)) + 1
    four = _ranks(two, _later(two, 2)) + 1
    order = np.argsort(four.astype(np.int64) << 32 | _later(ids, 4), kind="stable")
    return ids[order - 1].astype(np.int32)


@dataclass
class Phrases:
    """Phrases of one length in the order of their keys.

    ``start`` and ``back`` are the first places of their intervals in the forward and the backward order, ``size`` the
    number of occurrences; ``prefix`` and ``suffix`` the places, among the phrases one word shorter, of what remains without
    the last or first word.  ``total`` and ``named`` come from outside: occurrences in all indexes, and whether this index
    reports the phrase.
    """

    key: np.ndarray
    start: np.ndarray
    back: np.ndarray
    size: np.ndarray
    prefix: np.ndarray
    suffix: np.ndarray
    first: np.ndarray
    last: np.ndarray
    total: np.ndarray
    named: np.ndarray

    def arrays(self) -> list[np.ndarray]:
        """All fields; places and sizes within an index take 32 bits."""
        return [values.astype(np.int32) if f.name not in ("key", "total", "named") else values for f in fields(self) for values in [getattr(self, f.name)]]

    def take(self, at: np.ndarray) -> Phrases:
        return Phrases(*(values[at] if len(values) else values for values in vars(self).values()))


def single_words(keys: np.ndarray, ids: np.ndarray) -> Phrases:
    """The phrases of one word: word ``i + 1`` of ``ids`` has the key ``keys[i]``; keys ascend."""
    size = np.bincount(ids, minlength=len(keys) + 1)
    start, words, none = np.cumsum(size) - size, np.arange(1, len(keys) + 1), np.zeros(0, np.int64)
    return Phrases(keys, start[1:], start[1:], size[1:], none, none, words, words, none, none)


def _place(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of the wanted keys, -1 for those that aren't there."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def extend(known: Phrases, words: int, transformed: np.ndarray, word_keys: np.ndarray) -> Phrases:
    """All phrases of ``words`` words whose parts one word shorter are both ``known``.

    Even lengths grow at the front, by the forward transform; odd ones at the end, by the backward one.
    """
    front, n = words % 2 == 0, known.size.astype(np.int64)
    if not len(n):
        return known.take(np.zeros(0, np.int64))
    starts, others = (known.start, known.back) if front else (known.back, known.start)
    before = np.cumsum(n) - n
    parent = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) + (starts - before)[parent]
    pair = parent << 32 | transformed[at]
    order = np.argsort(pair, kind="stable")
    pair = pair[order]
    begin = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
    size = np.diff(np.append(begin, len(pair)))
    parent, word, at = pair[begin] >> 32, pair[begin] & 0xFFFFFFFF, at[order[begin]]
    # Where the suffix one word longer stands: the order of equal words is that of what follows them.
    longer = np.empty(len(transformed), np.int64)
    longer[np.argsort(transformed, kind="stable")] = np.arange(len(transformed))
    start, other = longer[at], others[parent] + begin - before[parent]
    real = word > 0
    parent, word, size, start, other = parent[real], word[real], size[real], start[real], other[real]

    old, added, power = known.key[parent], word_keys[word - 1], _POWERS[words - 1]
    if front:
        key, first, last = added + old * _POWERS[1], word, known.last[parent]
        rest = _place(known.key, key - word_keys[last - 1] * power)
        found = Phrases(key, start, other, size, rest, parent, first, last, *[np.zeros(0, np.int64)] * 2)
    else:
        key, first, last = old + added * power, known.first[parent], word
        rest = _place(known.key, (key - word_keys[first - 1]) * _UNDO)
        found = Phrases(key, other, start, size, parent, rest, first, last, *[np.zeros(0, np.int64)] * 2)
    found = found.take(np.flatnonzero(rest >= 0))
    return found.take(np.argsort(found.key))
