"""Canonical, length-limited Huffman codes over token ids, packed and unpacked with numpy.

A block of ids is one bit string.  The bit offset of every ``STEP``-th id is kept as a checkpoint, so a block is
decoded from all its checkpoints side by side with one table look-up per id.
"""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 18
#: Ids between two checkpoints.
STEP = 128


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code (0: the id doesn't occur), the shortest in total that keep to ``max_bits``.

    Package-merge: ``max_bits`` times, pairs of the cheapest items so far are packed and merged with the ids.  The
    number of ids among the items chosen in each round, from the last back to the first, gives the lengths.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids don't fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.int64)
    rounds, items = [], weights
    for _ in range(max_bits):
        merged = np.concatenate([weights, packed := items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)]) if rounds else weights
        order = np.argsort(merged, kind="stable")
        rounds.append(order < len(weights))
        items = merged[order]
    chosen = 2 * len(used) - 2
    for is_id in reversed(rounds):
        ids = int(is_id[:chosen].sum())
        lengths[used[:ids]] += 1
        chosen = 2 * (min(chosen, len(is_id)) - ids)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: codes rise by length, then by id."""
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    codes = np.zeros(len(lengths), np.uint64)
    if len(order):
        top = int(lengths[order[-1]])
        # Written with the longest length, each code is the sum of the ranges that the earlier ones take.
        taken = np.cumsum(np.uint64(1) << (top - lengths[order].astype(np.int64)).astype(np.uint64))
        codes[order] = np.concatenate([[0], taken[:-1]]).astype(np.uint64) >> (top - lengths[order].astype(np.int64)).astype(np.uint64)
    return codes


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids' codes as big-endian 32-bit words, and the checkpoints: the bit offset of every ``STEP``-th id."""
    bits = lengths[ids].astype(np.int64)
    ends = np.cumsum(bits)
    starts = ends - bits
    words = np.zeros((int(ends[-1]) >> 5) + 2 if len(ids) else 0, np.uint64)
    if len(ids):
        shifted = codes[ids] << (64 - (starts & 31) - bits).astype(np.uint64)
        word = starts >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        words[word[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
        words[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4"), starts[::STEP]


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """For each string of as many bits as the longest code: the id that it begins with, and that id's length."""
    top = int(lengths.max(initial=1))
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    table = np.repeat(order.astype(np.int64) << 8 | lengths[order], 1 << (top - lengths[order].astype(np.int64)))
    return np.concatenate([table, np.zeros((1 << top) - len(table), np.int64)]), top


def unpack(words: np.ndarray, checkpoints: np.ndarray, n_ids: int, table: np.ndarray, top: int) -> np.ndarray:
    """The ids of a block, decoded from all its checkpoints at once."""
    if not n_ids:
        return np.zeros(0, np.uint32)
    high = np.concatenate([words.astype(np.uint64), np.zeros(2, np.uint64)])
    pairs = high[:-1] << np.uint64(32) | high[1:]
    at, last = checkpoints.astype(np.int64), len(pairs) - 1
    ids = np.empty((STEP, len(at)), np.uint32)
    mask = np.uint64((1 << top) - 1)
    for step in range(STEP):
        window = pairs[np.minimum(at >> 5, last)] >> (64 - top - (at & 31)).astype(np.uint64) & mask
        found = table[window]
        ids[step] = found >> 8
        at += found & 255
    return ids.T.reshape(-1)[:n_ids]
