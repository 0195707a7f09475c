"""Suffix arrays and common prefixes with numpy, for texts of a few megabytes.

A byte text is sorted by induction: suffixes are classified, the short
substrings between local minima are sorted and named, the named text (about a
third as long) is sorted in turn, and all other suffixes follow from it in two
linear passes. The passes go bucket by bucket, each as a few array operations.
"""

from __future__ import annotations

import numpy as np


def sort_by_doubling(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Order of all suffixes of an integer text, of any alphabet.

    Ranks of twice the length come from pairs of ranks. With ``depth``, order
    beyond that many symbols is left open.
    """
    n = len(symbols)
    _, rank = np.unique(symbols, return_inverse=True)
    rank = rank.astype(np.int64) + 1
    width = 1
    while True:
        key = rank * (int(rank.max(initial=0)) + 1)
        key[: max(0, n - width)] += rank[width:]
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        fresh = np.empty(n, np.int64)
        fresh[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1])))[:n]
        rank, width = fresh, width * 2
        if n < 2 or rank[order[-1]] == n or (depth is not None and width >= depth):
            return order


def _classify(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it."""
    differs = np.flatnonzero(text[:-1] != text[1:])
    up = np.append(text[differs] < text[differs + 1], False)
    return np.repeat(up, np.diff(np.concatenate(([-1], differs, [len(text) - 1]))))


def _place(members: np.ndarray, text: np.ndarray, wanted: np.ndarray, own: int, queues: list[list[np.ndarray]]) -> np.ndarray:
    """Queue the wanted suffixes that start one byte before ``members``.

    Those of the members' own bucket are returned instead.
    """
    earlier = members[members > 0] - 1
    earlier = earlier[wanted[earlier]]
    first = text[earlier]
    stays = first == own
    others, first = earlier[~stays], first[~stays]
    if len(others):
        order = np.argsort(first, kind="stable")
        first, others = first[order], others[order]
        cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
        for start, stop in zip([0, *cuts.tolist()], [*cuts.tolist(), len(first)], strict=True):
            queues[first[start]].append(others[start:stop])
    return earlier[stays]


def _induce(text: np.ndarray, smaller: np.ndarray, minima: np.ndarray) -> np.ndarray:
    """Order of all suffixes, from the order of those at local minima.

    Buckets of first bytes are walked up for the suffixes larger than their
    successor, then down for the smaller ones.
    """
    first = text[minima]
    order = np.argsort(first, kind="stable")
    seeds = np.split(minima[order], np.searchsorted(first[order], np.arange(1, 256)))
    queues: list[list[np.ndarray]] = [[] for _ in range(256)]
    queues[text[-1]].append(np.array([len(text) - 1]))
    larger_kind = ~smaller
    larger = []
    for bucket, queue in enumerate(queues):
        for members in queue:  # grows while runs of one byte add to it
            if len(more := _place(members, text, larger_kind, bucket, queues)):
                queue.append(more)
        larger.append(np.concatenate(queue) if queue else minima[:0])
        _place(seeds[bucket], text, larger_kind, bucket, queues)
    queues = [[] for _ in range(256)]
    found = []
    for bucket in range(255, -1, -1):
        queue = queues[bucket]
        for members in queue:
            if len(more := _place(members, text, smaller, bucket, queues)):
                queue.append(more)
        late = _place(larger[bucket][::-1], text, smaller, bucket, queues)
        assert not len(late)
        found += [*queue, larger[bucket][::-1]]
    return np.concatenate(found)[::-1]


def _same_pieces(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether each piece of ``text`` equals the piece listed before it."""
    same = np.append(False, sizes[1:] == sizes[:-1])
    live, offset = np.flatnonzero(same), 0
    while len(live):
        equal = text[starts[live] + offset] == text[starts[live - 1] + offset]
        same[live[~equal]] = False
        offset += 1
        live = live[equal & (sizes[live] > offset)]
    return same


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of a byte text, in order."""
    if len(text) < 2:
        return np.arange(len(text))
    smaller = _classify(text)
    minima = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(minima) > 1:
        rough = _induce(text, smaller, minima)
        is_minimum = np.zeros(len(text), bool)
        is_minimum[minima] = True
        rough = rough[is_minimum[rough]]
        sizes = np.zeros(len(text), np.int64)  # up to and with the next minimum
        sizes[minima] = np.diff(np.append(minima, len(text) - 1)) + 1
        names = np.empty(len(text), np.int64)
        names[rough] = np.cumsum(~_same_pieces(text, rough, sizes[rough]))
        minima = minima[sort_by_doubling(names[minima])]
    return _induce(text, smaller, minima)


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length shared by each suffix with the one before it in order, by position.

    Compared are only suffixes whose preceding byte differs from that of their
    neighbour; elsewhere the value is one less than at the position before.
    """
    n = len(text)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    derived = (at > 0) & (before > 0)
    derived[derived] = text[at[derived] - 1] == text[before[derived] - 1]
    own = np.flatnonzero(~derived)
    length = np.zeros(len(own), np.int64)
    padded = np.concatenate((text, np.zeros(16, np.uint8)))
    eight = np.ndarray((n + 8,), "<u8", padded.tobytes(), strides=(1,))
    live = np.flatnonzero(before[own] >= 0)
    while len(live):
        a, b = own[live] + length[live], before[own[live]] + length[live]
        room = n - np.maximum(a, b)
        differ = eight[np.minimum(a, n)] ^ eight[np.minimum(b, n)]
        lowest = differ & (~differ + np.uint64(1))
        equal = np.where(differ == 0, 8, np.log2(np.maximum(lowest, 1).astype(np.float64)).astype(np.int64) // 8)
        length[live] += np.minimum(equal, np.maximum(room, 0))
        live = live[(equal == 8) & (room > 8)]
    source = np.maximum.accumulate(np.where(derived, 0, at))
    values = np.zeros(n, np.int64)
    values[own] = length
    return values[source] - (at - source)
