"""Equal byte windows by common prefixes on a Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

from incidentflow.llm.passages import Search, Units

WINDOW_BYTES = 50
#: Length in bytes of the sequences that windows are first matched by.
SHORT = 24


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``data``, taken as a ring, sorted by what follows, compared over ``depth``
    bytes or more. Each sort joins as many ranks of the last one as fit in 64 bits, two or more."""
    n = len(data)
    padded = np.concatenate([data, np.resize(data, 8)])
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | padded[k : k + n]
    known = 8
    while True:
        order = np.argsort(key)
        if known >= depth:
            return order
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1])[:n])
        bits = max(1, int(rank.max(initial=0)).bit_length())
        key, joined = rank, 1
        while (joined + 1) * bits <= 64 and joined * known < depth:
            key = key << np.uint64(bits) | np.roll(rank, -joined * known)
            joined += 1
        known *= joined


def prefix_intervals(transform: np.ndarray, length: int) -> np.ndarray:
    """For each rank in suffix order, the number of its interval of suffixes that share their
    first ``length`` bytes.

    Intervals of common prefixes of 1, 2, 3 ... bytes are found in turn: putting a byte before
    the suffixes of one interval gives an interval whose prefixes are one longer, so two
    neighbours part at the next length where the suffixes after their first byte have parted.
    Each border is found once, at its length, and the search ends at ``length``.
    """
    follow = np.argsort(transform, kind="stable")
    first = transform[follow]
    border = np.append(True, first[1:] != first[:-1])
    together = np.flatnonzero(~border)
    for _ in range(length - 1):
        interval = np.cumsum(border, dtype=np.int32)
        parted = interval[follow[together]] != interval[follow[together - 1]]
        if not parted.any():
            break
        border[together[parted]] = True
        together = together[~parted]
    return np.cumsum(border) - 1


def classes(data: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    order = suffix_order(data, length + 1)
    number = np.empty(len(data), np.int64)
    number[order] = prefix_intervals(data[order - 1], length)
    return number[windows]


def search(window: int = WINDOW_BYTES) -> Search:
    """Drops bytes of texts that repeat ``window`` bytes or more of an earlier document."""
    return Search(Units(words=False), window, SHORT, classes)
