"""Equal word windows by suffix trees that are built apart for groups of prefixes."""

from __future__ import annotations

import numpy as np

from incidentflow.llm.passages import Search, Units

WINDOW_WORDS = 50
#: Length in words of the sequences that windows are first matched by.
SHORT = 20
#: Suffixes that one tree is built for at a time.
TREE_SUFFIXES = 1 << 20


def branches(values: np.ndarray, suffixes: np.ndarray, node: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes of some nodes, dealt to the children that their word at ``depth`` leads to."""
    word = values[suffixes + depth]
    order = np.lexsort((word, node))
    suffixes, node, word = suffixes[order], node[order], word[order]
    child = np.cumsum(np.append(False, (node[1:] != node[:-1]) | (word[1:] != word[:-1]))[: len(node)])
    return suffixes, child


def prefix_groups(values: np.ndarray, suffixes: np.ndarray, depth: int, length: int) -> list[tuple[np.ndarray, int]]:
    """``suffixes`` split by prefixes that are as long as needed for groups of TREE_SUFFIXES at
    most, each with the number of words that its suffixes surely share. Small prefixes share a group."""
    if len(suffixes) <= TREE_SUFFIXES or depth == length:
        return [(suffixes, depth)]
    suffixes, child = branches(values, suffixes, np.zeros(len(suffixes), np.int64), depth)
    sizes = np.bincount(child)
    groups, start, stop = [], 0, 0
    for size in sizes.tolist():
        if size > TREE_SUFFIXES:
            if stop > start:
                groups.append((suffixes[start:stop], depth))
            groups += prefix_groups(values, suffixes[stop : stop + size], depth + 1, length)
            start = stop + size
        elif stop + size - start > TREE_SUFFIXES:
            groups.append((suffixes[start:stop], depth))
            start = stop
        stop += size
    return [*groups, (suffixes[start:stop], depth)] if stop > start else groups


def classes(values: np.ndarray, windows: np.ndarray, length: int) -> np.ndarray:
    """The tree grows from its root a word at a time. A suffix that is alone in its node is a
    leaf and done; nodes that still hold several at ``length`` words are the repeats."""
    number = np.empty(len(values), np.int64)
    number[windows] = np.arange(len(windows))
    for suffixes, depth in prefix_groups(values, windows, 0, length):
        node = np.zeros(len(suffixes), np.int64)
        for at in range(depth, length):
            if not len(suffixes):
                break
            suffixes, node = branches(values, suffixes, node, at)
            inner = np.bincount(node)[node] > 1
            suffixes, node = suffixes[inner], node[inner]
        if len(suffixes):
            first = np.append(True, node[1:] != node[:-1])
            number[suffixes] = number[suffixes[first]][np.cumsum(first) - 1]
    return number[windows]


def search(window: int = WINDOW_WORDS) -> Search:
    """Drops words of texts that repeat ``window`` words or more of an earlier document."""
    return Search(Units(words=True), window, SHORT, classes)
