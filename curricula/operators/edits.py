"""Shortest edit scripts between two word lists.

The longest common subsequence is found by halving the old list: two bit-parallel passes
give its length for every split of the new one, and the best split is solved in the same
way on both sides. Memory stays proportional to the lists.
"""

from __future__ import annotations

import numpy as np


def common_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """The length of the longest common subsequence of ``a`` with each beginning of ``b``."""
    places: dict[str, int] = {}
    for j, word in enumerate(b):
        places[word] = places.get(word, 0) | 1 << j
    full = (1 << len(b)) - 1
    row = full
    for word in a:
        hits = row & places.get(word, 0)
        row = ((row + hits) | (row - hits)) & full
    # A zero bit marks where the common subsequence grows by one word.
    data = np.frombuffer((row ^ full).to_bytes(len(b) // 8 + 1, "little"), np.uint8)
    return np.concatenate([[0], np.cumsum(np.unpackbits(data, count=len(b), bitorder="little"), dtype=np.int64)])


def common_words(old: list[str], new: list[str]) -> list[tuple[int, int]]:
    """Places in both lists of a longest common subsequence, in order."""
    found, todo = [], [(0, len(old), 0, len(new))]
    while todo:
        a, b, c, d = todo.pop()
        while a < b and c < d and old[a] == new[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and old[b - 1] == new[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        if b - a == 1:
            found += [(a, j) for j in range(c, d) if new[j] == old[a]][:1]
            continue
        half = (a + b) // 2
        lengths = common_lengths(old[a:half], new[c:d]) + common_lengths(old[half:b][::-1], new[c:d][::-1])[::-1]
        cut = c + int(lengths.argmax())
        todo += [(a, half, c, cut), (half, b, cut, d)]
    return sorted(found)


def word_changes(old: str, new: str) -> list[dict]:
    """The fewest removals and additions that turn ``old`` into ``new``: ``at`` (a place in ``old``), ``removed``, ``added``."""
    a, b = ([w for w in text.split(" ") if w] for text in (old, new))
    changes, i, j = [], 0, 0
    for x, y in [*common_words(a, b), (len(a), len(b))]:
        if x > i or y > j:
            changes.append({"at": i, "removed": a[i:x], "added": b[j:y]})
        i, j = x + 1, y + 1
    return changes
