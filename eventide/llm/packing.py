"""Simple-8b packing of unsigned integers into 64-bit words.

The top four bits of a word are a selector that says how many values the other
60 bits hold and how wide each is (``LAYOUTS``, by selector): from 60 values of
one bit to one value of 60 bits. Selector 0 is an escape for values of more than
60 bits: the word holds the value's place in a separate list. Values of one
group never share a word with the next group, so a list of the groups' first
words is enough to decode any of them alone.
"""

from __future__ import annotations

import numpy as np

#: Values per word and bits per value, for selectors 2 to 15.
LAYOUTS = {2: (60, 1), 3: (30, 2), 4: (20, 3), 5: (15, 4), 6: (12, 5), 7: (10, 6), 8: (8, 7),
           9: (7, 8), 10: (6, 10), 11: (5, 12), 12: (4, 15), 13: (3, 20), 14: (2, 30), 15: (1, 60)}
ESCAPE = 0
WIDEST = 60
#: Below so many groups, stepping through each alone is faster than through all at once.
SIDE_BY_SIDE = 50
GAP = np.zeros(WIDEST, dtype=np.uint8)
COUNTS = np.array([1, 0] + [LAYOUTS[s][0] for s in range(2, 16)], dtype=np.int64)


def _most_that_fit(values: np.ndarray) -> np.ndarray:
    """For every position, how many values from there on fit in one word; 0 asks for an escape."""
    small = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    fit = (small < (1 << 60)).astype(np.uint8) if small.dtype == np.uint64 else np.ones(len(small), dtype=np.uint8)
    largest, width, most = small, 1, int(np.iinfo(small.dtype).max)
    for count, bits in sorted(LAYOUTS.values())[1:]:
        step = count - width  # the maximum over count values, from that over fewer
        wider = largest.copy()
        np.maximum(largest[:-step], largest[step:], out=wider[:-step])
        largest, width = wider, count
        np.maximum(fit, (largest <= min((1 << bits) - 1, most)) * np.uint8(count), out=fit)
    return fit


def _heads(jump: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each group's words begin, in order, and how many words each group has.

    Groups advance side by side while many are left, then one after the other.
    """
    found, owner = [start[:0]], [start[:0]]
    at, left = start.copy(), np.flatnonzero(start < end)
    while len(left) > SIDE_BY_SIDE:
        here = at[left]
        found.append(here)
        owner.append(left)
        at[left] = here = here + jump[here]
        left = left[here < end[left]]
    steps = jump.tobytes() if len(left) else b""
    for g in left.tolist():
        heads, i, last = [], int(at[g]), int(end[g])
        while i < last:
            heads.append(i)
            i += steps[i]
        found.append(np.array(heads, dtype=np.int64))
        owner.append(np.full(len(heads), g))
    return np.sort(np.concatenate(found)), np.bincount(np.concatenate(owner), minlength=len(start))


def pack(groups: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, escaped values, and the first word of each group."""
    spaced = np.concatenate([x for g in groups for x in (g, GAP)] or [GAP])
    fit = _most_that_fit(spaced)
    lengths = np.array(list(map(len, groups)), dtype=np.int64)
    ends = np.cumsum(lengths + WIDEST) - WIDEST
    start, per_group = _heads(np.maximum(fit, 1), ends - lengths, ends)
    count, words = fit[start], np.zeros(len(start), dtype=np.uint64)
    for selector, (n, bits) in LAYOUTS.items():
        mine = np.flatnonzero(count == n)
        packed = np.full(len(mine), selector << 60, dtype=np.uint64)
        for j in range(n):
            packed |= spaced[start[mine] + j].astype(np.uint64) << np.uint64(j * bits)
        words[mine] = packed
    escaped = np.flatnonzero(count == 0)
    words[escaped] = np.arange(len(escaped), dtype=np.uint64)
    return words, spaced[start[escaped]], np.cumsum(per_group) - per_group


def unpack(words: np.ndarray, escaped: np.ndarray, first_words: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
    """The groups that :func:`pack` was given; ``lengths`` has the number of values in each."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    begin = np.concatenate([[0], np.cumsum(COUNTS[selector])])
    values = np.zeros(begin[-1], dtype=np.uint64)
    for s, (n, bits) in LAYOUTS.items():
        mine = np.flatnonzero(selector == s)
        for j in range(n):
            values[begin[mine] + j] = (words[mine] >> np.uint64(j * bits)) & np.uint64((1 << bits) - 1)
    mine = np.flatnonzero(selector == ESCAPE)
    values[begin[mine]] = escaped[words[mine].astype(np.int64)]
    return [values[begin[w]:begin[w] + n] for w, n in zip(first_words, lengths)]
