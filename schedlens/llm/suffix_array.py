"""Suffix arrays by induced sorting, and the common prefixes they show."""

from __future__ import annotations

import numpy as np

#: Suffixes placed one by one in the time that a step for a whole bucket takes.
STEP_COST = 100


def _equal_neighbours(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each substring equals the one before it."""
    equal = np.concatenate([[False], lengths[1:] == lengths[:-1]])
    active = np.flatnonzero(equal)
    offset = 0
    while len(active):
        active = active[lengths[active] > offset]
        same = text[starts[active] + offset] == text[starts[active - 1] + offset]
        equal[active[~same]] = False
        active = active[same]
        offset += 1
    return equal


class Buckets:
    """A text's suffixes by first letter, filled in order from those already placed."""

    def __init__(self, text: np.ndarray, smaller: np.ndarray):
        sizes = np.bincount(text)
        self.text, self.smaller = text, smaller
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes

    def induce_one_by_one(self, order: np.ndarray) -> np.ndarray:
        """All suffixes in the order that the sorted leftmost smaller ones imply."""
        letters, smaller, n = self.text.tolist(), self.smaller.tolist(), len(self.text)
        found = [-1] * n
        end = self.ends.tolist()
        for i in reversed(order.tolist()):
            c = letters[i]
            end[c] -= 1
            found[end[c]] = i
        start = self.starts.tolist()
        found[start[letters[-1]]] = n - 1
        start[letters[-1]] += 1
        for i in found:
            if i > 0 and not smaller[i - 1]:
                c = letters[i - 1]
                found[start[c]] = i - 1
                start[c] += 1
        end = self.ends.tolist()
        for i in reversed(found):
            if i > 0 and smaller[i - 1]:
                c = letters[i - 1]
                end[c] -= 1
                found[end[c]] = i - 1
        return np.array(found)

    def induce_by_letter(self, order: np.ndarray) -> np.ndarray:
        """The same, taking all suffixes at once that a bucket holds at the time."""
        text, starts, ends = self.text, self.starts, self.ends
        found = np.full(len(text), -1)

        def place(suffixes: np.ndarray, free: np.ndarray, way: int) -> None:
            letters = text[suffixes]
            counts = np.bincount(letters, minlength=len(free))
            rank = np.arange(len(suffixes)) - np.repeat(np.cumsum(counts) - counts, counts)
            found[np.repeat(free, counts) + way * rank] = suffixes[np.argsort(letters, kind="stable")]
            free += way * counts

        def previous(suffixes: np.ndarray, smaller: bool) -> np.ndarray:
            before = suffixes[suffixes > 0] - 1
            return before[self.smaller[before] == smaller]

        free = ends - 1
        place(order[::-1], free, -1)
        leftmost = free + 1
        free = starts.copy()
        place(np.array([len(text) - 1]), free, 1)
        for c in range(len(starts)):
            done = starts[c]
            while done < free[c]:
                wave, done = found[done : free[c]].copy(), free[c]
                place(previous(wave, False), free, 1)
            place(previous(found[leftmost[c] : ends[c]], False), free, 1)
        larger_end, free = free, ends - 1
        for c in reversed(range(len(starts))):
            done = ends[c] - 1
            while done > free[c]:
                wave, done = found[free[c] + 1 : done + 1][::-1].copy(), free[c]
                place(previous(wave, True), free, -1)
            place(previous(found[starts[c] : larger_end[c]][::-1], True), free, -1)
        return found


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text``, small non-negative numbers, in order.

    A suffix is "smaller" (S) or "larger" (L) than the next one. The leftmost S
    positions cut the text into substrings, whose order, found by calling this on
    their ranks, induces that of all other suffixes in two linear passes.
    """
    n = len(text)
    if n < 2:
        return np.arange(n)
    step = np.sign(np.diff(text.astype(np.int64)))
    place = np.where(step != 0, np.arange(n - 1), n - 1)
    place = np.append(np.minimum.accumulate(place[::-1])[::-1], n - 1)
    smaller = np.append(step, -1)[place] > 0
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    buckets = Buckets(text, smaller)
    longest_run = (place - np.arange(n)).max() + 1
    # By letter, the steps are as many as the letters and their longest runs.
    induce = buckets.induce_by_letter if (len(buckets.ends) + longest_run) * STEP_COST < n else buckets.induce_one_by_one
    order = induce(leftmost)
    if not len(leftmost):
        return order
    marked = np.zeros(n, bool)
    marked[leftmost] = True
    order = order[marked[order]]
    length = np.zeros(n, np.int64)
    length[leftmost[:-1]] = np.diff(leftmost) + 1
    length[leftmost[-1]] = n - leftmost[-1]
    equal = _equal_neighbours(text, order, length[order])
    # The last substring ends with the text, before any letter: nothing equals it.
    last = int(np.flatnonzero(order == leftmost[-1])[0])
    equal[last : last + 2] = False
    names = np.empty(n, np.int64)
    names[order] = np.cumsum(~equal) - 1
    if equal.any():
        order = leftmost[suffix_array(names[leftmost])]
    return induce(order)


def common_prefixes(text: bytes, order: np.ndarray, most: int) -> np.ndarray:
    """In text order, how much each suffix shares with the one sorted before it, up to ``most``."""
    padded = np.frombuffer(text + bytes(most + 8), np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(padded, 8).copy().view(np.uint64).ravel()
    before = np.full(len(order), -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(order), np.int64)
    active = np.flatnonzero(before >= 0)
    for offset in range(0, most - most % 8, 8):
        active = active[words[active + offset] == words[before[active] + offset]]
        shared[active] += 8
        active = active[(np.maximum(active, before[active]) + offset + 8) < len(text)]
    return shared
