"""Packing item lengths into as few bins as possible, from their histogram alone.

The lengths are whole numbers up to the capacity, so their counts are a table
of bounded size however many items there are. Bins that are filled alike are
made many at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAX_NODES = 5_000
BRANCHES = 3


@dataclass(frozen=True)
class Filling:
    """``times`` bins, each holding ``items``: (length, how many), longest first."""

    items: tuple[tuple[int, int], ...]
    times: int


def _best_fit(left: np.ndarray, gap: int) -> list[int]:
    """Lengths that fill ``gap``, each the longest that still fits. Takes them out of ``left``."""
    taken = []
    while gap > 0 and len(fits := np.flatnonzero(left[: gap + 1])):
        length = int(fits[-1])
        many = min(int(left[length]), gap // length)
        taken += [length] * many
        left[length] -= many
        gap -= many * length
    return taken


def _completions(counts: np.ndarray, capacity: int, branches: int) -> list[tuple[list[int], int]]:
    """The undominated ways to fill a bin around the longest item, least waste first, with their waste.

    An item that closes the gap exactly dominates every other filling. Of the
    pairs that begin with the same item, the one with the longest second item
    dominates the rest. What a pair leaves is filled by best fit.
    """
    longest = int(np.flatnonzero(counts)[-1])
    left = counts.copy()
    left[longest] -= 1
    gap = capacity - longest
    if gap == 0 or left[gap]:
        return [([longest] + [gap] * (gap > 0), 0)]
    fits = np.flatnonzero(left[: gap + 1])
    starts = [[]]
    if len(fits):
        second = np.searchsorted(fits, gap - fits, "right") - 1
        mate = fits[second]
        right = (second >= 0) & (mate <= fits) & ((mate != fits) | (left[fits] > 1))
        first, mate = fits[right], mate[right]
        order = np.lexsort((-first, -(first + mate)))[:branches]
        starts += [[int(first[i]), int(mate[i])] for i in order]
    found = {}
    for start in starts:
        rest = left.copy()
        np.subtract.at(rest, start, 1)
        items = [longest, *start, *_best_fit(rest, gap - sum(start))]
        found.setdefault(tuple(sorted(items, reverse=True)), capacity - sum(items))
    return sorted(((list(k), waste) for k, waste in found.items()), key=lambda x: x[1])[:branches]


def _filling(items: list[int], counts: np.ndarray) -> Filling:
    """``items`` as often as ``counts`` allows."""
    lengths, many = np.unique(items, return_counts=True)
    pairs = tuple((int(a), int(b)) for a, b in zip(lengths[::-1], many[::-1], strict=True))
    return Filling(pairs, min(int(counts[a]) // b for a, b in pairs))


def _without(counts: np.ndarray, filling: Filling) -> np.ndarray:
    counts = counts.copy()
    for length, many in filling.items:
        counts[length] -= many * filling.times
    return counts


def least_bins(counts: np.ndarray, capacity: int) -> int:
    """A number of bins that no packing can beat, by the waste that long items force.

    Items of over half a bin have a bin each. Beside those longer than
    ``capacity - k`` nothing of length ``k`` or more fits, so items from ``k``
    to half a bin need the room beside the others, or more bins. The best ``k`` counts.
    """
    upto = np.concatenate([[0], np.cumsum(counts)])
    tokens = np.concatenate([[0], np.cumsum(counts * np.arange(capacity + 1))])
    k, half = np.arange(capacity // 2 + 1), capacity // 2 + 1
    room = (upto[capacity + 1 - k] - upto[half]) * capacity - (tokens[capacity + 1 - k] - tokens[half])
    more = -(-(tokens[half] - tokens[k] - room) // capacity)
    return int(upto[-1] - upto[half] + max(0, more.max()))


def pack_lengths(counts: np.ndarray, capacity: int, max_nodes: int = MAX_NODES, branches: int = BRANCHES) -> list[Filling]:
    """Fill bins of ``capacity`` with ``counts[length]`` items of each length.

    Depth-first over the fillings of the bin around the longest item left.
    The best-fit packing is the first incumbent. A branch ends once its bins
    and the least number of bins for what is left reach the incumbent's. The
    search stops at a packing that no other can beat or after ``max_nodes``
    steps beyond its first full descent; every item is packed either way.
    """
    counts = np.asarray(counts, np.int64)
    least = least_bins(counts, capacity)
    best: list[Filling] = []
    left = counts
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        rest = left.copy()
        rest[longest] -= 1
        best.append(_filling([longest, *_best_fit(rest, capacity - longest)], left))
        left = _without(left, best[-1])
    fewest = sum(f.times for f in best)
    stack = [(counts, None, 0, None)]
    nodes, descended = 0, False
    while stack and fewest > least and (nodes < max_nodes or not descended):
        before, filling, bins, path = stack.pop()
        left = _without(before, filling) if filling else before
        if bins + least_bins(left, capacity) >= fewest:
            descended = True
            continue
        if not left.any():
            fewest, best, descended = bins, [], True
            while path:
                path, step = path
                best.append(step)
            continue
        nodes += 1
        for items, _ in reversed(_completions(left, capacity, branches)):
            step = _filling(items, left)
            stack.append((left, step, bins + step.times, (path, step)))
    return best


@dataclass(frozen=True)
class Slots:
    """Where the n-th item of each length goes."""

    keys: np.ndarray
    first: np.ndarray
    bins: np.ndarray
    each: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray

    SPAN = 1 << 48

    @classmethod
    def of(cls, fillings: list[Filling]) -> Slots:
        upto: dict[int, int] = {}
        rows, bins = [], 0
        for filling in fillings:
            ends = np.cumsum([0, *(a * b for a, b in filling.items)])
            for (length, many), offset in zip(filling.items, ends[:-1], strict=True):
                at = upto.get(length, 0)
                rows.append((length * cls.SPAN + at, at, bins, many, int(offset), length))
                upto[length] = at + many * filling.times
            bins += filling.times
        table = np.array(sorted(rows), np.int64).reshape(-1, 6)
        return cls(*table.T)

    def place(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bin and offset of the item with rank ``ranks`` (from 0) among those as long."""
        at = np.searchsorted(self.keys, lengths * self.SPAN + ranks, "right") - 1
        nth = ranks - self.first[at]
        return self.bins[at] + nth // self.each[at], self.offsets[at] + nth % self.each[at] * self.lengths[at]
