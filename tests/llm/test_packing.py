from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courtside.llm.bin_completion import least_bins, pack_lengths
from courtside.llm.packing import pack_documents
from courtside.llm.tokens import tokenizer_path


def fewest_bins(items, capacity):
    """By trying every bin for every item."""
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + items[i] <= capacity:
                place(i + 1, [*bins[:b], bins[b] + items[i], *bins[b + 1 :]])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=8))
def test_small_packings_use_the_fewest_bins(items):
    fillings = pack_lengths(np.bincount(items, minlength=21), 20)
    packed = Counter()
    for filling in fillings:
        assert sum(a * b for a, b in filling.items) <= 20
        for length, many in filling.items:
            packed[length] += many * filling.times
    assert packed == Counter(items)
    assert sum(f.times for f in fillings) == fewest_bins(sorted(items, reverse=True), 20)


def test_many_items_waste_almost_nothing():
    counts = np.random.default_rng(2).integers(1, 1000, 2049)
    counts[0] = 0
    fillings = pack_lengths(counts, 2048, max_nodes=50)
    assert sum(f.times for f in fillings) <= 1.003 * least_bins(counts, 2048)


@pytest.mark.parametrize("capacity", [16, 2048])
def test_every_piece_has_a_place_of_its_own(odd_docs, capacity):
    rows = pack_documents(odd_docs, tokenizer_path(), capacity=capacity).collect()
    bins = defaultdict(list)
    for r in rows:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in bins.values():
        assert [o for o, _ in sorted(pieces)] == np.cumsum([0, *(n for _, n in sorted(pieces))])[:-1].tolist()
        assert sum(n for _, n in pieces) <= capacity
    assert len(bins) == -(-sum(r["length"] for r in rows) // capacity)
    assert Counter(r["doc_id"] for r in rows if r["piece"] == 0) == Counter([1, 1, 2, 3, 4, 5, 6, 7, None])


def test_no_documents_give_no_rows(no_docs):
    assert pack_documents(no_docs, tokenizer_path()).count() == 0
