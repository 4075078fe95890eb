from __future__ import annotations

import numpy as np
import pytest

from courtside.llm.decontaminate import ItemIndex, edit_distances, find_leaks, without_leaks

rng = np.random.default_rng(8)
VOCABULARY = ["".join(rng.choice(list("abcdefghij"), 5)) for _ in range(400)]


def prose(words):
    return rng.choice(VOCABULARY, words).tolist()


def distance(item, text):
    """Fewest edits to a stretch of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j - 1] + (a != b), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_edit_distances_are_exact():
    texts = rng.integers(0, 4, (50, 14))
    for size in (1, 5, 9):
        item = rng.integers(0, 4, size)
        assert edit_distances(item, texts).tolist() == [distance(item, t) for t in texts]


@pytest.mark.parametrize(("edited", "recall"), [(0, 1.0), (0.05, 0.97), (0.1, 0.93)])
def test_edited_items_are_found(edited, recall):
    items = [prose(int(n)) for n in rng.integers(8, 90, 150)]
    index = ItemIndex.of(list(range(len(items))), [" ".join(i) for i in items])
    texts = []
    for item in items:
        changed = list(item)
        for place in rng.choice(len(item), int(edited * len(item)), replace=False):
            changed[place] = rng.choice(["", "another", f"{changed[place]} more"])
        texts.append(" ".join([*prose(40), *changed, *prose(30)]))
    found = {(t, i) for t, i, *_ in index.search(texts)}
    assert np.mean([(i, i) in found for i in range(len(items))]) >= recall
    assert all(t == i for t, i in found)


@pytest.mark.parametrize("words", [5, 6, 7, 10, 15, 23, 34, 51, 62, 93])
def test_items_of_every_length_are_found_at_the_edit_limit(words):
    items = [prose(words) for _ in range(150)]
    index = ItemIndex.of(list(range(len(items))), [" ".join(i) for i in items])
    for edit in ("", "another"):
        texts = []
        for n, item in enumerate(items):
            changed = list(item)
            for place in rng.choice(words, words // 5, replace=False):
                changed[place] = edit
            texts.append(" ".join([*prose(40 + n % 12), *changed, *prose(30)]))
        found = {(t, i) for t, i, *_ in index.search(texts)}
        assert np.mean([(i, i) in found for i in range(len(items))]) >= 0.9


def test_odd_rows_and_benchmarks(spark, odd_docs, no_docs):
    item = "The cat sat on the mat, and looked at the moon."
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (None, item), (10, "one")], "item_id long, text string")
    for limit in (1 << 20, 800):
        found = find_leaks(odd_docs, benchmark, limit).collect()
        assert sorted((r["doc_id"], r["item_id"], r["first_word"], r["edits"]) for r in found) == [(1, 7, 0, 0), (1, 7, 0, 0), (5, 7, 0, 0)]
        kept = without_leaks(odd_docs, benchmark, limit)
        assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 2, 3, 4, 6, 7]
    assert find_leaks(no_docs, benchmark).count() == find_leaks(odd_docs, benchmark.limit(0)).count() == 0


def test_items_of_few_words_are_found_on_request():
    items = ["one", "two words", "four words of text", "five words make an item"]
    texts = ["Only one.", "here two words stand", "two other words", "all four words of text", "four words of a text", "five words make an item"]
    found = [(t, i) for t, i, *_ in ItemIndex.of([0, 1, 2, 3], items, min_words=1).search(texts)]
    assert found == [(0, 0), (1, 1), (3, 2), (5, 3)]
    assert [(t, i) for t, i, *_ in ItemIndex.of([0, 1, 2, 3], items).search(texts)] == [(5, 3)]
