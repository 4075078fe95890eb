from __future__ import annotations

import random
from collections import Counter

import pytest

from courtside.llm.spelling import LETTERS, near_words, spelling_variants


def edits(word: str) -> set[str]:
    """All words one letter away."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in LETTERS}
    return (near | {a + c + b[1:] for a, b in cuts if b for c in LETTERS}) - {word}


def made_up_words(seed: int) -> list[str]:
    """Words of few letters, so that many are close, some of them very long."""
    rng = random.Random(seed)
    words = {"".join(rng.choices("abcé", k=rng.randint(6, 9))) for _ in range(400)} | {"ab" * 300, "ab" * 300 + "c", "ab" * 299 + "cb"}
    return sorted(words)


@pytest.mark.parametrize("part_words", [20_000, 25])
def test_near_words_are_those_of_brute_force(spark, part_words):
    words = made_up_words(1)
    found = [tuple(r) for r in near_words(spark.createDataFrame([(w,) for w in words], "word string"), part_words).collect()]
    exact = {frozenset((a, b)) for a in words for b in edits(a) & set(words)}
    assert len(found) == len(exact) and {frozenset(p) for p in found} == exact


def test_forms_and_roots(spark):
    rng = random.Random(2)
    counts = {w: rng.choice([5, 6, 30, 200]) for w in made_up_words(3)[:200]} | {"abcabc": 4, "short": 50}
    tokens = [w.upper() if w.isascii() else w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(tokens)
    docs = spark.createDataFrame([(i, ", ".join(tokens[i::7])) for i in range(7)], "doc_id long, text string")
    kept = Counter({w: n for w, n in counts.items() if n >= 5 and len(w) >= 6})
    form, near = {}, {}
    for word, n in kept.items():
        near[word] = edits(word) & set(kept)
        best = min(near[word], key=lambda w: (-kept[w], w), default=None)
        form[word] = best if best and kept[best] >= 5 * n else None

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs, part_words=60).collect()}
    assert found == {w: (form[w], root(w), n, len(near[w]), kept.get(form[w])) for w, n in kept.items()}
    assert any(root(w) not in (w, form[w]) for w in kept)


def test_odd_rows(odd_docs, no_docs):
    assert spelling_variants(odd_docs).count() == 0
    assert [tuple(r) for r in spelling_variants(odd_docs, min_letters=4).collect()] == [("word", None, "word", 30_000, 0, None)]
    assert spelling_variants(no_docs).count() == 0
