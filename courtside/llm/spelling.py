"""Spelling variants of the words of a corpus: rare words one letter away from common ones.

One inserted, deleted or replaced letter changes the counts of a word's letters
by at most two in all. So k-d trees over letter counts, searched per pair of
lengths and pruned by the boxes of their branches, find every candidate. The
order of the letters then decides.

The same splits spread the words over tasks: a word lives in one part of the
space of letter counts and asks in every part that one edit can reach.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.scratch import stored
from courtside.llm.token_files import text_batches

LETTERS = "abcdefghijklmnopqrstuvwxyz" + "".join(map(chr, range(0xC0, 0x100)))
WORD = re.compile(f"[{LETTERS}]+")
MIN_LETTERS = 6
MIN_COUNT = 5
#: A variant's form occurs at least so many times as often.
MIN_RATIO = 5
#: Words that a map task holds before it passes their counts on.
MAX_WORDS = 500_000
#: Words that live in one part, and the words from which the parts are laid out. The result does not depend on them.
PART_WORDS = 20_000
SAMPLE_WORDS = 50_000
LEAF_WORDS = 32
BLOCK = 10_000
NO_BOUND = 1 << 30


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): how often each word of letters stands in ``text``, A-Z counted as a-z."""

    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()
        for frame in text_batches(frames):
            found.update(WORD.findall("\n".join(frame["text"].fillna("")).encode().lower().decode()))
            if len(found) > MAX_WORDS:
                yield pd.DataFrame(found.items(), columns=["word", "n"])
                found.clear()
        kept = [(word, n) for word, n in found.items() if len(word) >= min_letters]
        yield pd.DataFrame(kept, columns=["word", "n"]).astype({"word": object, "n": np.int64})

    each = docs.select(F.lit(0).alias("doc_id"), "text").mapInPandas(counts, "word string, n long")
    return each.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letter_counts(words: list[str]) -> np.ndarray:
    """For each word its length and how often it has each letter."""
    codes = np.frombuffer("".join(words).encode("latin-1"), np.uint8).astype(np.int64)
    sizes = np.array([len(w) for w in words], np.int64)
    place = np.zeros(256, np.int64)
    place[[ord(c) for c in LETTERS]] = np.arange(1, len(LETTERS) + 1)
    width = len(LETTERS) + 1
    counts = np.bincount(np.repeat(np.arange(len(words)), sizes) * width + place[codes], minlength=width * len(words))
    counts = counts.reshape(len(words), width).astype(np.int32)
    counts[:, 0] = sizes
    return counts


def _halves(points: np.ndarray) -> tuple[int, int] | None:
    """The column and value that part ``points`` most evenly of the columns that vary most; None if all are equal."""
    column = int(points.var(axis=0).argmax())
    values = np.sort(points[:, column])
    if values[0] == values[-1]:
        return None
    middle = values[len(values) // 2]
    return column, int(middle if values[0] == middle else middle - 1)


@dataclass
class Tree:
    """A k-d tree whose leaves are numbered boxes that fill the space of letter counts."""

    #: A leaf's number, or column and value of a split, the column's bounds there, and the trees up to the value and beyond.
    root: int | tuple
    leaves: int

    @classmethod
    def of(cls, points: np.ndarray, many: int) -> Tree:
        """About ``many`` boxes with as many of ``points`` each."""
        leaves = 0

        def grown(own: np.ndarray, bounds: dict[int, tuple[int, int]]) -> int | tuple:
            nonlocal leaves
            split = _halves(own) if len(own) * many > len(points) else None
            if split is None:
                leaves += 1
                return leaves - 1
            column, value = split
            low, high = bounds.get(column, (0, NO_BOUND))
            below = own[:, column] <= value
            sides = (below, (low, value)), (~below, (value + 1, high))
            return column, value, low, high, *(grown(own[side], bounds | {column: bound}) for side, bound in sides)

        return cls(grown(points, {}), leaves)

    def reached(self, points: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(point, leaf, how far it is outside) for every leaf with room within ``distance`` of a point."""
        todo, found = [(self.root, np.arange(len(points)), np.zeros(len(points), np.int32))], []
        while todo:
            node, rows, away = todo.pop()
            if not isinstance(node, tuple):
                found.append((rows, np.full(len(rows), node), away))
                continue
            column, value, low, high, below, above = node
            at = points[rows, column]
            for side, more in (
                (below, np.maximum(at - value, 0) - np.maximum(at - high, 0)),
                (above, np.maximum(value + 1 - at, 0) - np.maximum(low - at, 0)),
            ):
                near = away + more <= distance
                todo.append((side, rows[near], (away + more)[near]))
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _unary(points: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Counts of up to ``most`` as bits, so that two rows differ in as many bits as the sum of their differences."""
    bits = np.concatenate([points[:, [c]] > np.arange(n) for c, n in enumerate(most) if n], axis=1)
    packed = np.packbits(bits, axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


def within(index: np.ndarray, asked: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All rows of ``index`` and ``asked`` whose sums of differences are at most ``distance``, some at a time."""
    tree = Tree.of(index, -(-len(index) // LEAF_WORDS))
    most = np.maximum(index.max(axis=0), asked.max(axis=0))
    index_bits, asked_bits = _unary(index, most), _unary(asked, most)
    sides = []
    for points, reach in ((index, 0), (asked, distance)):
        rows, leaf, _ = tree.reached(points, reach)
        order = np.argsort(leaf, kind="stable")
        sides.append((rows[order], np.searchsorted(leaf[order], np.arange(tree.leaves + 1))))
    (own, own_at), (other, other_at) = sides
    for leaf in range(tree.leaves):
        rows = own[own_at[leaf] : own_at[leaf + 1]]
        others = other[other_at[leaf] : other_at[leaf + 1]]
        for start in range(0, len(others), BLOCK):
            near = others[start : start + BLOCK]
            away = np.zeros((len(rows), len(near)), np.int32)
            for part in range(index_bits.shape[1]):
                away += np.bitwise_count(index_bits[rows, part][:, None] ^ asked_bits[near, part])
            i, j = np.nonzero(away <= distance)
            yield rows[i], near[j]


def _letters(words: np.ndarray) -> np.ndarray:
    """Words of one length as rows of letters."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def one_edit(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Whether one edit turns each word of ``short`` into the one beside it; rows of letters, as long or one longer."""
    if short.shape[1] == long.shape[1]:
        return (short != long).sum(axis=1) == 1
    ahead = np.cumprod(short == long[:, :-1], axis=1).sum(axis=1)
    behind = np.cumprod((short == long[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= short.shape[1]


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """(a, b): every two of the distinct ``word`` that one inserted, deleted or replaced letter sets apart, once."""
    sample = words.select("word").orderBy(F.xxhash64("word"), "word").limit(SAMPLE_WORDS).toPandas()
    if not len(sample):
        return words.sparkSession.createDataFrame([], "a string, b string")
    parts = Tree.of(letter_counts(sample["word"].tolist()), -(-words.count() // part_words))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                # The length is one of the counts, so a longer word is two away as well.
                row, part, away = parts.reached(letter_counts(frame["word"].tolist()), 2)
                yield pd.DataFrame({"word": frame["word"].to_numpy()[row], "part": part, "home": away == 0})

    def pairs(frame: pd.DataFrame) -> pd.DataFrame:
        texts, home = frame["word"].to_numpy(), frame["home"].to_numpy(bool)
        sizes = np.array([len(w) for w in texts])
        counts = letter_counts(texts.tolist())[:, 1:]
        found = [(texts[:0], texts[:0])]
        for size in np.unique(sizes[home]):
            own = np.flatnonzero(home & (sizes == size))
            for longer in (0, 1):
                other = np.flatnonzero(sizes == size + longer)
                if not len(other):
                    continue
                short, long = _letters(texts[own]), _letters(texts[other])
                for i, j in within(counts[own], counts[other], 2 - longer):
                    near = one_edit(short[i], long[j])
                    a, b = texts[own[i[near]]], texts[other[j[near]]]
                    # Words of one length meet twice.
                    once = a < b if longer == 0 else np.ones(len(a), bool)
                    found.append((a[once], b[once]))
        a, b = map(np.concatenate, zip(*found, strict=True))
        return pd.DataFrame({"a": a, "b": b})

    placed = words.select("word").mapInPandas(place, "word string, part long, home boolean")
    return placed.groupBy("part").applyInPandas(pairs, "a string, b string")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root): where following ``form`` from word to word ends, for all words that have one."""
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(ahead.hint("shuffle_merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "roots")
        if moved.where("next IS NOT NULL").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def spelling_variants(
    docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, min_ratio: int = MIN_RATIO, part_words: int = PART_WORDS
) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word with enough letters and occurrences.

    Reads ``text``; null and empty texts have no words, repeated rows count
    each, and an empty table gives no rows. Words are runs of Latin letters,
    A-Z as a-z. ``n_near`` counts the words one edit away. ``form`` is the most
    frequent of them (of several the first by code points) if it occurs at
    least ``min_ratio`` times as often, ``root`` the last form of that chain.
    """
    words = stored(word_counts(docs, min_letters, min_count), "words")
    pairs = stored(near_words(words, part_words), "words")
    both = pairs.union(pairs.select("b", "a"))
    other = words.select(F.col("word").alias("b"), (-F.col("n")).alias("less"))
    best = F.min(F.struct("less", "b")).alias("best")
    near = both.join(other.hint("shuffle_merge"), "b").groupBy(F.col("a").alias("word")).agg(F.count("*").alias("n_near"), best)
    common = -F.col("best.less")
    is_form = common >= min_ratio * F.col("n")
    forms = words.join(near.hint("shuffle_merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.b")).alias("form"), F.when(is_form, common).alias("form_n")
    )
    forms = stored(forms, "words")
    roots = _last_forms(forms.where("form IS NOT NULL"))
    return forms.join(roots.hint("shuffle_merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
