"""Benchmark items that leaked into documents, with small changes too.

Windows of documents and of items are embedded by a random walk that reads a
word, writes it, and moves on or stays as a random bit of the word says (after
Chakraborty, Goldenberg and Koucky). Few edits between two windows leave most
written words alike, place by place. So windows that agree at a few sampled
places are candidates; several samples find nearly all of them. The exact edit
distance between the item and the text around then decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.token_files import text_batches
from courtside.llm.words import BY_LETTERS, number_words

#: (words in a window, distance between windows of a document, samples, places in each); an item takes the last of which
#: ``FITTING`` fit in any copy of it. The first is for items of up to four words, which have to stand there unchanged. The
#: second is for other items too short for ``FITTING`` windows: one edit leaves only two places alike for certain.
WINDOWS = ((1, 1, 1, 1), (4, 1, 24, 2), (4, 1, 16, 4), (8, 3, 16, 4), (12, 4, 16, 4), (18, 6, 16, 4), (27, 8, 16, 4), (40, 12, 16, 4))
FITTING = 3
MIN_WORDS = 5
#: Edits allowed, in parts of an item's words.
MAX_EDITS = 0.2
#: Bytes of index that are sent to all executors at once; a larger benchmark is searched for in several passes.
MAX_BYTES = 64 << 20
#: About so many of them for a byte of text.
INDEX_BYTES = 40
FILTER_BITS = 20
#: A place takes so many bits of a number; items may start before the first word.
PLACE_BITS = 40
FIRST_PLACE = 1 << PLACE_BITS - 1
LEAKS = "doc_id long, item_id long, first_word long, edits int, item_words int"


def _keys(words: np.ndarray, starts: np.ndarray, width: int, samples: int, many: int) -> Iterator[np.ndarray]:
    """For each sample a number per window, equal if the walks through the windows wrote the same words there."""
    steps = width * 8 // 5
    rng = np.random.default_rng(width)
    places = [set(rng.choice(steps, many, replace=False).tolist()) for _ in range(samples)]
    keys = np.zeros((samples, len(starts)), np.uint64)
    at = starts.copy()
    for step in range(steps):
        read = words[at]
        for key, chosen in zip(keys, places, strict=True):
            if step in chosen:
                key += read
                key *= np.uint64(0x9E3779B97F4A7C15)
                key ^= key >> np.uint64(29)
        at += ((read >> np.uint64(step % 61)) & np.uint64(1)).astype(np.int64)
    return iter(keys)


def edit_distances(item: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each row of ``texts`` the fewest word edits that turn ``item`` into some stretch of it."""
    places = np.arange(texts.shape[1] + 1)
    best = np.zeros((len(texts), len(places)), np.int32)
    for n, word in enumerate(item, 1):
        row = np.empty_like(best)
        row[:, 0] = n
        np.minimum(best[:, :-1] + (texts != word), best[:, 1:] + 1, out=row[:, 1:])
        best = np.minimum.accumulate(row - places, axis=1) + places
    return best.min(axis=1)


@dataclass
class ItemIndex:
    """The walk's samples over all windows of all items, by window size."""

    ids: list[int]
    items: list[np.ndarray]
    #: Per entry of ``WINDOWS`` and sample the sorted keys with item and offset of their windows.
    samples: dict[tuple[int, int, int, int], list[tuple[np.ndarray, np.ndarray, np.ndarray]]]

    @classmethod
    def of(cls, ids: list[int], texts: list[str | None], min_words: int = MIN_WORDS) -> ItemIndex:
        words, starts = number_words(texts, BY_LETTERS)
        cut = [words[a:b] for a, b in zip(starts[:-1], starts[1:], strict=True)]
        kept = [i for i, item in enumerate(cut) if len(item) >= max(min_words, 1)]
        index = cls([ids[i] for i in kept], [cut[i] for i in kept], {})
        # All edits of a copy may be missing words.
        shortest = [len(item) - int(MAX_EDITS * len(item)) for item in index.items]
        few = [WINDOWS[len(item) > WINDOWS[1][0]] for item in index.items]
        taken = [max((w for w in WINDOWS[2:] if w[0] + FITTING * w[1] - 1 <= n), default=least) for n, least in zip(shortest, few, strict=True)]
        for window in WINDOWS:
            width = window[0]
            own = [i for i, size in enumerate(taken) if size == window]
            if not own:
                continue
            flat, at, item, offset = [], [], [], []
            total = 0
            for i in own:
                many = len(index.items[i]) - width + 1
                at.append(np.arange(many) + total)
                item += [i] * many
                offset += range(many)
                flat += [index.items[i], np.zeros(width, np.uint64)]
                total += len(index.items[i]) + width
            found = []
            for key in _keys(np.concatenate(flat), np.concatenate(at), width, *window[2:]):
                order = np.argsort(key, kind="stable")
                found.append((key[order], np.array(item)[order], np.array(offset)[order]))
            index.samples[window] = found
        return index

    def candidates(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Item and place where it would start, by item, of all windows that agree with one of an item in some sample."""
        found = [np.zeros(0, np.int64)]
        for (width, step, *sampling), samples in self.samples.items():
            at = np.concatenate([np.arange(a, b, step) for a, b in zip(starts[:-1], starts[1:], strict=True)] or [np.zeros(0, np.int64)])
            for key, (keys, item, offset) in zip(_keys(words, at, width, *sampling), samples, strict=True):
                seen = np.zeros(1 << FILTER_BITS, bool)
                seen[keys >> np.uint64(64 - FILTER_BITS)] = True
                maybe = np.flatnonzero(seen[key >> np.uint64(64 - FILTER_BITS)])
                low, high = np.searchsorted(keys, key[maybe], "left"), np.searchsorted(keys, key[maybe], "right")
                many = high - low
                hit = np.repeat(low - np.cumsum(many) + many, many) + np.arange(many.sum())
                # Item and place in one number, which sorts much faster than pairs.
                found.append((item[hit] << PLACE_BITS) + np.repeat(at[maybe], many) - offset[hit] + FIRST_PLACE)
        pairs = np.unique(np.concatenate(found))
        return pairs >> PLACE_BITS, (pairs & (1 << PLACE_BITS) - 1) - FIRST_PLACE

    def search(self, texts: list[str | None]) -> list[tuple[int, int, int, int, int]]:
        """(text, item id, first word, edits, item's words) of each item in each text, at its best place."""
        numbers, text_bounds = number_words(texts, BY_LETTERS)
        # Empty places after each text end the walks there.
        room = WINDOWS[-1][0]
        words = np.insert(numbers, np.repeat(text_bounds[1:], room), np.uint64(0))
        starts = text_bounds[:-1] + room * np.arange(len(texts))
        items, found = self.candidates(words, np.append(starts, len(words)))
        bounds = np.append(np.flatnonzero(np.diff(items, prepend=-1)), len(items))
        leaks: dict[tuple[int, int], tuple[int, int]] = {}
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            i = items[first]
            item = self.items[i]
            allowed = int(MAX_EDITS * len(item))
            places = found[first:last]
            text = np.searchsorted(starts, places + len(item) // 2, "right") - 1
            reach = np.arange(-allowed, len(item) + allowed)
            near = np.clip(places[:, None] + reach, 0, len(words) - 1)
            inside = (near >= starts[text][:, None]) & (near < (starts + np.diff(text_bounds))[text][:, None])
            edits = edit_distances(item, np.where(inside, words[near], np.uint64(0)))
            for t, place, n in zip(text.tolist(), places.tolist(), edits.tolist(), strict=True):
                if n <= allowed:
                    best = (n, max(0, place - int(starts[t])))
                    leaks[t, i] = min(best, leaks.get((t, i), best))
        return [(t, self.ids[i], place, n, len(self.items[i])) for (t, i), (n, place) in sorted(leaks.items())]


def _indexes(benchmark: DataFrame, max_bytes: int, min_words: int) -> Iterator[Broadcast]:
    """The items of ``benchmark`` on all executors, in parts whose index takes about ``max_bytes``."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = 1 + INDEX_BYTES * size // max_bytes
    for n in range(passes):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n).orderBy("item_id", "text").collect()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex.of([r["item_id"] for r in rows], [r["text"] for r in rows], min_words))


def find_leaks(docs: DataFrame, benchmark: DataFrame, max_bytes: int = MAX_BYTES, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document and benchmark item that stands in it with at most a fifth of its words edited.

    Reads ``doc_id`` and ``text`` of ``docs`` and ``item_id`` and ``text`` of
    ``benchmark``. Only letters and digits count, A-Z in either case. Null and
    empty texts hold nothing, and items of under ``min_words`` words are too
    common to tell a leak; with 1 all are searched for. Repeated rows are searched each. ``first_word`` is about where
    the best copy starts. A benchmark whose index takes over ``max_bytes`` is searched for in
    several passes over the documents, so that executors never hold it whole.
    """

    def search(index: Broadcast) -> DataFrame:
        def leaks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            names = [field.split()[0] for field in LEAKS.split(", ")]
            for frame in text_batches(frames):
                ids = frame["doc_id"].astype("Int64").tolist()
                rows = [(ids[t], *rest) for t, *rest in index.value.search(frame["text"].tolist())]
                yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

        return docs.select("doc_id", "text").mapInPandas(leaks, LEAKS)

    return reduce(DataFrame.union, map(search, _indexes(benchmark, max_bytes, min_words)))


def without_leaks(docs: DataFrame, benchmark: DataFrame, max_bytes: int = MAX_BYTES, min_words: int = MIN_WORDS) -> DataFrame:
    """The rows of ``docs``, unchanged, in which ``find_leaks`` finds no item."""

    def clean(index: Broadcast) -> Column:
        def kept(texts: pd.Series) -> pd.Series:
            found = np.ones(len(texts), bool)
            at = 0
            for part in text_batches(iter([pd.DataFrame({"text": texts})])):
                found[[at + t for t, *_ in index.value.search(part["text"].tolist())]] = False
                at += len(part)
            return pd.Series(found)

        return F.pandas_udf(kept, "boolean")("text")

    return reduce(lambda rows, index: rows.where(clean(index)), _indexes(benchmark, max_bytes, min_words), docs)


def document_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All leaks of the benchmark into the documents."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
