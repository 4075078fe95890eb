"""Passages that stand in an earlier document too, removed word by word.

Of every window of 50 words, the ten neighbouring words with the smallest
hash are its anchor. Equal windows have equal anchors, so only the contexts of
an anchor (the stretches of text whose windows share it) have to be compared
with each other. Contexts are compared once however often they occur: those of
rare anchors in shards, each with a suffix automaton of its contexts, and
those of anchors with very many contexts by the windows themselves, spread
over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.scratch import stored
from courtside.llm.token_files import text_batches
from courtside.llm.words import BY_WHITE_SPACE, number_words
from courtside.operators.joins import sized

WINDOW = 50
ANCHOR = 10
#: Anchors with more different contexts than this are left to the windows: an automaton takes about
#: 50 KB a context, and the contexts of an anchor have to share one.
MAX_CONTEXTS = 2_000
#: Contexts that share an automaton, about.
SHARD_CONTEXTS = 2_000
_BASE = 0xC2B2AE3D27D4EB4F
STRETCHES = "doc_id long, start int, windows int, anchor long, context long"
#: The windows of a context from ``low`` to before ``high`` first stand in document ``first``.
FIRSTS = "context long, low int, high int, first long"


class Stretches:
    """Hashes of any stretch of a sequence of word numbers."""

    def __init__(self, words: np.ndarray) -> None:
        powers = np.full(len(words) + 1, _BASE, np.uint64)
        powers[0] = 1
        np.multiply.accumulate(powers, out=powers)
        self.back = np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        self.back[0] = 1
        np.multiply.accumulate(self.back, out=self.back)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self.sums[ends] - self.sums[starts]) * self.back[starts]
        found ^= found >> np.uint64(31)
        found *= np.uint64(0x9E3779B97F4A7C15)
        return found ^ (found >> np.uint64(29))


def anchored(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, first window, number of windows, anchor and hash of every context in a batch of texts."""
    sizes = np.maximum(np.diff(bounds) - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    windows = bounds[:-1][text] + np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    if not len(windows):
        return (np.zeros(0, np.int64),) * 5
    stretches = Stretches(words)
    grams = stretches.hashes(np.arange(len(words) - ANCHOR + 1), np.arange(ANCHOR, len(words) + 1))
    best, span, wanted = np.arange(len(grams)), 1, WINDOW - ANCHOR + 1
    while span < wanted:
        step = min(span, wanted - span)
        left, right = best[:-step], best[step:]
        best, span = np.where(grams[left] <= grams[right], left, right), span + step
    at = best[windows]
    new = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(text, prepend=-1))
    many = np.diff(new, append=len(windows))
    start = windows[new]
    return text[new], start - bounds[:-1][text[new]], many, grams[at[new]].view(np.int64), stretches.hashes(start, start + many + WINDOW - 1).view(np.int64)


def find_contexts(docs: DataFrame) -> DataFrame:
    """All contexts of all anchors in ``docs``; texts of under 50 words have none."""

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames):
            text, start, many, anchor, context = anchored(*number_words(frame["text"].tolist(), BY_WHITE_SPACE))
            ids = frame["doc_id"].astype("Int64").array[text]
            yield pd.DataFrame({"doc_id": ids, "start": start, "windows": many, "anchor": anchor, "context": context})

    return docs.select("doc_id", "text").where("doc_id IS NOT NULL").mapInPandas(found, STRETCHES)


class SuffixAutomaton:
    """All substrings of several sequences, each state with the smallest owner of a sequence that it occurs in."""

    def __init__(self) -> None:
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths, self.owners = [-1], [0], [np.iinfo(np.int64).max]

    def _state(self, length: int, moves: dict[int, int], link: int, owner: int) -> int:
        self.moves.append(moves)
        self.lengths.append(length)
        self.links.append(link)
        self.owners.append(owner)
        return len(self.moves) - 1

    def _split(self, at: int, word: int, to: int) -> int:
        """A state of its own for what ``at`` and ``word`` end in, where ``to`` also has longer strings."""
        copy = self._state(self.lengths[at] + 1, dict(self.moves[to]), self.links[to], self.owners[to])
        self.links[to] = copy
        while at >= 0 and self.moves[at].get(word) == to:
            self.moves[at][word] = copy
            at = self.links[at]
        return copy

    def add(self, words: list[int], owner: int) -> None:
        last = 0
        for word in words:
            to = self.moves[last].get(word)
            if to is not None:
                last = to if self.lengths[to] == self.lengths[last] + 1 else self._split(last, word, to)
            else:
                at, new = last, self._state(self.lengths[last] + 1, {}, 0, owner)
                while at >= 0 and word not in self.moves[at]:
                    self.moves[at][word] = new
                    at = self.links[at]
                if at >= 0:
                    to = self.moves[at][word]
                    self.links[new] = to if self.lengths[to] == self.lengths[at] + 1 else self._split(at, word, to)
                last = new
            self.owners[last] = min(self.owners[last], owner)

    def settle(self) -> None:
        """Tell every state's owner to the states of its suffixes."""
        for state in np.argsort(self.lengths, kind="stable")[:0:-1].tolist():
            link = self.links[state]
            self.owners[link] = min(self.owners[link], self.owners[state])

    def first_owners(self, words: list[int], length: int) -> list[int]:
        """For each stretch of ``length`` words the smallest owner that has it. ``words`` must have been added."""
        at, found = 0, []
        for n, word in enumerate(words, 1):
            at = self.moves[at][word]
            while self.lengths[self.links[at]] >= length:
                at = self.links[at]
            if n >= length:
                found.append(self.owners[at])
        return found


def _runs(context: int, firsts: np.ndarray) -> list[tuple[int, int, int, int]]:
    lows = np.flatnonzero(np.diff(firsts, prepend=firsts[0] - 1))
    return [(context, a, b, int(firsts[a])) for a, b in zip(lows.tolist(), [*lows[1:].tolist(), len(firsts)], strict=True)]


def compare_shard(shard: pd.DataFrame) -> pd.DataFrame:
    """Where the windows of each context of a shard first stand, by an automaton of them all."""
    automaton = SuffixAutomaton()
    words = [np.frombuffer(w, np.uint64).tolist() for w in shard["words"]]
    for sequence, first in zip(words, shard["first"].tolist(), strict=True):
        automaton.add(sequence, first)
    automaton.settle()
    rows = []
    for context, sequence in zip(shard["context"].tolist(), words, strict=True):
        rows += _runs(context, np.array(automaton.first_owners(sequence, WINDOW)))
    return pd.DataFrame(rows, columns=["context", "low", "high", "first"])


def _windows_of(contexts: DataFrame) -> DataFrame:
    """(context, low, window, first): every window of ``contexts`` by its hash."""

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for context, first, data in zip(frame["context"], frame["first"], frame["words"], strict=True):
                words = np.frombuffer(data, np.uint64)
                low = np.arange(len(words) - WINDOW + 1)
                yield pd.DataFrame({"context": context, "low": low, "window": Stretches(words).hashes(low, low + WINDOW).view(np.int64), "first": first})

    return contexts.select("context", "first", "words").mapInPandas(found, "context long, low int, window long, first long")


def _with_words(contexts: DataFrame, docs: DataFrame) -> DataFrame:
    """``contexts`` with the numbers of their words, read from the document where each first stands."""
    places = F.collect_list(F.struct("context", "anchor", "start", "windows", "many")).alias("places")
    wanted = contexts.groupBy(F.col("first").alias("doc_id")).agg(places)

    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in text_batches(frames):
            words, bounds = number_words(frame["text"].tolist(), BY_WHITE_SPACE)
            rows = [
                (p["context"], p["anchor"], p["many"], doc, words[at + p["start"] : at + p["start"] + p["windows"] + WINDOW - 1].tobytes())
                for doc, at, places in zip(frame["doc_id"].tolist(), bounds[:-1].tolist(), frame["places"], strict=True)
                for p in places
            ]
            yield pd.DataFrame(rows, columns=["context", "anchor", "many", "first", "words"])

    schema = "context long, anchor long, many long, first long, words binary"
    return docs.select("doc_id", "text").join(sized(wanted), "doc_id").mapInPandas(cut, schema)


def find_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end): stretches of words covered by windows that also stand in a document of smaller id."""
    found = stored(find_contexts(docs), "contexts")
    place = F.min(F.struct("doc_id", "start", "windows")).alias("place")
    contexts = found.groupBy("anchor", "context").agg(place, F.max("doc_id").alias("last"))
    anchors = contexts.groupBy("anchor").agg(F.count("*").alias("many"), F.min("place.doc_id").alias("low"), F.max("last").alias("high"))
    repeated = contexts.join(anchors.where("low < high").hint("shuffle_merge"), "anchor")
    repeated = stored(repeated.select("context", "anchor", "many", "place.start", "place.windows", F.col("place.doc_id").alias("first")), "contexts")
    # Whatever else its windows stand in, a context is as a whole in its first document.
    whole = repeated.where((F.col("many") == 1) | (F.col("many") > MAX_CONTEXTS)).selectExpr("context", "0 low", "windows high", "first")

    compared = stored(_with_words(repeated.where("many > 1"), docs), "contexts")
    few = compared.where(F.col("many") <= MAX_CONTEXTS)
    shards = 1 + few.count() // SHARD_CONTEXTS
    by_shard = few.groupBy(F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")).applyInPandas(compare_shard, FIRSTS)
    windows = stored(_windows_of(compared.where(F.col("many") > MAX_CONTEXTS)), "windows")
    earlier = windows.groupBy("window").agg(F.min("first").alias("earlier")).hint("shuffle_merge")
    by_window = windows.join(earlier, "window").where("earlier < first").selectExpr("context", "low", "low + 1 high", "earlier")

    firsts = whole.union(by_shard).union(by_window).dropDuplicates(["context", "low", "high", "first"])
    covered = found.join(firsts.hint("shuffle_merge"), "context").where("first < doc_id")
    return covered.selectExpr("doc_id", "start + low start", f"start + high + {WINDOW - 1} end")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_removed) of every row: its text without the words that ``find_repeats`` covers.

    ASCII white space parts words; those kept are joined by one blank. All
    windows are judged on the texts as they come, so of equal documents the
    one with the smallest ``doc_id`` stays whole. Null texts have no words.
    Rows without a ``doc_id`` stay whole and remove nothing. Rows that share
    one count as the same document. Other columns are ignored.
    """
    spans = find_repeats(docs).groupBy("doc_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    def cleaned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text, spans in zip(frame["text"], frame["spans"], strict=True):
                words = (text or "").encode().split()
                kept = np.ones(len(words), bool)
                for span in spans if spans is not None else ():
                    kept[span["start"] : span["end"]] = False
                left = words if kept.all() else [words[i] for i in np.flatnonzero(kept)]
                rows.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
            yield pd.DataFrame(rows, columns=["text", "n_words", "n_removed"]).assign(doc_id=frame["doc_id"].astype("Int64").array)

    joined = docs.select("doc_id", "text").join(spans.hint("shuffle_merge"), "doc_id", "left")
    return joined.mapInPandas(cleaned, "text string, n_words long, n_removed long, doc_id long").select("doc_id", "text", "n_words", "n_removed")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words every document loses, and a digest of those it keeps."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
