"""Token ids of many texts by a vocabulary file of the tokenizers library."""

from __future__ import annotations

import os
from functools import cache

import numpy as np

MAX_CACHED_WORDS = 600_000
#: A word of its own in any vocabulary, put between words that are encoded together.
MARK = "\x01"
JOINED = 256


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class _Numbering(dict):
    """Numbers words in the order in which they are first looked up."""

    def __init__(self) -> None:
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        self.new.append(word)
        return number


class WordEncoder:
    """Encodes texts word by word, each distinct word once.

    The vocabulary must never join characters across a blank, as one that
    drops white space does. Natural text repeats its words, so looking them up
    is several times cheaper than encoding every text anew. The cache is
    emptied between batches once it holds ``max_words`` words, which bounds
    its memory.
    """

    def __init__(self, path: str, max_words: int = MAX_CACHED_WORDS) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        (self.mark_id,) = self._batch([MARK])[0].ids
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbering()
        self.ids = np.zeros(0, self.kind)
        self.starts = np.zeros(1, np.int64)

    def _learn(self) -> None:
        """Encode the words met for the first time, many at a time with a mark between them."""
        new, self.numbers.new = self.numbers.new, []
        plain = ["" if MARK in word else word for word in new]
        joined = [f" {MARK} ".join([*plain[i : i + JOINED], ""]) for i in range(0, len(new), JOINED)]
        flat = np.concatenate([np.array(e.ids, np.uint32) for e in self._batch(joined)])
        marks = np.flatnonzero(flat == self.mark_id)
        lengths = np.diff(marks, prepend=-1) - 1
        flat = np.delete(flat, marks)
        for i in [i for i, word in enumerate(new) if MARK in word]:
            own = self._batch([new[i]])[0].ids
            flat = np.insert(flat, np.full(len(own), lengths[:i].sum()), np.array(own, np.uint32))
            lengths[i] = len(own)
        self.ids = np.concatenate([self.ids, flat.astype(self.kind)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])

    def _batch(self, texts: list[str]) -> list:
        return self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and where each text's ids start (one more entry than texts).

        ``end_id`` closes every text; a null text is an empty one.
        """
        if len(self.numbers) > self.max_words:
            self._forget()
        parts, counts = [], []
        for text in texts:
            words = (text or "").replace("\n", " ").split(" ")
            parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            counts.append(len(words))
        if self.numbers.new:
            self._learn()
        words = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        first, lengths = self.starts[words], self.starts[words + 1] - self.starts[words]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        text_ends = upto[np.cumsum(counts, dtype=np.int64)] if counts else np.zeros(0, np.int64)
        flat = self.ids[np.repeat(first - upto[:-1], lengths) + np.arange(upto[-1])]
        starts = np.concatenate([[0], text_ends + np.arange(1, len(counts) + 1)]).astype(np.int64)
        return np.insert(flat, text_ends, self.kind(end_id)), starts


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this process, which keeps its words from one task to the next."""
    return WordEncoder(path)
