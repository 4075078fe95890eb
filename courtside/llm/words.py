"""The words of many texts as 64-bit numbers, computed on whole batches of bytes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)

#: For each byte, what it adds to its word's number; 0 parts words.
BY_WHITE_SPACE = np.where(np.isin(np.arange(256), [32, *range(9, 14)]), np.uint64(0), _BYTES)
#: Letters and digits only, A-Z as a-z; all characters beyond ASCII count as letters.
BY_LETTERS = np.array([_BYTES[ord(chr(b).lower())] if chr(b).isalnum() else 0 for b in range(128)] + list(_BYTES[128:]), np.uint64)


def number_words(texts: list[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all words in order, and where each text's words start (one more entry than texts).

    Equal words have equal numbers; different ones differ but for chance (2**-60 or so a pair). A null text has no words.
    """
    encoded = [(t or "").encode() for t in texts]
    data = np.frombuffer(b" ".join([*encoded, b""]), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    values = table[data]
    inside = values != 0
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    powers = np.full(len(data), _BASE, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values * powers, out=sums[1:])
    back = np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    numbers = (sums[ends] - sums[starts]) * back[starts]
    numbers ^= numbers >> np.uint64(32)
    numbers *= np.uint64(0xD6E8FEB86659FD93)
    numbers ^= numbers >> np.uint64(32)
    text_ends = np.cumsum([len(e) + 1 for e in encoded])
    return numbers, np.concatenate([[0], np.searchsorted(starts, text_ends)]).astype(np.int64)
