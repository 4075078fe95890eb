"""Secrets in texts, also inside URL, Unicode, base64 and compressed encodings of each other."""

from __future__ import annotations

import base64
import bz2
import hashlib
import re
import zlib
from codecs import getincrementaldecoder
from collections.abc import Callable, Generator, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Runs are matched whole, so a run this long is the same as a long enough run.
HEX = re.compile(r"[0-9a-f]{24,}")

URL_PART = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE_PART = re.compile(r"\\u([Dd][89ABab][0-9A-Fa-f]{2})\\u([Dd][C-Fc-f][0-9A-Fa-f]{2})|\\u([0-9A-Fa-f]{4})|\\x([0-9A-Fa-f]{2})")
#: The shortest secret has 12 characters, which base64 writes as 16.
BASE64_RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
#: Characters that no secret and no encoded part holds.
EDGE = re.compile(r"""[^A-Za-z0-9+/_.=:%\\"'\x20-]""")
#: First two bytes of a compressed layer, and what unpacks it; zlib's name the window size and the level.
UNPACK = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"BZ": bz2.BZ2Decompressor} | {
    bytes((first, second)): zlib.decompressobj for first in range(0x08, 0x80, 0x10) for second in range(256) if (first << 8 | second) % 31 == 0
}
#: A compressed layer is searched in pieces of so many bytes, each with the end of the one before. Only a secret written
#: with more characters than ``OVERLAP`` can be missed, and only where two pieces meet.
PIECE = 1 << 21
OVERLAP = 1 << 16

SPANS = "array<struct<kind: string, start: int, end: int, depth: int>>"


class Layer(NamedTuple):
    """A decoded text or stretch of one; ``starts`` and ``ends`` say where each character stands in the outermost text."""

    text: str
    starts: np.ndarray
    ends: np.ndarray


def find_plain(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of the secrets that stand in ``text`` as they are."""
    low = text.lower()
    if any(word in low for word in KEYWORDS):
        yield from (("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6)
    if "AKIA" in text:
        yield from (("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20)
    yield from (("hex", *m.span()) for m in HEX.finditer(text))


def _edge_before(text: str, at: int) -> int:
    """Where the stretch around ``at`` that secrets can fill begins."""
    reach = 64
    while True:
        low = max(0, at - reach)
        edges = [m.end() for m in EDGE.finditer(text, low, at)]
        if edges or low == 0:
            return edges[-1] if edges else 0
        reach *= 4


def _spliced(text: str, part: re.Pattern, decode: Callable[[re.Match], str]) -> Iterator[Layer]:
    """The stretches of ``text`` with encoded parts, decoded; a part's characters all stand for the whole part."""
    parts = part.finditer(text)
    m = next(parts, None)
    while m:
        at = _edge_before(text, m.start())
        pieces, starts, ends = [], [], []
        edge = EDGE.search(text, m.end())
        stop = edge.start() if edge else len(text)
        while m and m.start() < stop:
            plain, new = np.arange(at, m.start()), decode(m)
            pieces += [text[at : m.start()], new]
            starts += [plain, np.full(len(new), m.start())]
            ends += [plain + 1, np.full(len(new), m.end())]
            at = m.end()
            m = next(parts, None)
        rest = np.arange(at, stop)
        yield Layer("".join([*pieces, text[at:stop]]), np.concatenate([*starts, rest]), np.concatenate([*ends, rest + 1]))


def _escape(m: re.Match) -> str:
    if m[1]:
        return chr(0x10000 + ((int(m[1], 16) - 0xD800) << 10) + int(m[2], 16) - 0xDC00)
    code = int(m[3] or m[4], 16)
    return "�" if 0xD800 <= code < 0xE000 else chr(code)


def _pieces(unpacker: object, data: bytes) -> Generator[bytes, None, bool]:
    """What ``data`` unpacks to, never more than ``PIECE`` bytes at once, and whether more can follow."""
    try:
        while not unpacker.eof:
            piece = unpacker.decompress(data, PIECE)
            data = getattr(unpacker, "unconsumed_tail", b"")
            if not piece and not data:
                return True
            yield piece
    except (OSError, EOFError, ValueError, zlib.error):
        pass
    return False


def _unpacked(pieces: Iterator[bytes], names: frozenset[bytes] = frozenset()) -> Iterator[bytes]:
    """The same bytes after all their compressions. Data that unpacks to itself ends there."""
    first = next(pieces, b"")
    name = hashlib.blake2b(first).digest()
    if (unpack := UNPACK.get(first[:2])) is None or name in names:
        yield first
        yield from pieces
        return

    def inner() -> Iterator[bytes]:
        unpacker = unpack()
        more = yield from _pieces(unpacker, first)
        while more and (piece := next(pieces, None)) is not None:
            more = yield from _pieces(unpacker, piece)

    unpacked = _unpacked(inner(), names | {name})
    # A text can begin like packed data.
    start = next(unpacked) or first
    yield start
    yield from pieces if start is first else unpacked


def _from_base64(run: re.Match) -> Iterator[Layer]:
    """The text in a base64 run; through compressed layers piece by piece."""
    body = run[0].rstrip("=").translate({45: 43, 95: 47})
    body = body[: len(body) - (len(body) % 4 == 1)]
    data = base64.b64decode(body + "=" * (-len(body) % 4))
    if data[:2] in UNPACK:
        decoder, last = getincrementaldecoder("utf-8")(), ""
        for piece in _unpacked(iter([data])):
            try:
                text = last + decoder.decode(piece)
            except UnicodeDecodeError:
                return
            yield Layer(text, np.broadcast_to(run.start(), len(text)), np.broadcast_to(run.end(), len(text)))
            last = text[-OVERLAP:]
        return
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return
    sizes = np.ones(len(text), int) if len(text) == len(data) else np.array([len(c.encode()) for c in text])
    upto = np.cumsum(sizes)
    starts = run.start() + (upto - sizes) * 8 // 6
    yield Layer(text, starts, np.minimum(run.end(), run.start() + -(-upto * 8 // 6)))


def unwrap(text: str) -> Iterator[Layer]:
    """The stretches of ``text`` with URL parts or escapes, decoded, and every text that base64 hides."""
    if "%" in text:
        yield from _spliced(text, URL_PART, lambda m: bytes.fromhex(m[0].replace("%", "")).decode(errors="replace"))
    if "\\u" in text or "\\x" in text:
        yield from _spliced(text, ESCAPE_PART, _escape)
    for run in BASE64_RUN.finditer(text):
        yield from _from_base64(run)


def _placed(outer: Layer | None, layers: Iterator[Layer]) -> Iterator[tuple[Layer, str]]:
    """``layers`` of a text that is itself the layer ``outer``, with places in the outermost text."""
    for inner in layers:
        if inner.text:
            yield (inner if outer is None else Layer(inner.text, outer.starts[inner.starts], outer.ends[inner.ends - 1])), inner.text


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """(kind, start, end, depth) of all secrets, in order of start and then kind.

    Depth is the number of encodings around a secret; its span is that of the
    characters that encode it in ``text``. Decoded layers wait in a worklist
    and are searched and unwrapped in turn, the latest first, so that few are
    held at a time. However many ways lead to a layer, it is searched once. A
    null text has no secrets.
    """
    found: dict[tuple[str, int, int], int] = {}
    seen: dict[bytes, int] = {}
    work: list[Iterator[tuple[Layer | None, str]]] = [iter([(None, text or "")])]
    while work:
        layer, content = next(work[-1], (None, None))
        if content is None:
            work.pop()
            continue
        depth = len(work) - 1
        if layer is not None:
            key = hashlib.blake2b(content.encode(errors="surrogatepass"), digest_size=16)
            key.update(np.ascontiguousarray(layer.starts))
            key.update(np.ascontiguousarray(layer.ends))
            if seen.get(key.digest(), depth + 1) <= depth:
                continue
            seen[key.digest()] = depth
        for kind, start, end in find_plain(content):
            span = (kind, start, end) if layer is None else (kind, int(layer.starts[start]), int(layer.ends[end - 1]))
            found[span] = min(depth, found.get(span, depth))
        work.append(_placed(layer, unwrap(content)))
    return sorted(((*span, depth) for span, depth in found.items()), key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(texts: Column) -> Column:
    """The secrets of each text, as ``find_secrets`` lists them."""
    names = ("kind", "start", "end", "depth")

    def found(batch: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(names, s, strict=True)) for s in find_secrets(t)] for t in batch], dtype=object)

    return F.pandas_udf(found, SPANS)(texts)


def mask_secrets(text: str | None) -> str | None:
    """``text`` with its secrets replaced by their kind in angle brackets; null stays null."""
    at, parts = 0, []
    for kind, start, end, _ in find_secrets(text):
        if end > at:
            parts += [text[at:start], f"<{kind}>" * (start >= at)]
            at = end
    return "".join([*parts, text[at:]]) if parts else text


def redact_secrets(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with the secrets in ``text`` masked and ``n_chars``, if there, kept true.

    All other columns pass unchanged, as do texts without secrets and null texts.
    """
    masked = docs.withColumn("text", F.pandas_udf(lambda texts: texts.map(mask_secrets), "string")("text"))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), F.col("n_chars")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document the counts of plain secrets by kind, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", secret_spans(F.col("text")).alias("found"))
    plain = F.filter("found", lambda s: s["depth"] == 0)

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return docs.select("doc_id", *map(count, KINDS), F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
