from __future__ import annotations

import base64
import gzip
import time
import tracemalloc
import urllib.parse
import zlib

import pytest

from courtside.llm.secret_scan import find_secrets, mask_secrets, redact_secrets, secret_spans

# Made up for these tests.
SECRET = 'token = "abcdef123456"'
KEY = "AKIA" + "Z9" * 8


def coded(text):
    return base64.b64encode(text.encode()).decode()


def test_plain_secrets_and_near_misses():
    text = f"é {SECRET} x {KEY}, {'0f' * 12} PassWord: hunter22 but token=abc AKIA1234 {'0f' * 11}"
    found = find_secrets(text)
    assert [(k, text[a:b], d) for k, a, b, d in found] == [
        ("assign", SECRET[:-1], 0),
        ("access", KEY, 0),
        ("hex", "0f" * 12, 0),
        ("assign", "PassWord: hunter22", 0),
    ]


@pytest.mark.parametrize(
    ("encoded", "depth"),
    [
        (coded(f"a {SECRET} b"), 1),
        (coded(coded(f"a {SECRET} b")), 2),
        (urllib.parse.quote(coded(f"cの {SECRET}")), 2),
        (base64.b64encode(gzip.compress(SECRET.encode())).decode(), 1),
        ("".join(f"\\u{ord(c):04x}" for c in SECRET), 1),
        (urllib.parse.quote(urllib.parse.quote(SECRET)), 2),
    ],
)
def test_nested_secrets_map_to_the_text_that_encodes_them(encoded, depth):
    text = f"before {encoded} after"
    spans = [s for s in find_secrets(text) if s[0] == "assign"]
    assert max(d for *_, d in spans) == depth
    for _, start, end, _ in spans:
        assert 7 <= start < end <= 7 + len(encoded)
    assert "abcdef123456" not in mask_secrets(text) and not [s for s in find_secrets(mask_secrets(text)) if s[3] == depth]


@pytest.mark.parametrize("quote", ["%22", "\\u0022", "\\x22"])
def test_blanks_do_not_split_encoded_secrets(quote):
    # Made up for this test.
    text = f"a {quote}password{quote}: {quote}hunter22{quote} b"
    [(kind, start, end, depth)] = find_secrets(text)
    assert (kind, text[start:end], depth) == ("assign", f"password{quote}: {quote}hunter22", 1)
    assert mask_secrets(text) == f"a {quote}<assign>{quote} b"


@pytest.mark.parametrize(
    "data",
    [
        b"token=abcdef",
        *(zlib.compress(SECRET.encode(), level) for level in (1, 3, 6, 9)),
        gzip.compress(zlib.compress(SECRET.encode())),
        f"a\u00a0b\x00 {SECRET}".encode(),
        f"BZ {SECRET}".encode(),
        gzip.compress(f"BZ {SECRET}".encode()),
    ],
)
def test_short_packed_and_unprintable_layers_are_opened(data):
    encoded = base64.b64encode(data).decode()
    [(kind, start, end, depth)] = find_secrets(f"before {encoded} after")
    assert (kind, depth) == ("assign", 1) and 7 <= start < end <= 7 + len(encoded)


def test_texts_that_unpack_to_very_long_ones():
    # Made up for this test.
    inner = b"x, " * 15_000_000 + SECRET.encode() + b", y" * 1_000_000
    text = base64.b64encode(gzip.compress(inner)).decode()
    tracemalloc.start()
    assert [s[0] for s in find_secrets(text)] == ["assign"]
    assert tracemalloc.get_traced_memory()[1] < 500 << 20
    tracemalloc.stop()


def test_deeply_nested_escapes_in_long_texts():
    # Made up for this test.
    text = "prose, " * 30_000 + f"password%{'25' * 2_000}3Dhunter22, " + "prose, " * 500
    start = time.process_time()
    assert [s[3] for s in find_secrets(text) if s[0] == "assign"] == [2_001]
    assert time.process_time() - start < 5


def test_odd_rows(spark, odd_docs, no_docs):
    assert all(r[0] == [] for r in odd_docs.select(secret_spans(odd_docs["text"])).collect())
    assert sorted(redact_secrets(odd_docs).collect(), key=repr) == sorted(odd_docs.collect(), key=repr)
    assert redact_secrets(no_docs).count() == 0
    row = redact_secrets(spark.createDataFrame([(1, f"my {SECRET}", 25)], "doc_id long, text string, n_chars long")).first()
    assert tuple(row) == (1, 'my <assign>"', 12)
