from __future__ import annotations

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from courtside.llm.elias_fano import EliasFano
from courtside.llm import token_files
from courtside.llm.token_files import read_token_files, write_token_files
from courtside.llm.tokens import WordEncoder, tokenizer_path
from courtside.operators.materialize import scratch_folder

ODD_TEXTS = ["", None, "a \x01 b", "x\x01y  z\x1c q", " \n\n ", "<|endoftext|> a<|endoftext|>b", "É é ΑΣ it's don't 123", "a\tb\r\nc"]


def ids_of(text, end_id):
    return [*Tokenizer.from_file(tokenizer_path()).encode(text or "", add_special_tokens=False).ids, end_id]


def test_word_encoder_gives_the_ids_of_whole_texts():
    encoder = WordEncoder(tokenizer_path(), max_words=3)
    for _ in range(2):
        ids, starts = encoder.encode(ODD_TEXTS, 7)
        assert [ids[a:b].tolist() for a, b in zip(starts[:-1], starts[1:], strict=True)] == [ids_of(t, 7) for t in ODD_TEXTS]


@given(st.lists(st.integers(-(2**40), 2**40), max_size=700))
def test_elias_fano_round_trip(values):
    values = sorted(values)
    data = b"xx" + EliasFano.of(np.array(values, np.int64)).to_bytes()
    read, end = EliasFano.from_bytes(data, 2)
    assert end == len(data)
    assert read.values().tolist() == values
    assert [read.select(i) for i in range(0, len(values), 97)] == values[::97]


def test_elias_fano_takes_a_few_bits_a_boundary():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    assert len(EliasFano.of(values).to_bytes()) * 8 < 14 * len(values)


@pytest.mark.parametrize("per_range", [5_000, 2])
def test_files_hold_all_documents_in_order(spark, odd_docs, monkeypatch, per_range):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_RANGE", per_range)
    folder = scratch_folder(spark, "ids")
    write_token_files(odd_docs, folder, tokenizer_path(), end_id=1, ids_per_file=10)
    found = sorted(read_token_files(spark, folder).collect(), key=lambda r: r["start"])
    texts = {(r["doc_id"], r["text"]) for r in odd_docs.collect()}
    crcs = {(d, zlib.crc32(np.array(ids_of(t, 1), "<u4").tobytes())) for d, t in texts}
    assert [r["doc_id"] for r in found] == [None, 1, 1, 2, 3, 4, 5, 6, 7]
    assert {(r["doc_id"], r["ids_crc32"]) for r in found} == crcs
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found[:-1])]).tolist()


def test_no_documents_give_no_rows(spark, no_docs):
    folder = scratch_folder(spark, "ids")
    write_token_files(no_docs, folder, tokenizer_path(), end_id=1)
    assert read_token_files(spark, folder).count() == 0
