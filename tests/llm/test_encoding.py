"""Encoders against the tokenizers library, and round trips through token files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from nutrispark.llm import token_files, word_bpe
from nutrispark.llm.token_files import TextEncoder, vocabulary_text
from nutrispark.llm.word_bpe import WordEncoder

PARTS = st.sampled_from(["the", "The", "don't", "I'LL", " ", " ", "  ", "\n", "\t", ".", ",", "...", "!!", "é", "e\u0301", "ΣΑΣ", "İ", "日本", "🤗",
                         "12", "x\x1cy", "\x00", "<|endoftext|>", "<|startoftext|>", "aaaaaaa", "\u00a0", "\u0301", "_", "international"])
TEXTS = st.one_of(st.text(max_size=40), st.lists(PARTS, max_size=25).map("".join))


@pytest.mark.parametrize("encoder, name", [(TextEncoder, token_files.VOCABULARY), (WordEncoder, word_bpe.VOCABULARY)])
def test_equals_the_library(encoder, name):
    specification = vocabulary_text(name)
    library, own = Tokenizer.from_str(specification), encoder(specification)

    @settings(max_examples=600, deadline=None)
    @given(TEXTS)
    def check(text):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(own.encode([text])[0], np.uint32).tolist() == want
        if encoder is WordEncoder:
            assert own.decode(own.encode([text])[0]) == library.decode(want, skip_special_tokens=False)

    check()


def test_token_files_round_trip(spark, tmp_path, monkeypatch):
    specification = vocabulary_text(token_files.VOCABULARY)
    library = Tokenizer.from_str(specification)
    texts = [None, "", *[f"text {i} " * (i * 40 % 3000) for i in range(120)], "word " * 600_000]
    docs = spark.createDataFrame([(i * 3, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, part string")
    folder = str(tmp_path / "tokens")
    token_files.write_documents(docs, specification, folder)
    rows = token_files.read_documents(spark, folder, specification).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [i * 3 for i in range(len(texts))]
    start = 0
    for row, text in zip(rows, texts):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert row.start == start and np.frombuffer(row.tokens, np.uint32).tolist() == ids
        start += len(ids)
    some = token_files.read_documents(spark, folder, specification, [3, 30, 31]).collect()
    assert sorted(r.doc_id for r in some) == [3, 30] and all(r.start == rows[r.doc_id // 3].start for r in some)

    damaged = next(tmp_path.joinpath("tokens").glob("*.zst"))
    data = bytearray(damaged.read_bytes())
    data[len(data) // 3] ^= 1
    with pytest.raises(Exception):
        with open(tmp_path / "damaged", "wb") as f:  # made up for the test: one bit differs
            f.write(data)
        import pyarrow as pa
        with pa.OSFile(str(tmp_path / "damaged")) as stream:
            for frame in token_files.read_seek_table(stream):
                token_files.read_frame(stream, frame, "<u2")


def test_odd_tables(spark, tmp_path):
    specification = vocabulary_text(token_files.VOCABULARY)
    docs = spark.createDataFrame([(5, "a b"), (5, "a b"), (None, "c"), (5, None)], "doc_id bigint, text string")
    token_files.write_documents(docs, specification, str(tmp_path / "a"))
    rows = token_files.read_documents(spark, str(tmp_path / "a"), specification).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, 5, 5, 5] and [r.start for r in rows][:2] == [0, 2]
    token_files.write_documents(docs.limit(0), specification, str(tmp_path / "b"))
    assert token_files.read_documents(spark, str(tmp_path / "b"), specification).count() == 0
    words = vocabulary_text(word_bpe.VOCABULARY)
    assert word_bpe.decode_documents(word_bpe.encode_documents(docs, words), words).count() == 4
    assert word_bpe.encode_documents(docs.limit(0), words).count() == 0
