"""Tokenising by pieces gives the library's own ids."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopledger.llm import tokens
from shopledger.llm.tokens import PieceTokenizer
from tests.llm.texts import odd_documents

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")
TEXT = st.text(st.sampled_from("ab'sé É́ \t\n\r\x0b\x1c\x85\xa0 ​.,!19ßΣσ漢|<>endoftx") | st.characters(exclude_categories=["Cs"]))


def load(path):
    with open(path, encoding="utf-8") as file:
        return PieceTokenizer(file.read())


@pytest.mark.parametrize("name", FILES)
def test_same_ids_as_whole_texts(tokenizer, name):
    pieces, whole = load(tokenizer(name)), Tokenizer.from_file(tokenizer(name))

    @settings(max_examples=400, deadline=None)
    @given(TEXT)
    def same(text):
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids

    same()
    for text in [t for _, t in odd_documents() if t] + ["a  <|endoftext|> b", "don't  stop"]:
        assert np.frombuffer(pieces.encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_cache_starts_anew_when_full(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_CHARS", 20)
    small, large = load(tokenizer(FILES[0])), Tokenizer.from_file(tokenizer(FILES[0]))
    for text in ("one two three four five six", "seven one", "one two three"):
        assert np.frombuffer(small.encode(text), "<u4").tolist() == large.encode(text).ids
