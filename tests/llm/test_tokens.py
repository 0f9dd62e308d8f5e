"""Token ids of many texts at once, against the tokenizer itself, on short texts made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from salesflow.llm import token_files, tokens
from salesflow.llm.queries import tokenizer_file


def test_texts_together_equal_the_tokenizer():
    path = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    white = [chr(code) for code in range(0x3001) if chr(code).isspace()]
    texts = ["", None, " ", "a", " a", "a ", "one, two\nthree four", "naïve ßtraße, x1 it's", "<|endoftext|> end"]
    texts += [text for c in white for text in (f"one{c} two", f"one {c}two", f"one{c}two three", f"{c}one two{c}")]
    want = [np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes() for text in texts]
    encoder = tokens.TextEncoder(path)
    assert list(encoder.encode_all(pa.array(texts, pa.string()))) == want
    assert list(encoder.encode_all(pa.array(texts, pa.string())[5:8])) == want[5:8]
    assert list(encoder.encode_all(pa.array([], pa.string()))) == []


def test_runs_of_texts_keep_their_order(monkeypatch):
    encoder = tokens.TextEncoder(tokenizer_file("byte_bpe_50k.json"))
    texts = [None, "one two", "a text longer than a whole run", "", "two  three", "three one", None]
    monkeypatch.setattr(tokens, "RUN_BYTES", 12)
    assert list(encoder.encode_all(pa.array(texts))) == [encoder.encode(text) for text in texts]


def test_each_word_is_encoded_once_for_many_texts(monkeypatch):
    asked, encode = Counter(), tokens._Stretches._encode
    monkeypatch.setattr(tokens._Stretches, "_encode", lambda self, word: asked.update([(self.before, word)]) or encode(self, word))
    encoder = tokens.TextEncoder(tokenizer_file("byte_bpe_50k.json"), cached=0)
    list(encoder.encode_all(pa.array(["some words come back"] * 50)))
    assert set(asked.values()) == {1}


def test_blocks_rank_frequent_ids_first():
    ids = np.array([7, 3, 7, 300, 3, 7], "<u4")
    ranking, control, data = token_files.encode_ids(ids)
    assert np.frombuffer(ranking, "<u4").tolist() == [7, 3, 300]
    assert (token_files.decode_ids(ranking, control, data, len(ids)) == ids).all()
