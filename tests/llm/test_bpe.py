import os
import random
import subprocess
import sys
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle
from tokenizers import Tokenizer

from chatshelf.llm.bpe import ID_TYPE, BytePairCodec, _Coder
from chatshelf.llm.queries import TOKENIZER_FILE
from chatshelf.llm.token_automaton import compile_merges
from chatshelf.llm.word_splitter import WordSplitter, newer_than_library
from tests.helpers import evaluate_column_function

BYTES = [bytes([byte]) for byte in range(256)]
_TEXT_FRAGMENTS = [
    *" \n\t\xa0\x1c\x85\x00é😀½=-",
    "  ",
    "'s",
    "'T",
    "the",
    "ing",
    "日本",
    "12",
    "<|endoftext|>",
    "<|end",
]
TEXTS = [
    *("".join(random.Random(n).choices(_TEXT_FRAGMENTS, k=30)) for n in range(1000)),
    *(char * length for char in "a=- 0." for length in (*range(1, 70), 20_001)),
    "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=100_000)),
    "",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def codec(spark, tokenizer_file):
    return BytePairCodec(spark, tokenizer_file)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def apply_merges_in_order(word: bytes, merges: list[tuple[int, int, int]]) -> list[int]:
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14))
def test_automaton_encoding_matches_sequential_merges(index_pairs):
    vocab = list(BYTES)
    token_ids = list(b"ab")
    merges = []
    for left, right in (
        (token_ids[i % len(token_ids)], token_ids[j % len(token_ids)])
        for i, j in index_pairs
    ):
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            token_ids.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    automaton = compile_merges(vocab, merges)
    for word in (
        bytes(letters)
        for length in range(9)
        for letters in product(b"ab", repeat=length)
    ):
        assert automaton.encode(word) == apply_merges_in_order(word, merges)


def test_token_ids_match_reference_tokenizer_and_round_trip(
    spark, codec, library, small_dir
):
    texts = TEXTS + pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    encodings = library.encode_batch(texts, add_special_tokens=False)
    expected = [
        {"ids": packed(encoding.ids), "decoded": text}
        for encoding, text in zip(encodings, texts, strict=True)
    ]
    assert evaluate_column_function(spark, codec.round_trip, texts) == expected


def test_unicode_word_splitting_matches_reference_tokenizer(spark, codec, library):
    chars = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point <= 0xDFFF
    ]
    texts = [
        "".join(f"{char}'s" for char in chars[i : i + 64])
        for i in range(0, len(chars), 64)
    ]
    expected = [
        packed(encoding.ids)
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    actual = evaluate_column_function(spark, codec.encode, texts)
    assert [
        hex(ord(text[0]))
        for text, ids, expected_ids in zip(texts, actual, expected, strict=True)
        if ids != expected_ids
    ] == []


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    id_sequences = [
        random.Random(n).choices([*range(100, 260), 50256, 50257, 2**31], k=n % 12)
        for n in range(500)
    ]
    assert evaluate_column_function(
        spark, codec.decode, map(packed, id_sequences), "binary"
    ) == library.decode_batch(id_sequences, False)


def test_worker_code_unpickles_without_package_installed():
    payload = cloudpickle.dumps((_Coder, WordSplitter(newer_than_library())))
    worker_script = "import pickle, sys; sys.modules['chatshelf'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run([sys.executable, "-c", worker_script], input=payload, check=True)


def test_treats_nulls_as_empty(spark, codec):
    assert evaluate_column_function(spark, codec.encode, [None]) == [b""]
    assert evaluate_column_function(spark, codec.decode, [None], "binary") == [""]


def test_rejects_unsupported_vocabularies(spark):
    with pytest.raises(ValueError, match="unsupported: .*end_of_word_suffix"):
        BytePairCodec(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    with pytest.raises(ValueError, match="exist by then"):
        compile_merges([*BYTES, b"aaa", b"aa"], [(257, 97, 256), (97, 97, 257)])
    with pytest.raises(ValueError, match="every byte"):
        compile_merges(BYTES[1:], [])
