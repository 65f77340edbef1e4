"""Text encoding and decoding with a byte-level BPE vocabulary.

The merges are compiled once into a :mod:`token automaton <chatshelf.llm.token_automaton>` and broadcast. Its size
depends only on the vocabulary. Tasks split text into words and encode each with the automaton, without a shuffle.
"""

import re
from collections.abc import Callable
from functools import cached_property, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from chatshelf.llm.arrays import sizes_to_offsets
from chatshelf.llm.texts import block_udf, text_or_empty
from chatshelf.llm.token_automaton import TokenAutomaton, compile_merges
from chatshelf.llm.word_splitter import WordSplitter, newer_than_library
from chatshelf.runtime.files import read_json

# Token IDs are stored in the format training jobs read: contiguous little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1 << 18


class BytePairCodec:
    """Column functions for a byte-level BPE in the ``tokenizers`` JSON format, matching that library's output.

    No special tokens are inserted, but added tokens found in the text are encoded to their IDs and decoded back.
    Truncation and padding are ignored. Any other setting that would change the token IDs raises ``ValueError``.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        config = read_json(spark, tokenizer_file)
        _validate_tokenizer_config(config)
        vocabulary = config["model"]["vocab"]
        char_to_byte = _byte_alphabet()
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        labels = [b""] * (max([*vocabulary.values(), *added_tokens.values()]) + 1)
        for token_text, token_id in vocabulary.items():
            if char_to_byte.keys() >= set(token_text):
                labels[token_id] = bytes(map(char_to_byte.get, token_text))
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._tables = spark.sparkContext.broadcast(
            (tuple(compile_merges(labels, merges)), added_tokens)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token IDs packed as ``ID_TYPE``. Null text produces no tokens."""
        return self._udf(_Coder.encode, "binary")(text_or_empty(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token IDs, skipping unknown IDs. Null becomes an empty string; invalid UTF-8 becomes U+FFFD."""
        return self._udf(_Coder.decode, "string")(F.coalesce(ids, F.lit(b"")))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python worker, returning a struct of ``ids`` and ``decoded``."""
        return self._udf(_Coder.round_trip, "struct<ids: binary, decoded: string>")(
            text_or_empty(text)
        )

    def _udf(
        self, method: Callable[["_Coder", pa.Array], pa.Array], return_type: str
    ) -> Callable[[Column], Column]:
        tables = self._tables
        splitter = WordSplitter(newer_than_library())
        return block_udf(
            lambda: partial(method, _Coder(*tables.value, splitter)), return_type
        )


def count_ids(ids: Column | str) -> Column:
    """Return the number of packed token IDs."""
    return (F.length(ids) / ID_TYPE.itemsize).cast("bigint")


class _Coder:
    """Per-task encoder and decoder that wraps the automaton with an LRU cache of encoded words."""

    def __init__(
        self, tables: tuple, added_tokens: dict[str, int], splitter: WordSplitter
    ):
        self._automaton = TokenAutomaton(*tables)
        self._added = added_tokens
        self._words = splitter.split
        alternatives = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._split_at_added = re.compile(f"({alternatives or '(?!)'})").split
        self._word_ids = lru_cache(_WORD_CACHE_SIZE)(
            partial(_encode_word, self._automaton)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._text_ids, texts.to_pylist()), pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        id_arrays = [
            np.frombuffer(ids, ID_TYPE, len(ids) // ID_TYPE.itemsize)
            for ids in packed_ids.to_pylist()
        ]
        labels = self._labels.take(
            np.minimum(np.concatenate(id_arrays), len(self._labels) - 1)
        )
        labels_by_text = pa.LargeListArray.from_arrays(
            sizes_to_offsets(np.array([len(ids) for ids in id_arrays])), labels
        )
        texts = pc.binary_join(labels_by_text, b"").to_pylist()
        return pa.array((text.decode(errors="replace") for text in texts), pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _text_ids(self, text: str) -> bytes:
        ids = []
        for index, segment in enumerate(self._split_at_added(text)):
            is_added_token = index % 2
            ids += (
                [_pack_ids([self._added[segment]])]
                if is_added_token
                else map(self._word_ids, self._words(segment))
            )
        return b"".join(ids)

    @cached_property
    def _labels(self) -> pa.Array:
        """Lookup table from token ID to bytes, with a trailing empty entry for out-of-range IDs."""
        labels = [*self._automaton.labels, b""]
        for token_text, token_id in self._added.items():
            labels[token_id] = token_text.encode()
        return pa.array(labels, pa.binary())


def _encode_word(automaton: TokenAutomaton, word: str) -> bytes:
    return _pack_ids(automaton.encode(word.encode()))


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, ID_TYPE).tobytes()


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; other bytes use code points from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if not chr(byte).isprintable() or byte == ord(" ")
    ]
    visible_chars = {
        chr(byte): byte for byte in range(256) if byte not in remapped_bytes
    }
    return visible_chars | {
        chr(256 + index): byte for index, byte in enumerate(remapped_bytes)
    }


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = [
        *(["model"] if model.get("type", "BPE") != "BPE" else []),
        *(["normalizer"] if config["normalizer"] else []),
        *(
            ["pre_tokenizer"]
            if pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
            else []
        ),
        *(["add_prefix_space"] if pre_tokenizer.get("add_prefix_space") else []),
        *(option for option in model_options if model.get(option)),
        *(
            option
            for option in token_options
            if any(token[option] for token in config["added_tokens"])
        ),
    ]
    if unsupported:
        raise ValueError(
            f"Not a plain byte-level BPE; unsupported: {', '.join(unsupported)}"
        )
