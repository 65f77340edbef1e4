"""Utilities for processing texts in size-bounded Arrow blocks and tokenizing them with NumPy."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from chatshelf.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_parent_indices,
    concat_ranges,
    sorted_unique_pairs,
)

BLOCK_BYTES = 2 << 20
SHINGLE_WORDS = 5

WHITE_SPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Fixed overhead added to each row's text size. This also caps the number of rows per block.
_ROW_OVERHEAD_BYTES = 512
_HASH_BASE = 0x9E3779B97F4A7C15


def text_or_empty(text: Column | str = "text") -> Column:
    """Sanitize a text column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def _block_ranges(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    _, block_starts = np.unique(
        sizes_to_offsets(sizes)[:-1] // max_bytes, return_index=True
    )
    return (
        slice(start, end)
        for start, end in pairwise([*block_starts.tolist(), len(texts)])
    )


def iter_row_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks whose ``text`` column exceeds ``BLOCK_BYTES`` by at most one row."""
    for batch in batches:
        for row_slice in _block_ranges(batch["text"], BLOCK_BYTES):
            yield batch[row_slice]


def block_udf(
    load_fn: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    max_bytes: int = BLOCK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes a column in size-bounded blocks.

    The input must be a non-null string or binary column, or a struct column whose first field is one.
    Each task calls ``load_fn`` once and applies the returned function to every block.
    """

    @F.arrow_udf(return_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process_block = load_fn()
        for values in batches:
            for row_slice in _block_ranges(
                values.field(0) if pa.types.is_struct(values.type) else values,
                max_bytes,
            ):
                yield process_block(values[row_slice])

    return map_blocks


def hash_byte_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values.to_pylist()), np.uint64)


class Words:
    """A block of texts tokenized into a flat array of words, with ASCII letters lowercased.

    Text ``i`` spans the words ``bounds[i]:bounds[i + 1]``. ``separators`` must include the space character.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        encoded = texts.cast(pa.large_binary())
        self._joined = b" ".join(encoded.to_pylist()).lower()
        word_mask = np.frombuffer(
            self._joined.translate(
                bytes(code not in separators for code in range(256))
            ),
            bool,
        )
        edges = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
        self._starts = edges[::2]
        self.bounds = np.searchsorted(
            self._starts, sizes_to_offsets(pc.binary_length(encoded).to_numpy() + 1)
        )
        buffers = [
            sizes_to_offsets(edges[1::2] - self._starts),
            self._joined.translate(None, separators),
        ]
        self.values = pa.Array.from_buffers(
            pa.large_binary(), len(self._starts), [None, *map(pa.py_buffer, buffers)]
        )

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_parent_indices(np.diff(self.bounds))

    @cached_property
    def coded(self) -> pa.DictionaryArray:
        """The dictionary-encoded words. Indices are only valid within this block."""
        return self.values.dictionary_encode()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return hash_byte_strings(self.coded.dictionary)[self.coded.indices.to_numpy()]

    def line_bounds(self) -> np.ndarray:
        """Return word offsets like ``bounds``, but per line, skipping lines with no words."""
        newline_offsets = np.flatnonzero(
            np.frombuffer(self._joined, np.uint8) == ord("\n")
        )
        return np.union1d(self.bounds, np.searchsorted(self._starts, newline_offsets))

    @cached_property
    def _rolling_hash(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = (
            np.full(len(self.values), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        return (
            np.cumulative_sum(self.hashes * powers, include_initial=True),
            inverse_powers,
        )

    def sequence_hashes(
        self, starts: np.ndarray, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit hash of each word span, independent of the span's position in the block."""
        prefix_sums, inverse_powers = self._rolling_hash
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def shingle_sets(
        self, starts: np.ndarray, ends: np.ndarray, width: int = SHINGLE_WORDS
    ) -> "ShingleSets":
        """Return the distinct shingles of each word span. A non-empty span shorter than ``width`` is one shingle."""
        widths = np.minimum(ends - starts, width)
        counts = np.where(widths > 0, ends - starts - widths + 1, 0)
        span_ids = sizes_to_parent_indices(counts)
        span_ids, shingles = sorted_unique_pairs(
            span_ids,
            self.sequence_hashes(concat_ranges(starts, counts), widths[span_ids]),
        )
        return ShingleSets(shingles, np.bincount(span_ids, minlength=len(starts)))


class ShingleSets:
    """Sets of hashed shingles stored in one flat array. Each set's ID is a 64-bit hash of its members."""

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        self.shingles = shingles
        self.sizes = sizes
        self.bounds = sizes_to_offsets(sizes)
        self.ids = mix64(
            np.diff(np.cumulative_sum(shingles, include_initial=True)[self.bounds])
        )
