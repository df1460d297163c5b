"""Vectorized word tokenization and hashing for batches of texts."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fundlake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)

SPACE_BYTE = ord(" ")

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def make_translation_table(separators: Iterable[int]) -> bytes:
    """Build a UTF-8 byte table that lowercases A-Z and maps the ASCII ``separators`` to spaces."""
    table = bytearray(range(256)).lower()
    for separator in separators:
        table[separator] = SPACE_BYTE
    return bytes(table)


WHITESPACE_TABLE = make_translation_table(b" \t\n\v\f\r")


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts, with each word stored as a byte range of ``data``.

    Every text in ``data`` is padded with spaces. Text ``i`` starts at byte offset ``origins[i]``,
    and its word indices run from ``bounds[i]`` to ``bounds[i + 1]`` (exclusive).
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> "Words":
        """Tokenize texts with a table from ``make_translation_table``. Null texts have no words."""
        encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
        # The padding lets the last word be read eight bytes at a time.
        data = np.frombuffer(
            b" ".join([b"", *encoded, b" " * 8]).translate(table), np.uint8
        )
        in_word = data != SPACE_BYTE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = boundaries.reshape(-1, 2).T.copy()
        text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data, starts, ends, text_offsets, np.searchsorted(starts, text_offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        chunk_counts = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, chunk_counts) << 3
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        chunks = uint64_view[np.repeat(self.starts, chunk_counts) + chunk_offsets]
        remaining_bytes = np.repeat(lengths, chunk_counts) - chunk_offsets
        chunks &= _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        prefix_sums = np.cumsum(
            mix64(mix64(chunks) + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)
        )
        return np.diff(prefix_sums[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0))
