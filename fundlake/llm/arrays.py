"""NumPy helpers for hashing and for ragged arrays stored as flat values and offsets.

Segment ``i`` of a ragged array is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixer, a bijection where each output bit depends on all input bits."""
    values = values.view(np.uint64)
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_tuples(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a row-wise 64-bit hash of the integer columns."""
    hashes = np.ones(len(columns[0]), np.uint64)
    for column in columns:
        hashes *= GOLDEN_RATIO_64
        np.add(hashes, column, out=hashes, dtype=np.uint64, casting="unsafe")
    return mix64(hashes)


def sliding_windows(values: np.ndarray, width: int) -> list[np.ndarray]:
    """Return all windows of ``width`` consecutive values, as one column per window position."""
    n_windows = max(len(values) - width + 1, 0)
    return [values[shift : shift + n_windows] for shift in range(width)]


def distinct(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct hash, and the inverse indices."""
    representatives = _find_representative_indices(hashes.view(np.uint64))
    unique_indices = np.flatnonzero(representatives == np.arange(len(hashes)))
    codes = np.empty(len(hashes), np.intp)
    codes[unique_indices] = np.arange(len(unique_indices))
    return unique_indices, codes[representatives]


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert segment lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment with ``ufunc`` (sum by default), returning 0 for empty segments."""
    non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty])
    result = np.zeros(len(non_empty), reduced.dtype)
    result[non_empty] = reduced
    return result


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must have no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def flatten_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the elements and offsets of an Arrow list array, treating null lists as empty."""
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def _find_representative_indices(hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a representative index shared by all its occurrences.

    All hashes are inserted into a hash table at once. Those whose slot is overwritten by a
    different hash are rehashed and resolved recursively.
    """
    bits = len(hashes).bit_length() + 1
    slots = (hashes >> 64 - bits).view(np.int64)
    table = np.empty(1 << bits, np.uint32)
    table[slots] = np.arange(len(hashes), dtype=np.uint32)
    indices = table[slots].astype(np.intp)
    if len(collisions := np.flatnonzero(hashes[indices] != hashes)):
        indices[collisions] = collisions[
            _find_representative_indices(mix64(hashes[collisions]))
        ]
    return indices
