"""Exact near-duplicate detection for embeddings by cosine similarity, with an int8 prefilter.

A unit vector ``u`` is quantised to int8 codes ``q`` with scale ``s`` and error ``e = |u - s q|``.
By the Cauchy-Schwarz inequality, the cosine similarity of two vectors is at most::

    s1 s2 (q1 . q2) + e1 + e2 + e1 e2

Codes are multiplied tile by tile, and only pairs whose upper bound reaches the threshold are
recomputed in double precision. There are no false negatives, and only vectors in a candidate pair
are transferred at full precision. Codes are stored once, in blocks, and each pair of blocks forms a
tile. Memory is bounded, but compute and block reads are quadratic in the number of distinct vectors.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import similarity, stored_blocks
from fundlake.llm.arrays import (
    to_binary_array,
    flatten_list_array,
    reduce_segments,
    offsets_to_segment_ids,
)
from fundlake.llm.workers import quoted_column

_MAX_QUANTISED_VALUE = 127
# The sketch header stores the scale and quantisation error as two float32 values.
_HEADER_BYTES = 8
# Well above the float32 rounding error that can accumulate in the upper bound.
_ROUNDING_TOLERANCE = 1e-5
_SORT_KEY_BITS = 32
# Tile rows per chunk, sized to fit in the CPU cache.
_CHUNK_ROWS = 128


@dataclass(frozen=True)
class CosineSimilarity:
    """Match vectors of equal dimension whose cosine similarity is at least ``threshold``.

    Vectors that are null, empty or zero, or contain a null or non-finite component, never match.
    ``block_vectors`` limits per-task memory and doesn't affect the result.
    """

    threshold: float = 0.9
    block_vectors: int = 2048

    def sketch(self, contents: pa.Array) -> tuple[pa.Array, np.ndarray]:
        values, offsets, is_valid = _flatten_and_scale_vectors(contents)
        vector_ids = offsets_to_segment_ids(offsets)
        normalised = (
            values
            / np.where(is_valid, np.sqrt(reduce_segments(values**2, offsets)), 1)[
                vector_ids
            ]
        )
        max_abs = np.where(
            is_valid, reduce_segments(np.abs(normalised), offsets, np.maximum), 1
        )
        scales = (max_abs / _MAX_QUANTISED_VALUE).astype(np.float32)
        codes = np.rint(normalised / scales[vector_ids])
        errors = np.sqrt(
            reduce_segments((normalised - codes * scales[vector_ids]) ** 2, offsets)
        )
        headers = np.stack([scales, errors], axis=1).astype(np.float32)
        sketches = pc.binary_join_element_wise(
            to_binary_array(headers, np.arange(len(offsets)) * _HEADER_BYTES),
            to_binary_array(codes.astype(np.int8), offsets),
            pa.scalar(b"", pa.large_binary()),
        )
        return pc.if_else(is_valid, sketches, None), np.full(
            len(is_valid), 1 / self.block_vectors
        )

    def buckets(self, sketch: Column) -> Column:
        return F.array(F.octet_length(sketch).cast("long"))

    def screen(self, bucket: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        cutoff = self.threshold - _ROUNDING_TOLERANCE
        candidate_rows = np.flatnonzero(compute_row_upper_bounds(left, right) >= cutoff)
        is_candidate = np.zeros((len(left), len(right)), bool)
        is_candidate[candidate_rows] = (
            compute_pairwise_upper_bounds(left[candidate_rows], right) >= cutoff
        )
        return is_candidate

    def verify(
        self, contents: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        vectors = _flatten_and_scale_vectors(contents)[0].reshape(len(contents), -1)
        norms = np.sqrt((vectors**2).sum(axis=1))
        dot_products = np.empty(len(left))
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]
        ):
            dot_products[start:end] = np.vecdot(
                vectors[right[start:end]], vectors[left[start]]
            )
        return dot_products / (norms[left] * norms[right]) >= self.threshold


def compute_pairwise_upper_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a cosine similarity upper bound for each row pair of two sketch byte matrices."""
    left_codes, left_scale, left_error = _unpack_sketches(left)
    right_codes, right_scale, right_error = _unpack_sketches(right)
    bounds = left_codes @ right_codes.T
    bounds *= left_scale[:, None]
    bounds *= right_scale
    bounds += left_error[:, None]
    bounds += right_error * (1 + left_error[:, None])
    return bounds


def compute_row_upper_bounds(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return each left row's similarity upper bound over all right rows. This prunes most rows."""
    left_codes, left_scale, left_error = _unpack_sketches(left)
    right_codes, right_scale, right_error = _unpack_sketches(right)
    row_max = np.empty(len(left))
    for start in range(0, len(left), _CHUNK_ROWS):
        chunk = slice(start, start + _CHUNK_ROWS)
        dot_products = left_codes[chunk] @ right_codes.T
        dot_products *= right_scale
        row_max[chunk] = dot_products.max(axis=1)
    return row_max * left_scale + left_error + right_error.max() * (1 + left_error)


def near_duplicates(
    embeddings: DataFrame,
    measure: CosineSimilarity = CosineSimilarity(),
    *,
    id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Cluster embeddings and return each row's id, ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` is the number of other similar rows, including duplicate rows. ``component_id`` is
    the minimum id in the row's connected component, with nulls ordered last. ``kept`` is true for
    rows with that id.
    """
    search = partial(
        stored_blocks.search, order=_sign_sort_key(), block_nodes=measure.block_vectors
    )
    clustered_df = similarity.cluster_rows(
        embeddings, quoted_column(id), quoted_column(vector), measure, search
    )
    return clustered_df.select(
        F.col("key.id").alias(id),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.expr("key.id <=> class_id AS kept"),
    )


def _unpack_sketches(sketches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack a sketch byte matrix into codes, scales and quantisation errors."""
    # NumPy multiplies floats much faster than integers, and is exact if the sums are small enough.
    max_dot_product = (sketches.shape[1] - _HEADER_BYTES) * _MAX_QUANTISED_VALUE**2
    dtype = np.float32 if max_dot_product <= 1 << 24 else np.float64
    scales, errors = sketches[:, :_HEADER_BYTES].copy().view(np.float32).T.copy()
    return sketches[:, _HEADER_BYTES:].view(np.int8).astype(dtype), scales, errors


def _sign_sort_key() -> Column:
    """Build a sort key from the leading codes' sign bits, which near-duplicates mostly share."""
    codes = (
        F.substring("sketch", _HEADER_BYTES + 1 + i, 1) for i in range(_SORT_KEY_BITS)
    )
    signs = [(code >= F.lit(b"\x80")).cast("long") for code in codes]
    return sum(F.shiftleft(sign, bit) for bit, sign in enumerate(reversed(signs)))


def _flatten_and_scale_vectors(
    vectors: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return flattened float64 values, offsets and a validity mask. Invalid vectors are zeroed.

    Each vector is scaled by a power of two, which preserves cosine similarity and keeps the squared
    values within floating-point range.
    """
    values, offsets = flatten_list_array(vectors)
    values = values.cast(pa.float64(), safe=False).fill_null(np.nan).to_numpy()
    max_abs = reduce_segments(
        np.where(np.isnan(values), np.inf, np.abs(values)), offsets, np.maximum
    )
    is_valid = np.isfinite(max_abs) & (max_abs > 0)
    vector_ids = offsets_to_segment_ids(offsets)
    exponents = np.frexp(np.where(is_valid, max_abs, 1))[1]
    return (
        np.ldexp(np.where(is_valid[vector_ids], values, 0), -exponents[vector_ids]),
        offsets,
        is_valid,
    )
