"""Jaccard similarity join on word n-grams, with Bayesian pruning.

MinHash LSH banding generates candidate pairs. Their signatures are compared incrementally, and a
pair is pruned as soon as the posterior probability that it reaches the threshold falls below a
tolerance. The remaining pairs are verified against their full n-gram sets. See Satuluri and
Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (VLDB 2012).
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import similarity
from fundlake.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    distinct,
    mix64,
    concat_ranges,
    offsets_to_segment_ids,
    hash_tuples,
    sliding_windows,
)
from fundlake.llm.words import Words
from fundlake.llm.workers import quoted_column, iter_slices

# MinHash values are truncated to one byte, so different values collide with this probability.
_COLLISION_PROBABILITY = 1 / 256
_VALUES_PER_STEP = 32
_MAX_BANDS = 1 << 10
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive lowercased words, split on ASCII whitespace, and is
    compared by its 64-bit hash. Shorter texts form a single shingle. Texts that are null or have no
    words never match.

    There are no false positives. With the defaults, the false negative rate is about 1e-8 at the
    threshold and much lower for more similar pairs. A lower threshold needs more ``bands`` or a
    smaller ``band_size``. A task compares two blocks at a time, each of about ``block_texts`` texts
    or ``block_shingles`` shingles; these settings limit per-task memory and don't affect the
    result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 48
    band_size: int = 5
    tolerance: float = 1e-9
    block_texts: int = 1024
    block_shingles: int = 1 << 20

    def __post_init__(self):
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie between 0 and 1")
        if not (1 <= self.band_size <= 8 and 1 <= self.bands <= _MAX_BANDS):
            raise ValueError(f"there can be 1 to {_MAX_BANDS} bands of 1 to 8 values")

    @cached_property
    def least_agreements(self) -> dict[int, int]:
        """Minimum matches needed to avoid pruning, keyed by the number of MinHash values compared.

        Assumes a uniform prior on the similarity.
        """
        similarities = (np.arange(10_000) + 0.5) / 10_000
        match_prob = similarities + (1 - similarities) * _COLLISION_PROBABILITY
        num_hashes = self.bands * self.band_size
        min_matches = {}
        for num_compared in [
            *range(_VALUES_PER_STEP, num_hashes, _VALUES_PER_STEP),
            num_hashes,
        ]:
            num_matches = np.arange(num_compared + 1)[:, None]
            log_likelihood = num_matches * np.log(match_prob) + (
                num_compared - num_matches
            ) * np.log1p(-match_prob)
            likelihood = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            posterior = likelihood[:, similarities >= self.threshold].sum(
                axis=1
            ) / likelihood.sum(axis=1)
            min_matches[num_compared] = min(
                int((posterior < self.tolerance).sum()), num_compared
            )
        return min_matches

    def sketch(self, contents: pa.Array) -> tuple[pa.Array, np.ndarray]:
        shingles, counts = self._shingles(contents)
        num_hashes = self.bands * self.band_size
        has_words = counts > 0
        starts = lengths_to_offsets(counts)[:-1][has_words]
        hash_halves = shingles.view(np.uint32).reshape(-1, 2).T.copy()
        multipliers = mix64(np.arange(1, num_hashes + 1)).astype(np.uint32) | 1
        minhashes = np.zeros((num_hashes, len(contents)), np.uint64)
        for i, multiplier in enumerate(multipliers):
            minhashes[i, has_words] = np.minimum.reduceat(
                hash_halves[i % 2] * multiplier, starts
            )
        values = mix64(minhashes).astype(np.uint8).T.ravel()
        signatures = to_binary_array(values, np.arange(len(contents) + 1) * num_hashes)
        load = np.maximum(1 / self.block_texts, counts / self.block_shingles)
        return pc.if_else(has_words, signatures, None), load

    def buckets(self, sketch: Column) -> Column:
        def hash_band(band):
            values = F.substring(sketch, band * self.band_size + 1, self.band_size)
            return F.xxhash64(values).bitwiseAND(-_MAX_BANDS).bitwiseOR(band)

        return F.transform(F.sequence(F.lit(0), F.lit(self.bands - 1)), hash_band)

    def screen(self, bucket: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_candidate = self._first_meet_in(bucket % _MAX_BANDS, left, right)
        rows, columns = np.nonzero(is_candidate)
        is_candidate[:] = False
        num_matches, start = 0, 0
        for end, min_matches in self.least_agreements.items():
            if not len(rows):
                break
            num_matches += (left[rows, start:end] == right[columns, start:end]).sum(
                axis=1
            )
            keep_mask = num_matches >= min_matches
            rows = rows[keep_mask]
            columns = columns[keep_mask]
            num_matches = num_matches[keep_mask]
            start = end
        is_candidate[rows, columns] = True
        return is_candidate

    def verify(
        self, contents: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        chunk_results = [
            self._shingles(contents[chunk]) for chunk in iter_slices(contents)
        ]
        shingles, counts = (
            np.concatenate(values) for values in zip(*chunk_results, strict=True)
        )
        num_texts = len(contents)
        packed_keys = np.sort(
            distinct(shingles)[1] * num_texts
            + offsets_to_segment_ids(lengths_to_offsets(counts))
        )
        shingles, text_ids = np.divmod(
            packed_keys[np.diff(packed_keys, prepend=-1) > 0], num_texts
        )
        set_sizes = np.bincount(text_ids, minlength=num_texts)
        intersection_sizes = _count_shared_shingles(text_ids, shingles, num_texts)[
            left, right
        ]
        return (
            intersection_sizes
            / (set_sizes[left] + set_sizes[right] - intersection_sizes)
            >= self.threshold
        )

    def _first_meet_in(
        self, band: int, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of pairs whose first matching band is ``band``, so each is checked once."""
        byte_weights = np.uint64(256) ** np.arange(self.band_size, dtype=np.uint64)
        left_bands, right_bands = (
            (side.reshape(-1, self.bands, self.band_size) @ byte_weights).T
            for side in (left, right)
        )
        is_first_match = left_bands[band, :, None] == right_bands[band]
        chunk_size = max(_MAX_MATRIX_CELLS // max(is_first_match.size, 1), 1)
        for start in range(0, band, chunk_size):
            prior_bands = slice(start, min(start + chunk_size, band))
            is_first_match &= (
                left_bands[prior_bands, :, None] != right_bands[prior_bands, None]
            ).all(axis=0)
        return is_first_match

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all shingle hashes, including duplicates, and the shingle count per text."""
        words = Words.of(pc.utf8_lower(texts))
        padding = self.shingle_words - 1
        starts = lengths_to_offsets(words.counts + padding)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - padding, words.counts > 0)
        hashes = hash_tuples(sliding_windows(padded, self.shingle_words))
        return hashes[concat_ranges(starts[:-1], counts)], counts


def cluster_similar_texts(
    documents: DataFrame,
    measure: JaccardSimilarity = JaccardSimilarity(),
    *,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Cluster similar texts and return each row's id, ``class_id`` and ``n_links``.

    ``n_links`` is the number of other similar rows, including identical texts and duplicate rows.
    ``class_id`` is the minimum id in the row's connected component, with nulls ordered last.
    """
    clustered_df = similarity.cluster_rows(
        documents, quoted_column(id), quoted_column(text).cast("string"), measure
    )
    return clustered_df.select(F.col("key.id").alias(id), "class_id", "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    measure: JaccardSimilarity = JaccardSimilarity(),
    *,
    id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep the minimum-id row of each ``cluster_similar_texts`` cluster, with all its columns.

    Ties are broken by a hash of the row. Texts with no words are kept, deduplicated by id.
    """
    return similarity.select_representatives(
        documents, quoted_column(id), quoted_column(text).cast("string"), measure
    )


def _count_shared_shingles(
    text_ids: np.ndarray, shingle_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    """Return pairwise intersection sizes, given (text, shingle) pairs sorted by shingle."""
    is_shared = np.bincount(shingle_ids) > 1
    keep_mask = is_shared[shingle_ids]
    text_ids = text_ids[keep_mask]
    shingle_ids = (np.cumsum(is_shared) - 1)[shingle_ids[keep_mask]]
    num_shared = int(is_shared.sum())
    chunk_size = max(_MAX_MATRIX_CELLS // num_texts, 1)
    intersection_sizes = np.zeros((num_texts, num_texts))
    for start in range(0, num_shared, chunk_size):
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
        incidence = np.zeros(
            (num_texts, min(chunk_size, num_shared - start)), np.float32
        )
        incidence[text_ids[chunk], shingle_ids[chunk] - start] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes
