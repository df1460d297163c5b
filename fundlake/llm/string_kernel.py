"""The gap-weighted subsequence kernel between words, and its Nyström approximation.

See Lodhi et al., "Text Classification using String Kernels" (JMLR 2002), and Williams and Seeger,
"Using the Nyström Method to Speed Up Kernel Machines" (NIPS 2000).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from fundlake.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    offsets_to_segment_ids,
)
from fundlake.llm.hash_arrays import HashIndex

# Each occurrence is packed into one integer for fast sorting: word id, subsequence hash, gap count.
_WORD_SHIFT, _GAP_BITS = 52, 4
_HASH_MASK = (1 << _WORD_SHIFT - _GAP_BITS) - 1
_MAX_WORDS = 1 << 64 - _WORD_SHIFT
_WORD_BATCH_SIZE = 256


@dataclass(frozen=True)
class SubsequenceKernel:
    """Word similarity based on shared subsequences of ``length`` characters.

    Word boundaries count as characters. An occurrence may skip up to ``max_gaps`` characters, each
    of which multiplies its weight by ``decay``. The cosine similarity of two words' weight vectors is
    raised to the power ``degree``, which favours words that share many subsequences.
    """

    length: int = 4
    max_gaps: int = 2
    decay: float = 0.8
    degree: int = 2

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the word index, hash and L2-normalised weight of each subsequence of each word."""
        if len(words) > _MAX_WORDS or self.max_gaps >> _GAP_BITS:
            raise ValueError(
                f"at most {_MAX_WORDS} words and {2**_GAP_BITS - 1} gaps are possible"
            )
        delimited_text = "".join(f"\x02{word}\x03" for word in words)
        code_points = np.frombuffer(
            delimited_text.encode("utf-32-le"), np.uint32
        ).astype(np.uint64)
        word_offsets = lengths_to_offsets([len(word) + 2 for word in words])
        word_ids = offsets_to_segment_ids(word_offsets)
        remaining_chars = word_offsets[1:][word_ids] - np.arange(len(code_points))
        first_hashes, *inner_hashes, last_hashes = (
            (mix64(code_points * self.length + position) & _HASH_MASK) << _GAP_BITS
            for position in range(self.length)
        )
        first_hashes |= word_ids.view(np.uint64) << _WORD_SHIFT

        occurrences = []
        for gaps in range(self.max_gaps + 1):
            span = self.length + gaps
            starts = np.flatnonzero(remaining_chars >= span)
            packed_endpoints = (
                first_hashes[starts] ^ last_hashes[starts + span - 1] | gaps
            )
            for offsets in combinations(range(1, span - 1), len(inner_hashes)):
                packed = packed_endpoints
                for hashes, offset in zip(inner_hashes, offsets, strict=True):
                    packed = packed ^ hashes[starts + offset]
                occurrences.append(packed)

        occurrences = np.sort(np.concatenate(occurrences))
        keys = occurrences >> _GAP_BITS
        gaps = occurrences.view(np.int64) & 2**_GAP_BITS - 1
        is_new_key = np.diff(keys, prepend=keys[:1] + 1) != 0
        weights = np.bincount(
            np.cumsum(is_new_key) - 1, (self.decay ** np.arange(2**_GAP_BITS))[gaps]
        )
        keys = keys[is_new_key]
        word_ids = (keys >> _WORD_SHIFT - _GAP_BITS).view(np.int64)
        norms = np.sqrt(np.bincount(word_ids, weights**2))
        return (
            word_ids,
            (keys & _HASH_MASK) * GOLDEN_RATIO_64,
            weights / norms[word_ids],
        )


class Landmarks:
    """A small set of basis words. Any word is represented by its kernel values against them."""

    def __init__(self, kernel: SubsequenceKernel, words: Sequence[str]):
        self.kernel, self.words = kernel, list(words)
        word_ids, hashes, weights = kernel.features(self.words)
        self._index, _ = HashIndex.build(np.unique(hashes))
        feature_ids = self._index.find(hashes)
        order = np.argsort(feature_ids, kind="stable")
        self._holders = word_ids[order]
        self._weights = weights[order]
        self._bounds = lengths_to_offsets(np.bincount(feature_ids))

    def project(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Multiply the word-by-landmark kernel matrix by ``coefficients``, a vector or matrix."""
        result = np.empty((len(words), *coefficients.shape[1:]), coefficients.dtype)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch_slice = slice(start, start + _WORD_BATCH_SIZE)
            result[batch_slice] = self.similarities(words[batch_slice]) @ coefficients
        return result

    def similarities(self, words: Sequence[str]) -> np.ndarray:
        """Return the kernel matrix with one row per word and one column per landmark."""
        word_ids, hashes, weights = self.kernel.features(words)
        feature_ids = self._index.find(hashes)
        matched = np.flatnonzero(feature_ids >= 0)
        starts = self._bounds[feature_ids[matched]]
        counts = self._bounds[feature_ids[matched] + 1] - starts
        postings = concat_ranges(starts, counts)
        num_landmarks = len(self.words)
        flat_indices = (
            np.repeat(word_ids[matched] * num_landmarks, counts)
            + self._holders[postings]
        )
        products = np.repeat(weights[matched], counts) * self._weights[postings]
        cosines = np.bincount(
            flat_indices, products, len(words) * num_landmarks
        ).reshape(len(words), num_landmarks)
        return cosines**self.kernel.degree

    def whitening(self) -> np.ndarray:
        """Return the matrix mapping similarities to features whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(self.similarities(self.words))
        above_tolerance = eigenvalues > 1e-6
        return eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
