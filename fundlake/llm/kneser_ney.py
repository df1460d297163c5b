"""Interpolated modified Kneser-Ney models over sequences of integer symbols.

See Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

Counting takes one shuffle per order and no joins. The highest-order n-grams are counted from the
corpus. Each n-gram then contributes to the continuation count of its suffix and the context
statistics of its prefix in the next lower order. Raw counts are stored without pruning and
converted to probabilities at lookup time.

Multiple models can be counted together if their symbols are disjoint: a symbol belongs to model
``symbol % models``.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fundlake.llm import tallies
from fundlake.llm.arrays import offsets_to_segment_ids, hash_tuples, sliding_windows
from fundlake.llm.hash_arrays import HashTable

# Beginning-of-sequence symbol for model 0. Model m uses symbol m.
START_SYMBOL = 0

# Each lower-order n-gram stores five counts: its own count, the total count of its extensions, and
# the number of extensions with a count of 1, 2 and 3+.
_NUM_COUNTS = 5
# Each order has six statistics: the total count, and the counts of counts for 1, 2, 3, 4 and 5+.
_NUM_STATS = 6
# Fallback for counts of 1, 2 and 3+ when the corpus is too small or regular to estimate discounts.
_DEFAULT_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class KneserNey:
    """A model backed by stored counts, with summary statistics in ``figures[order - 1][model]``."""

    folder: str
    shards: int
    figures: list[list[list[int]]]

    @property
    def order(self) -> int:
        return len(self.figures)

    def log10(self, symbols: np.ndarray) -> np.ndarray:
        """Return the conditional log10 probability of each symbol after the first ``order - 1``.

        All out-of-vocabulary symbols are treated as a single additional symbol.
        """
        unigram_stats = np.array(self.figures[0])
        model_ids = symbols[self.order - 1 :] % len(unigram_stats)
        probability = (1 / (unigram_stats[:, 1:].sum(axis=1) + 1))[model_ids]
        context = np.stack(
            [*unigram_stats.T[:3], unigram_stats[:, 3:].sum(axis=1)]
        ).take(model_ids, axis=1)
        for length, table in enumerate(self._tables, 1):
            counts = table.lookup(
                hash_tuples(sliding_windows(symbols, length)), repeats=length == 1
            )
            start = self.order - length
            discounts = np.array(
                [_compute_discounts(stats) for stats in self.figures[length - 1]]
            ).T
            count, total = counts[0, start:], context[0]
            backoff_mass = sum(discounts[k][model_ids] * context[k] for k in (1, 2, 3))
            mass = (
                count
                - discounts[np.minimum(count, 3), model_ids]
                + backoff_mass * probability
            )
            np.divide(mass, total, out=probability, where=total > 0)
            context = counts[1:, start - 1 : -1]
        return np.log10(probability)

    @cached_property
    def _tables(self) -> list[HashTable]:
        return _tables(self.folder, self.shards, self.order)


def pad_sequences(
    symbols: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each sequence with ``order - 1`` start symbols.

    Also returns the index of the n-gram ending at each input symbol.
    """
    ngram_indices = np.arange(len(symbols)) + offsets_to_segment_ids(offsets) * (
        order - 1
    )
    padded = np.full(
        len(symbols) + (len(offsets) - 1) * (order - 1), START_SYMBOL, symbols.dtype
    )
    padded[order - 1 :][ngram_indices] = symbols
    return padded, ngram_indices


def estimate(
    corpus: DataFrame,
    encode_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    folder: str,
    order: int,
    num_shards: int,
    models: int = 1,
) -> KneserNey:
    """Fit a model on ``corpus`` and write its n-gram counts to ``folder``.

    ``encode_batch`` converts each batch to symbol arrays padded with ``pad_sequences``.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")

    def count_ngrams(batch):
        for symbols in encode_batch(batch):
            ngrams = sliding_windows(symbols, order)
            counts = tallies.sum_by_key(ngrams, [np.ones(len(ngrams[0]))])
            # Drop n-grams ending in a start symbol, since they cross a text boundary.
            yield counts.compress(counts[order - 1] >= models, axis=1)

    messages = tallies.scatter(corpus, count_ngrams, order, num_shards)
    for length, table in reversed(
        list(enumerate(_tables(folder, num_shards, order), 1))
    ):
        write_shard = partial(_write_shard, table, length, order, models)
        messages = tallies.gather(
            messages, write_shard, length, length + table.width, num_shards
        )
    stats = tallies.collect_counts(messages).reshape(order, models, _NUM_STATS)
    return KneserNey(folder, num_shards, stats.tolist())


def _tables(folder: str, num_shards: int, order: int) -> list[HashTable]:
    return [
        HashTable(
            f"{folder}/{length}-grams",
            num_shards,
            1 if length == order else _NUM_COUNTS,
        )
        for length in range(1, order + 1)
    ]


def _write_shard(
    table: HashTable,
    length: int,
    order: int,
    models: int,
    shard: int,
    counts: np.ndarray,
) -> tuple[list[int], Iterable[np.ndarray]]:
    """Write an n-gram shard and return its statistics and partial counts for the next lower order."""
    ngrams, count = counts[:length], counts[length]
    table.write(shard, hash_tuples(ngrams), counts[length:], np.uint32)

    model_ids = ngrams[0] % models
    stats = np.zeros((order, models, _NUM_STATS), np.int64)
    bins = model_ids * _NUM_STATS + np.minimum(count, _NUM_STATS - 1)
    stats[length - 1] = np.bincount(bins, minlength=models * _NUM_STATS).reshape(
        models, -1
    )
    stats[length - 1, :, 0] = np.bincount(model_ids, count, models)
    return stats.ravel().tolist(), (
        _compute_lower_order_counts(ngrams, count) if length > 1 else ()
    )


def _compute_lower_order_counts(
    ngrams: np.ndarray, count: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield partial continuation counts for suffixes, then context statistics for prefixes."""
    yield np.pad(
        tallies.sum_by_key(ngrams[1:], [count > 0]), [(0, _NUM_COUNTS - 1), (0, 0)]
    )
    context_stats = tallies.sum_by_key(
        ngrams[:-1], [count, count == 1, count == 2, count > 2]
    )
    yield np.insert(context_stats, len(ngrams) - 1, 0, axis=0)


def _compute_discounts(stats: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts of counts."""
    if all(stats[1:5]):
        ratio = stats[1] / (stats[1] + 2 * stats[2])
        discounts = [k - (k + 1) * ratio * stats[k + 1] / stats[k] for k in (1, 2, 3)]
        if min(discounts) > 0:
            return (0.0, *discounts)
    return (0.0, *_DEFAULT_DISCOUNTS)
