"""Distributed count aggregation for high-cardinality keys (about as many keys as words).

A *count matrix* is an int64 matrix with one column per key. Its first ``key_width`` rows hold the key
and the rest hold counts. As Spark rows, these would be several times the size of the corpus, so tasks
pre-aggregate on the map side and shuffle each shard's counts as one compressed block. This avoids
skew: a key is sent once per block regardless of frequency, and is sharded by a hash of the full key.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from fundlake.llm.arrays import distinct, hash_tuples
from fundlake.llm.hash_arrays import group_by_shard
from fundlake.llm.workers import map_batches

# Each row holds either a block for a shard or summary counts that are forwarded to the final collect.
_MESSAGE_SCHEMA = "shard int, block array<binary>, figures array<bigint>"
_MAX_KEYS_IN_MEMORY = 1 << 20


def sum_by_key(keys: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> np.ndarray:
    """Sum the counts by key and return a count matrix."""
    unique_indices, group_ids = distinct(hash_tuples(keys))
    result = np.empty((len(keys) + len(counts), len(unique_indices)), np.int64)
    for row, values in enumerate(keys):
        result[row] = values[unique_indices]
    for row, values in enumerate(counts, len(keys)):
        result[row] = np.bincount(group_ids, values, len(unique_indices))
    return result


def scatter(
    df: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    key_width: int,
    num_shards: int,
) -> DataFrame:
    """Apply ``count_fn`` to each batch, pre-aggregate the counts and split them by shard."""

    def build_messages(batches):
        partial_counts = (counts for batch in batches for counts in count_fn(batch))
        for group in _group_partial_counts(partial_counts):
            yield _partition_counts(
                _merge_counts(group, key_width), key_width, num_shards
            )

    return map_batches(df, build_messages, _MESSAGE_SCHEMA)


def gather(
    messages_df: DataFrame,
    finalize_fn: Callable[[int, np.ndarray], tuple[list[int], Iterable[np.ndarray]]],
    key_width: int,
    num_fields: int,
    num_shards: int,
) -> DataFrame:
    """Merge each shard's blocks into a count matrix of ``num_fields`` rows and call ``finalize_fn``.

    ``finalize_fn`` receives the shard id and the matrix, even for empty shards. It returns summary
    counts for ``collect_counts``, plus any count matrices for a subsequent ``gather``, whose keys
    must have ``key_width - 1`` fields.
    """

    def reduce_shard(batches):
        shard_id = TaskContext.get().partitionId()
        summaries = []

        def iter_partial_counts():
            for batch in batches:
                summaries.extend(batch["figures"].drop_null().to_pylist())
                yield from map(
                    _decompress_counts, batch["block"].drop_null().to_pylist()
                )

        merged_counts = np.empty((num_fields, 0), np.int64)
        for group in _group_partial_counts(iter_partial_counts()):
            merged_counts = _merge_counts([merged_counts, *group], key_width)
        summary, next_stage_counts = finalize_fn(shard_id, merged_counts)
        summaries.append(summary)
        yield [shard_id] * len(summaries), [None] * len(summaries), summaries
        for counts in next_stage_counts:
            yield _partition_counts(counts, key_width - 1, num_shards)

    all_shards_df = messages_df.sparkSession.range(0, num_shards, 1, 1).selectExpr(
        "int(id) AS shard"
    )
    padded_df = messages_df.unionByName(all_shards_df, allowMissingColumns=True)
    return map_batches(
        padded_df.repartitionById(num_shards, "shard"), reduce_shard, _MESSAGE_SCHEMA
    )


def collect_counts(messages_df: DataFrame) -> np.ndarray:
    """Run all stages and return the element-wise sum of their summary counts."""
    sums = (
        messages_df.selectExpr("posexplode(figures)")
        .groupBy("pos")
        .sum("col")
        .collect()
    )
    return np.array([total for _, total in sorted(sums)])


def _group_partial_counts(
    partial_counts: Iterable[np.ndarray],
) -> Iterator[list[np.ndarray]]:
    group, num_keys = [], 0
    for counts in partial_counts:
        group.append(counts)
        num_keys += counts.shape[1]
        if num_keys >= _MAX_KEYS_IN_MEMORY:
            yield group
            group, num_keys = [], 0
    if group:
        yield group


def _merge_counts(partial_counts: list[np.ndarray], key_width: int) -> np.ndarray:
    combined = np.concatenate(partial_counts, axis=1)
    return sum_by_key(combined[:key_width], combined[key_width:])


def _partition_counts(
    counts: np.ndarray, key_width: int, num_shards: int
) -> tuple[list, list, list]:
    key_order = np.argsort(counts[0])
    shard_order, shard_offsets = group_by_shard(
        hash_tuples(counts[:key_width])[key_order], num_shards
    )
    counts = counts.take(key_order[shard_order], axis=1)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = {
        shard_id: _compress_counts(counts[:, start:end], compressor)
        for shard_id, (start, end) in enumerate(pairwise(shard_offsets))
        if start < end
    }
    return list(blocks), list(blocks.values()), [None] * len(blocks)


def _compress_counts(
    counts: np.ndarray, compressor: zstandard.ZstdCompressor
) -> list[bytes]:
    """Delta-encode the sorted first row, then compress each byte plane of each row separately."""
    counts[0] = np.diff(counts[0], prepend=0)
    used_bits = np.bitwise_or.reduce(counts, axis=1).view(np.uint8).reshape(-1, 8)
    planes = counts.view(np.uint8).reshape(len(counts), -1, 8)
    return [
        (
            compressor.compress(planes[row, :, byte].tobytes())
            if used_bits[row, byte] or not byte
            else b""
        )
        for row, byte in np.ndindex(used_bits.shape)
    ]


def _decompress_counts(block: list[bytes]) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    planes = {
        divmod(index, 8): np.frombuffer(decompressor.decompress(plane), np.uint8)
        for index, plane in enumerate(block)
        if plane
    }
    counts = np.zeros((len(block) // 8, len(planes[0, 0]), 8), np.uint8)
    for (row, byte), plane in planes.items():
        counts[row, :, byte] = plane
    counts = counts.view(np.int64)[:, :, 0]
    counts[0] = np.cumsum(counts[0])
    return counts
