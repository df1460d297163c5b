"""Sorted hash arrays for vectorised lookups, held in memory or memory-mapped from files."""

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fundlake.llm import task_files
from fundlake.llm.arrays import lengths_to_offsets, distinct, mix64, hash_tuples

_KEYS_PER_BUCKET = 8
_ESCAPE_CODE = 255
# Limits on the mapped files or fetched bytes a task caches per table. Other shards open on demand.
_MAX_MAPPED, _MAX_FETCHED = 8192, 128 << 20


@dataclass(frozen=True)
class HashIndex:
    """Sorted hashes bucketed by their upper 32 bits, with a directory of bucket offsets.

    The bucket already encodes much of the hash, so ``keys`` may store only the lower 32 bits. The
    false positive rate is then about 2e-9 per lookup, regardless of the array size.
    """

    directory: np.ndarray
    keys: np.ndarray

    @classmethod
    def build(
        cls,
        hashes: np.ndarray,
        keys_per_bucket: float = 0.25,
        key_type: type = np.uint64,
    ) -> tuple["HashIndex", np.ndarray]:
        """Build an index from distinct hashes and return it with their sort permutation."""
        num_buckets = int(len(hashes) / keys_per_bucket) + 1
        buckets = _buckets(hashes, num_buckets)
        keys = hashes.astype(key_type)
        is_full_width = key_type == np.uint64
        order = np.argsort(hashes if is_full_width else buckets << 32 | keys)
        directory = lengths_to_offsets(
            np.bincount(buckets, minlength=num_buckets)
        ).astype(np.uint32)
        return cls(directory, keys[order]), order

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash, or -1 if it is not found."""
        buckets = _buckets(hashes, len(self.directory) - 1)
        starts = self.directory.take(buckets)
        ends = self.directory[1:].take(buckets)
        non_empty = np.flatnonzero(starts < ends)
        query_keys = hashes[non_empty].astype(self.keys.dtype, copy=False)
        low = starts[non_empty].astype(np.intp)
        high = ends[non_empty].astype(np.intp) - 1
        # Vectorised binary search within each bucket.
        for bit in reversed(range(int((high - low).max(initial=0)).bit_length())):
            probes = np.minimum(low + (1 << bit), high)
            probes *= self.keys[probes] <= query_keys
            np.maximum(low, probes, out=low)
        positions = np.full(len(hashes), -1)
        positions[non_empty] = (low + 1) * (self.keys[low] == query_keys) - 1
        return positions


@dataclass
class HashTable:
    """A sharded map from hashes to ``width`` counts, stored as one file per shard.

    Each file holds a ``HashIndex`` and a one-byte code per key, which dictionary-encodes the most
    frequent rows of counts. The remaining ``rare`` keys have their rows stored after the dictionary.
    Files are memory-mapped, so workers on the same machine share one copy of the pages they use.
    """

    folder: str
    shards: int
    width: int
    _mapped: dict = field(default_factory=dict, repr=False, compare=False)

    def write(
        self, shard: int, hashes: np.ndarray, counts: np.ndarray, key_type: type
    ) -> None:
        """Write a complete shard. ``counts`` has one column per key."""
        index, order = HashIndex.build(hashes, _KEYS_PER_BUCKET, key_type)
        unique_indices, inverse = distinct(hash_tuples(counts))
        most_common = np.argsort(-np.bincount(inverse), kind="stable")[:_ESCAPE_CODE]
        codes = np.full(len(unique_indices), _ESCAPE_CODE, np.uint8)
        codes[most_common] = np.arange(len(most_common))
        codes = codes[inverse][order]
        rare = np.flatnonzero(codes == _ESCAPE_CODE)
        arrays = {
            "directory": index.directory,
            "keys": index.keys,
            "codes": codes,
            "rare": rare.astype(np.uint32),
            "counts": _downcast(
                counts[:, np.append(unique_indices[most_common], order[rare])].T.ravel()
            ),
        }
        batch = pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(data)], data)
                for name, data in arrays.items()
            }
        )
        with task_files.created(self._location(shard)) as stream:
            with pa.ipc.new_file(stream, batch.schema) as writer:
                writer.write(batch)

    def lookup(self, hashes: np.ndarray, repeats: bool = False) -> np.ndarray:
        """Return one column of counts per hash, with zeros for missing hashes.

        Set ``repeats`` to deduplicate before the lookup, which is faster if most are duplicates.
        """
        if repeats:
            unique_indices, inverse = distinct(hashes)
            return self.lookup(hashes[unique_indices]).take(inverse, axis=1)
        order, offsets = group_by_shard(hashes, self.shards)
        hashes = hashes[order]
        shard_results = [np.empty((0, self.width), np.uint8)] + [
            self._lookup_in(shard, hashes[start:end])
            for shard, (start, end) in enumerate(pairwise(offsets))
            if start < end
        ]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        return (
            np.concatenate(shard_results)
            .take(inverse_order, axis=0)
            .T.astype(np.int64, order="C")
        )

    def _lookup_in(self, shard: int, hashes: np.ndarray) -> np.ndarray:
        directory, keys, codes, rare, counts = self._open(shard)
        if not len(keys):
            return np.zeros((len(hashes), self.width), counts.dtype)
        positions = HashIndex(directory, keys).find(hashes)
        row_indices = codes[positions].astype(np.intp)
        escaped = np.flatnonzero(row_indices == _ESCAPE_CODE)
        row_indices[escaped] += np.searchsorted(
            rare, (positions[escaped] % len(keys)).astype(rare.dtype)
        )
        rows = counts.reshape(-1, self.width).take(row_indices, axis=0)
        rows[np.flatnonzero(positions < 0)] = 0
        return rows

    def _open(self, shard: int) -> list[np.ndarray]:
        if shard in self._mapped:
            return self._mapped[shard]
        buffer = task_files.read_buffer(self._location(shard))
        arrays = [
            column.values.to_numpy()
            for column in pa.ipc.open_file(buffer).get_batch(0).columns
        ]
        cache_capacity = (
            _MAX_MAPPED
            if task_files.is_mounted(self.folder)
            else _MAX_FETCHED // buffer.size
        )
        if len(self._mapped) < cache_capacity:
            self._mapped[shard] = arrays
        return arrays

    def _location(self, shard: int) -> str:
        return f"{self.folder}/{shard:06d}.arrow"


@dataclass(frozen=True)
class HashCache:
    """A direct-mapped cache of ``size`` bytes for expensive-to-compute rows of ``width`` floats.

    Each hash maps to one slot, and a newly computed row evicts the slot's previous entry.
    """

    width: int
    size: int = 32 << 20

    def get(
        self, hashes: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Return the row for each distinct hash, calling ``compute`` with the cache miss indices."""
        slots = _buckets(hashes, len(self._slots))
        entries = self._slots.take(slots, axis=0)
        if len(misses := np.flatnonzero(entries[:, 0] != hashes)):
            entries[misses] = np.column_stack(
                [hashes[misses], compute(misses).view(np.uint64)]
            )
            self._slots[slots[misses]] = entries[misses]
        return entries[:, 1:].view(np.float64)

    @cached_property
    def _slots(self) -> np.ndarray:
        return np.zeros(
            (self.size // (8 * (self.width + 1)) + 1, self.width + 1), np.uint64
        )


def group_by_shard(hashes: np.ndarray, num_shards: int) -> tuple[np.ndarray, list[int]]:
    """Return the indices that stably sort hashes by shard, and the resulting shard offsets."""
    shard_ids = _buckets(mix64(hashes), num_shards)
    order = np.argsort(_downcast(shard_ids), kind="stable")
    return (
        order,
        lengths_to_offsets(np.bincount(shard_ids, minlength=num_shards)).tolist(),
    )


def _buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    buckets = hashes >> 32
    buckets *= np.uint64(num_buckets)
    buckets >>= 32
    return buckets.view(np.int64)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))
