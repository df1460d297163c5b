"""Approximate nearest neighbour search over low-dimensional unit vectors.

The vectors are sorted along several Z-order curves, each using a different random rotation of the
space, and a vector is compared only with those in the same chunk of each curve. See Zhang, Li and
Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce" (EDBT 2012).

Chunks are defined by rank rather than by region, so the cost is linear in the number of vectors,
and a large group of identical vectors is split like any other part of the curve.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.operators.ranking import top_n_per_key
from fundlake.storage.scratch import materialize

Batches = Iterator[pd.DataFrame]

_KEY_BITS = 62
_ROWS_PER_TASK = 200_000

# Round similarities so that identical vectors tie regardless of floating-point summation order.
_SIMILARITY_PLACES = 12


def find_nearest_neighbours(
    df: DataFrame, count: int, num_curves: int = 16, stretch: int = 1024
) -> DataFrame:
    """Find the ``count`` nearest neighbours of each string ``id`` by its unit ``vector``.

    Returns ``id``, ``neighbour``, ``similarity`` (the exact dot product) and ``place`` (the rank).
    Increasing ``num_curves`` or ``stretch`` (the chunk size) improves recall.
    """
    df = materialize(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    # Small inputs get no more partitions than curves, so at least one curve is not split.
    num_partitions = max(
        min(num_cores, num_curves), df.count() * num_curves // _ROWS_PER_TASK
    )
    sort_cols = ("curve", "position", "id")
    indexed_schema = "id string, vector array<double>, curve int, position long"
    candidates = (
        df.mapInPandas(_make_curve_indexer(num_curves), indexed_schema)
        .repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInPandas(
            _make_neighbour_search(count, stretch),
            "id string, neighbour string, similarity double",
        )
        .groupBy("id", "neighbour")
        .agg(F.expr("max(similarity) AS similarity"))
    )
    return top_n_per_key(candidates, ["id"], ["similarity DESC", "neighbour"], count)


def _make_curve_indexer(num_curves: int) -> Callable[[Batches], Batches]:
    """Return a ``mapInPandas`` function that computes each vector's position on each curve."""

    def index_vectors(batches: Batches) -> Batches:
        for batch in batches:
            vectors = np.stack(batch["vector"])
            dimensions = vectors.shape[1]
            bits = _KEY_BITS // dimensions
            weights = 1 << np.arange(dimensions)
            for curve in range(num_curves):
                random_matrix = np.random.default_rng(curve).normal(
                    size=(dimensions, dimensions)
                )
                rotated = vectors @ np.linalg.qr(random_matrix).Q
                # Unit vector coordinates cluster near zero; tanh spreads them over the grid.
                scaled = (1 + np.tanh(rotated * np.sqrt(dimensions))) / 2
                cells = np.minimum((scaled * 2**bits).astype(np.int64), 2**bits - 1)
                interleaved = sum(
                    ((cells >> bit & 1) @ weights) << (bit * dimensions)
                    for bit in range(bits)
                )
                yield batch.assign(curve=curve, position=interleaved)

    return index_vectors


def _make_neighbour_search(count: int, stretch: int) -> Callable[[Batches], Batches]:
    """Return a ``mapInPandas`` function that finds neighbours in each chunk of a sorted curve."""

    def iter_chunks(batches: Batches) -> Batches:
        buffer = pd.DataFrame()
        for batch in batches:
            for curve, rows in batch.groupby("curve"):
                if len(buffer) and buffer["curve"].iloc[0] == curve:
                    buffer = pd.concat([buffer, rows])
                else:
                    yield buffer
                    buffer = rows
                while len(buffer) >= 2 * stretch:
                    yield buffer.iloc[:stretch]
                    buffer = buffer.iloc[stretch:]
        yield buffer

    def search(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            k = min(count, len(chunk) - 1)
            if k < 1:
                continue
            sorted_chunk = chunk.sort_values("id")
            ids = sorted_chunk["id"].to_numpy()
            vectors = np.stack(sorted_chunk["vector"])
            similarity = (vectors @ vectors.T).round(_SIMILARITY_PLACES)
            np.fill_diagonal(similarity, -np.inf)
            # An offset below the rounding precision breaks ties in favour of the smaller id.
            tie_breaker = np.linspace(0, 0.9 * 10**-_SIMILARITY_PLACES, len(ids))
            top_indices = np.argpartition(similarity - tie_breaker, -k)[:, -k:]
            yield pd.DataFrame(
                {
                    "id": np.repeat(ids, k),
                    "neighbour": ids[top_indices].ravel(),
                    "similarity": np.take_along_axis(
                        similarity, top_indices, axis=1
                    ).ravel(),
                }
            )

    return search
