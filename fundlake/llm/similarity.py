"""A framework for similarity self-joins that materializes pairs only inside tasks.

1. Rows with identical content are deduplicated into one *node*, so duplicates add no further cost.
2. Each node gets a small sketch and a set of buckets. A bucket is split into blocks of bounded size,
   and each pair of its blocks forms a *tile*, so a bucket of any size is distributed across tasks.
3. Tiles are screened using only the sketches. Only nodes in a candidate pair stay in a tile.
4. Those nodes are joined to their content and the candidate pairs are verified. Instead of the
   pairs, a tile emits each node's link count and one edge of a spanning forest.
5. The connected components of those forests are the clusters.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundlake.llm.workers import (
    map_batches,
    repartition_for_compute,
    with_arrow_columns,
)
from fundlake.operators.components import find_component_roots
from fundlake.operators.joins import adaptive_join
from fundlake.storage.scratch import Scratch, materialize

CANDIDATE_SCHEMA = "bucket long, low int, high int, block int, node long"

_TILE_KEY = ("bucket", "low", "high")
_BITMAP_WORDS = 1 << 21


class SimilarityMeasure(Protocol):
    """A similarity criterion and the strategy for finding pairs that satisfy it."""

    def sketch(self, contents: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each value's binary sketch and the fraction of a block that the value occupies.

        The sketch is null for a value that is similar to nothing, not even its exact duplicates.
        """

    def buckets(self, sketch: Column) -> Column:
        """Return bucket ids as an array of longs. Only values that share a bucket are compared."""

    def screen(self, bucket: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate row pairs between two matrices of sketch bytes.

        A pair must pass in at most one of its buckets.
        """

    def verify(
        self, contents: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return which of the given index pairs, sorted by ``left``, are similar."""


def row_key(identifier: Column, content: Column) -> Column:
    """Build a key from the id and a 128-bit content hash, since ids may be duplicated or null."""
    fingerprint = F.struct(
        F.xxhash64(content).alias("a"), F.xxhash64(F.lit(1), content).alias("b")
    )
    return F.struct(identifier.alias("id"), fingerprint.alias("fingerprint"))


def search_by_shuffle(
    nodes: DataFrame, measure: SimilarityMeasure, scratch: Scratch
) -> DataFrame:
    """Return a row per node and tile in which it has a candidate match. Suits many small buckets."""
    return _find_candidates(_assign_tiles(nodes, measure), measure)


def cluster_rows(
    df: DataFrame,
    identifier: Column,
    content: Column,
    measure: SimilarityMeasure,
    search: Callable[
        [DataFrame, SimilarityMeasure, Scratch], DataFrame
    ] = search_by_shuffle,
) -> DataFrame:
    """Cluster similar rows, returning each row's ``key``, ``n_links``, ``class_id`` and flags.

    A cluster is a connected component of the similarity graph. Its representative is the row with
    the smallest id, nulls last, which supplies ``class_id`` and is flagged by ``leads``. ``n_links``
    counts links to other rows, and ``alone`` flags rows that were compared and have no links.
    """
    keyed_df = df.select(
        row_key(identifier, content).alias("key"), content.alias("content")
    )
    with Scratch(df.sparkSession) as scratch:
        sketches_df = with_arrow_columns(
            keyed_df, [keyed_df.content], measure.sketch, "sketch binary, load float"
        )
        sketches_df = scratch.materialize(sketches_df.select("key.*", "sketch", "load"))
        nodes = scratch.materialize(_build_nodes(sketches_df))
        candidates_df = scratch.materialize(search(nodes, measure, scratch))
        edges_df = scratch.materialize(
            _verify_candidates(_join_contents(candidates_df, nodes, keyed_df), measure)
        )
        return materialize(_label_rows(sketches_df, _label_nodes(nodes, edges_df)))


def select_representatives(
    df: DataFrame, identifier: Column, content: Column, measure: SimilarityMeasure
) -> DataFrame:
    """Return one representative row per cluster, with all its columns."""
    non_isolated_df = cluster_rows(df, identifier, content, measure).where("NOT alone")
    keyed_df = df.select(
        row_key(identifier, content).alias("key"), F.struct("*").alias("row")
    )
    candidates_df, unmatched_df = _split_by_keys(keyed_df, non_isolated_df)
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduplicated_df = candidates_df.withColumn(
        "place", F.row_number().over(dedup_window)
    ).where("place = 1")
    representatives_df = deduplicated_df.join(
        non_isolated_df.where("NOT leads").select("key").distinct(), "key", "anti"
    )
    return unmatched_df.select("row.*").union(representatives_df.select("row.*"))


def _split_by_keys(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``key`` may be in ``keys_df`` and those whose key is not.

    The keys are hashed into a fixed-size broadcast bitmap, a single-hash Bloom filter, so ``df`` is
    not shuffled. More keys mean more false positives for the exact join that follows.
    """
    word_index = F.expr(f"xxhash64(key) >> 6 & {_BITMAP_WORDS - 1} AS word")
    bit_mask_sql = "shiftleft(1L, int(xxhash64(key) & 63))"
    bitmap_df = keys_df.groupBy(word_index).agg(
        F.expr(f"bit_or({bit_mask_sql}) AS bits")
    )
    joined_df = df.select("*", word_index).join(F.broadcast(bitmap_df), "word", "left")
    is_set = F.expr(f"coalesce(bits, 0) & {bit_mask_sql} != 0")
    return joined_df.where(is_set).select(*df.columns), joined_df.where(~is_set).select(
        *df.columns
    )


def _build_nodes(sketches_df: DataFrame) -> DataFrame:
    by_fingerprint = sketches_df.where("sketch IS NOT NULL").groupBy("fingerprint")
    return by_fingerprint.agg(
        F.min("id").alias("id"),
        F.count("*").alias("copies"),
        F.first("sketch").alias("sketch"),
        F.first("load").alias("load"),
    ).withColumn("node", F.monotonically_increasing_id())


def _assign_tiles(nodes: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    """Return a row per node and tile, skipping buckets that contain only one node."""
    members_df = nodes.select(
        "node", "load", F.explode(measure.buckets(nodes.sketch)).alias("bucket")
    )
    shared_buckets_df = (
        members_df.groupBy("bucket")
        .agg(
            F.expr("count(*) AS size"),
            F.expr("int(ceil(sum(least(load, 1)))) AS blocks"),
        )
        .where("size > 1")
        .drop("size")
    )
    return (
        adaptive_join(members_df.drop("load"), shared_buckets_df, ["bucket"])
        .join(nodes.select("node", "sketch"), "node")
        .selectExpr("*", "pmod(hash(node), blocks) AS block")
        .selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
        .selectExpr(
            "bucket",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "node",
            "sketch",
        )
    )


def _find_candidates(members_df: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    def screen_tile(tile):
        left, right = _find_candidate_pairs(tile, measure)
        if len(left):
            is_candidate = np.zeros(len(tile["node"]), bool)
            is_candidate[left] = is_candidate[right] = True
            return [tile[name][is_candidate] for name in (*_TILE_KEY, "block", "node")]
        return None

    return _map_tiles(members_df, screen_tile, CANDIDATE_SCHEMA)


def _join_contents(
    candidates_df: DataFrame, nodes: DataFrame, keyed_df: DataFrame
) -> DataFrame:
    candidate_nodes_df = nodes.join(candidates_df, "node", "semi").selectExpr(
        "struct(id, fingerprint) AS key", "node", "copies", "sketch"
    )
    prefiltered_df, _ = _split_by_keys(keyed_df, candidate_nodes_df)
    contents_df = (
        prefiltered_df.join(candidate_nodes_df, "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    return candidates_df.join(contents_df, "node")


def _verify_candidates(
    candidates_df: DataFrame, measure: SimilarityMeasure
) -> DataFrame:
    def verify_tile(tile):
        left, right = _find_candidate_pairs(tile, measure)
        is_similar = measure.verify(tile["content"], left, right)
        left, right = left[is_similar], right[is_similar]
        node_ids = tile["node"]
        row_counts = tile["copies"]
        link_counts = np.bincount(left, row_counts[right], len(node_ids))
        link_counts += np.bincount(right, row_counts[left], len(node_ids))
        linked_indices = np.flatnonzero(link_counts)
        roots = _label_connected_components(len(node_ids), left, right)
        return [
            node_ids[linked_indices],
            node_ids[roots[linked_indices]],
            link_counts[linked_indices].astype(np.int64),
        ]

    return _map_tiles(candidates_df, verify_tile, "node long, other long, n_links long")


def _label_nodes(nodes: DataFrame, edges_df: DataFrame) -> DataFrame:
    degrees_df = edges_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components_df = (
        nodes.join(degrees_df, "node", "left")
        .join(find_component_roots(edges_df), "node", "left")
        .selectExpr(
            "id",
            "fingerprint",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    representative = F.expr(
        "min(struct(id IS NULL AS unnamed, id, fingerprint)) AS leader"
    )
    labelled_df = adaptive_join(
        components_df, components_df.groupBy("root").agg(representative), ["root"]
    )
    return labelled_df.selectExpr(
        "fingerprint", "true AS comparable", "n_links", "leader"
    )


def _label_rows(sketches_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    rows_df = sketches_df.selectExpr(
        "id", "fingerprint", "sketch IS NOT NULL AS comparable"
    )
    return adaptive_join(
        rows_df, labels_df, ["fingerprint", "comparable"], "left"
    ).selectExpr(
        "struct(id, fingerprint) AS key",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(leader.id, id) AS class_id",
        "NOT comparable OR (leader.id <=> id AND leader.fingerprint = fingerprint) AS leads",
        "n_links <=> 0 AS alone",
    )


def _map_tiles(members_df: DataFrame, compute, schema: str) -> DataFrame:
    """Apply ``compute`` per tile like ``applyInArrow``, avoiding an Arrow batch per tiny tile."""
    sorted_df = repartition_for_compute(members_df, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "node"
    )
    return map_batches(sorted_df, partial(_apply_to_tiles, compute), schema)


def _apply_to_tiles(
    compute, batches: Iterator[pa.RecordBatch]
) -> Iterator[list[np.ndarray]]:
    for batch, offsets in _iter_complete_tiles(batches):
        columns = {
            name: values if name == "content" else values.to_numpy(zero_copy_only=False)
            for name, values in zip(batch.column_names, batch.columns, strict=True)
        }
        tiles = (
            {name: values[start:end] for name, values in columns.items()}
            for start, end in pairwise(offsets)
        )
        if results := list(filter(None, map(compute, tiles))):
            yield [np.concatenate(parts) for parts in zip(*results, strict=True)]


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Yield sorted batches with their tile offsets, carrying each last tile into the next batch."""
    pending_tile = None
    for batch in batches:
        batch = (
            batch if pending_tile is None else pa.concat_batches([pending_tile, batch])
        )
        keys = np.stack([batch[name].to_numpy() for name in _TILE_KEY])
        starts = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1).tolist()]
        yield batch, starts
        pending_tile = batch[starts[-1] :]
    if pending_tile:
        yield pending_tile, [0, len(pending_tile)]


def _find_candidate_pairs(
    tile: dict, measure: SimilarityMeasure
) -> tuple[np.ndarray, np.ndarray]:
    bucket, low_block, high_block = (int(tile[name][0]) for name in _TILE_KEY)
    sketches = np.frombuffer(b"".join(tile["sketch"]), np.uint8).reshape(
        len(tile["node"]), -1
    )
    row_indices = np.flatnonzero(tile["block"] == low_block)
    column_indices = np.flatnonzero(tile["block"] == high_block)
    is_candidate = measure.screen(
        bucket, sketches[row_indices], sketches[column_indices]
    )
    if low_block == high_block:
        is_candidate &= row_indices[:, None] < column_indices
    left, right = np.divmod(np.flatnonzero(is_candidate), max(len(column_indices), 1))
    return row_indices[left], column_indices[right]


def _label_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest index in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        crosses_components = left != right
        left = left[crosses_components]
        right = right[crosses_components]
    return roots
