"""Candidate screening for buckets too large to replicate each node to all its tiles in a shuffle.

Sketches are sorted and split into blocks, and each block is written once to the shared scratch
directory. Each task loads one block and compares it with half of the others, one at a time, so
shuffle size is linear in the number of nodes rather than quadratic. A sort key that clusters similar
nodes also confines near-duplicates to a few blocks, so fewer tiles need their full contents.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.llm import task_files
from fundlake.llm.arrays import flatten_binary_array
from fundlake.llm.similarity import CANDIDATE_SCHEMA, SimilarityMeasure
from fundlake.llm.workers import map_batches
from fundlake.storage.scratch import Scratch

# Number of low bits that ``monotonically_increasing_id`` uses for the row offset within a partition.
_ROW_OFFSET_BITS = 33


class _BucketMembers(NamedTuple):
    """The nodes of one bucket in one block, with one row of sketch bytes per node."""

    block: int
    nodes: np.ndarray
    sketches: np.ndarray


def search(
    nodes: DataFrame,
    measure: SimilarityMeasure,
    scratch: Scratch,
    *,
    order: Column,
    block_nodes: int,
) -> DataFrame:
    """Return one row for each node and tile in which that node has a candidate match.

    Neither ``order``, an expression over ``sketch``, nor ``block_nodes`` affects which pairs are
    compared.
    """
    spark = nodes.sparkSession
    folder = task_files.resolve_output_dir(spark, f"{scratch.folder}/blocks")
    bucket = F.explode(measure.buckets(nodes.sketch)).alias("bucket")
    members_df = nodes.select(bucket, "node", "sketch")
    ranked_df = _add_global_rank(
        members_df.withColumn("area", order), ["bucket", "area", "node"], scratch
    )
    blocks_df = ranked_df.selectExpr(
        f"int(rank DIV {block_nodes}) AS block", *members_df.columns
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped_blocks = blocks_df.repartitionById(num_partitions, "block").groupBy("block")
    num_blocks = grouped_blocks.applyInArrow(
        lambda table: _write(folder, table), "size long"
    ).count()
    block_ids_df = spark.range(
        num_blocks, numPartitions=max(min(num_blocks, num_partitions), 1)
    )
    return map_batches(
        block_ids_df,
        partial(_screen_blocks, folder, num_blocks, measure),
        CANDIDATE_SCHEMA,
    )


def _add_global_rank(df: DataFrame, order: list[str], scratch: Scratch) -> DataFrame:
    """Add a zero-based global ``rank`` column, broadcasting only one offset per partition."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    materialized_df = scratch.materialize(
        sorted_df.withColumn("place", F.monotonically_increasing_id())
    )
    indexed_df = materialized_df.selectExpr("*", f"place >> {_ROW_OFFSET_BITS} AS part")
    partition_sizes_df = indexed_df.groupBy("part").count()
    offsets_df = partition_sizes_df.selectExpr(
        "part", "sum(count) OVER (ORDER BY part) - count AS base"
    )
    return indexed_df.join(F.broadcast(offsets_df), "part").selectExpr(
        *df.columns, f"base + place - (part << {_ROW_OFFSET_BITS}) AS rank"
    )


def _write(folder: str, block: pa.Table) -> pa.Table:
    """Write a block with one record batch per bucket. Idempotent: a retry writes the same file."""
    batch = block.sort_by("node").combine_chunks().to_batches()[0]
    with task_files.created(_location(folder, batch["block"][0].as_py())) as stream:
        with pa.ipc.new_file(stream, batch.schema) as writer:
            for bucket in batch["bucket"].unique():
                writer.write(batch.filter(pc.equal(batch["bucket"], bucket)))
    return pa.table({"size": [len(batch)]})


def _read_block(folder: str, block_id: int) -> dict[int, _BucketMembers]:
    reader = pa.ipc.open_file(task_files.read_buffer(_location(folder, block_id)))
    return {
        batch["bucket"][0].as_py(): _BucketMembers(
            block_id,
            batch["node"].to_numpy(),
            flatten_binary_array(batch["sketch"])[0].reshape(len(batch), -1),
        )
        for batch in map(reader.get_batch, range(reader.num_record_batches))
    }


def _location(folder: str, block_id: int) -> str:
    return f"{folder}/{block_id:08d}.arrow"


def iter_paired_blocks(block_id: int, count: int) -> Iterator[int]:
    """Yield the ids of the blocks to compare with this one: itself and alternating other blocks.

    A pair is assigned to the lower id if the sum of the ids is even, and to the higher id otherwise.
    """
    return (
        other_id
        for other_id in range(count)
        if (block_id <= other_id) == ((block_id + other_id) % 2 == 0)
    )


def _screen_blocks(
    folder: str,
    count: int,
    measure: SimilarityMeasure,
    numbers: Iterator[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    for block_id in (
        block_id for batch in numbers for block_id in batch["id"].to_pylist()
    ):
        left_buckets = _read_block(folder, block_id)
        for other_id in iter_paired_blocks(block_id, count):
            right_buckets = _read_block(folder, other_id)
            for bucket in left_buckets.keys() & right_buckets.keys():
                yield from _screen_tile(
                    measure, bucket, left_buckets[bucket], right_buckets[bucket]
                )


def _screen_tile(
    measure: SimilarityMeasure, bucket: int, left: _BucketMembers, right: _BucketMembers
) -> Iterator[list[np.ndarray]]:
    candidate_mask = measure.screen(bucket, left.sketches, right.sketches)
    if left.block == right.block:
        np.fill_diagonal(candidate_mask, False)
        sides = [(left, candidate_mask.any(axis=1) | candidate_mask.any(axis=0))]
    else:
        sides = [
            (left, candidate_mask.any(axis=1)),
            (right, candidate_mask.any(axis=0)),
        ]
    tile_key = bucket, *sorted([left.block, right.block])
    for side, has_candidate in sides:
        if len(nodes := side.nodes[has_candidate]):
            yield [
                *(np.full(len(nodes), value) for value in (*tile_key, side.block)),
                nodes,
            ]
