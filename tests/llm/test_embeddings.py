import math
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fundlake.llm import queries, stored_blocks
from fundlake.llm.definitions import EMBEDDING_DUPLICATES_SQL
from fundlake.llm.embeddings import (
    CosineSimilarity,
    near_duplicates,
    compute_row_upper_bounds,
    compute_pairwise_upper_bounds,
)
from fundlake.operators.frames import from_rows
from tests.llm.corpora import (
    sort_rows,
    run_duckdb_query,
    min_component_ids,
    setting,
    with_conflicting_columns,
)


def make_clustered_vectors(count, dimensions):
    """Generate vectors in three clusters with within-cluster cosine similarity around 0.9."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(3, dimensions))[np.arange(count) % 3]
    return centroids + rng.normal(size=(count, dimensions)) * rng.uniform(
        0.2, 0.6, (count, 1)
    )


def make_vectors_df(spark, rows):
    return from_rows(spark, rows, "vec_id long, embedding array<double>").repartition(3)


@pytest.mark.parametrize("block_vectors", [2048, 40])
def test_near_duplicates_match_brute_force_across_block_sizes(spark, block_vectors):
    vectors = make_clustered_vectors(400, 24)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(400, dtype=bool)
    component_ids = min_component_ids(list(range(400)), np.argwhere(adjacency))
    expected = [
        (i, int(adjacency[i].sum()), component_ids[i], i == component_ids[i])
        for i in range(400)
    ]
    df = make_vectors_df(spark, enumerate(vectors.tolist()))
    assert sort_rows(
        near_duplicates(df, CosineSimilarity(0.9, block_vectors)).collect()
    ) == sort_rows(expected)


def test_blocks_can_span_partitions_and_vector_dimensions(spark):
    rows = [(i, [1.0] * (2 + i % 3) + [i / 1000]) for i in range(90)]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        actual = near_duplicates(
            make_vectors_df(spark, rows), CosineSimilarity(block_vectors=17)
        ).collect()
    assert sort_rows(actual) == sort_rows((i, 29, i % 3, i < 3) for i in range(90))


@pytest.mark.parametrize("count", [1, 2, 7, 8])
def test_block_pairing_covers_each_pair_once_with_balanced_load(count):
    paired_blocks = [
        list(stored_blocks.iter_paired_blocks(block, count)) for block in range(count)
    ]
    pairs = sorted(
        tuple(sorted([block, other]))
        for block in range(count)
        for other in paired_blocks[block]
    )
    assert pairs == list(combinations_with_replacement(range(count), 2))
    assert max(map(len, paired_blocks)) - min(map(len, paired_blocks)) <= 1


def test_embedding_duplicates_query_matches_reference_sql(spark, tmp_path):
    rows = [
        *make_clustered_vectors(120, 16).tolist(),
        None,
        [0.0] * 16,
        [math.nan] * 16,
        [1.0, None],
        [2.0],
    ]
    embeddings = pa.array(rows, pa.list_(pa.float32()))
    table = pa.table({"vec_id": range(len(rows)), "embedding": embeddings})
    pq.write_table(table, tmp_path / "embeddings.parquet")
    expected = run_duckdb_query(EMBEDDING_DUPLICATES_SQL, str(tmp_path), "embeddings")
    assert (
        sort_rows(queries.embedding_duplicates(spark, str(tmp_path)).collect())
        == expected
    )


@pytest.mark.parametrize("dimensions", [2, 64, 1500])
def test_cosine_upper_bounds_are_valid_and_usually_tight(dimensions):
    vectors = make_clustered_vectors(200, dimensions)
    vectors[::10, 0] *= 30
    sketches, _ = CosineSimilarity().sketch(pa.array(vectors.tolist()))
    codes = np.array([list(sketch) for sketch in sketches.to_pylist()], np.uint8)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    slack = compute_pairwise_upper_bounds(codes, codes) - unit_vectors @ unit_vectors.T
    assert slack.min() > -1e-6
    assert np.median(slack) < 0.02
    row_slack = compute_row_upper_bounds(codes[:150], codes[150:]) - (
        unit_vectors[:150] @ unit_vectors[150:].T
    ).max(axis=1)
    assert -1e-6 < row_slack.min() and np.median(row_slack) < 0.1


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors * 2, 10),
        (3, [1e300, 1e300]),
        (2, [1e-320, 1e-320]),
    ]
    rows += [(None, [1.0, 1.0]), (4, [1.0]), (5, [-1.0, -1.0]), (5, [-1.0, -1.0])]
    actual = near_duplicates(
        with_conflicting_columns(make_vectors_df(spark, rows), "kept", "n_links")
    ).collect()
    assert sort_rows(actual) == sort_rows(
        [
            *((vec_id, 0, vec_id, True) for vec_id in (4, *range(10, 22))),
            *((vec_id, 2, 2, vec_id == 2) for vec_id in (2, 3, None)),
            *[(5, 1, 5, True)] * 2,
        ]
    )


def test_empty_input_returns_no_components(spark):
    assert near_duplicates(make_vectors_df(spark, [])).collect() == []
