"""Test operators against brute-force results on small random datasets with a hot key and nulls."""

import random
import statistics
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundlake.operators import periods
from fundlake.operators.components import find_component_roots
from fundlake.operators.frames import from_rows
from fundlake.operators.joins import as_of_join, salted_join, tiled_join
from fundlake.operators.moments import mean_and_covariance
from fundlake.operators.neighbours import find_nearest_neighbours
from fundlake.operators.order_statistics import (
    compute_medians,
    with_position,
    with_rank,
)
from fundlake.operators.ranking import latest_per_key
from fundlake.operators.versions import build_scd2_history
from tests.support import assert_same_rows, collect_values

KEYS = ["hot", "hot", "hot", "a", "b", "c", None]


@pytest.fixture
def chance():
    return random.Random(7)


def test_latest_per_key_keeps_whole_row_and_ranks_nulls_lowest(spark):
    rows = [("a", None, 9), ("a", 1, None), (None, 1, 1), (None, 1, 2), (None, 1, 2)]
    df = from_rows(spark, rows, "key string, first int, second int")
    assert collect_values(latest_per_key(df, ["key"], ["first", "second"])) == [
        (None, 1, 2),
        ("a", 1, None),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_salted_join_matches_standard_join(spark, chance, how, null_safe):
    rows = [
        (chance.choice(KEYS), chance.choice([None, *range(40)])) for _ in range(200)
    ]
    facts_df = from_rows(spark, rows, "key string, value int")
    lookup_df = from_rows(
        spark, [("hot", 5), ("hot", 20), ("a", 0), (None, 0)], "key string, low int"
    )
    condition = f"key {'<=>' if null_safe else '='} other AND value >= low"
    expected_df = facts_df.join(
        lookup_df.withColumnRenamed("key", "other"), F.expr(condition), how
    )
    actual_df = salted_join(
        facts_df, lookup_df, ["key"], "value", how, "value >= low", null_safe=null_safe
    )
    assert_same_rows(actual_df, expected_df.drop("other"))


def test_tiled_join_matches_standard_join(spark):
    left_df = spark.range(200).selectExpr(
        "if(id < 150, 0, id % 7) AS key", "id div 2 AS one"
    )
    right_df = spark.range(90).selectExpr(
        "if(id < 40, 0, id % 11) AS key", "id AS other"
    )
    assert_same_rows(
        tiled_join(left_df, right_df, ["key"], tile_rows=8),
        left_df.join(right_df, "key"),
    )


def test_as_of_join_returns_latest_fact_even_if_value_is_null(spark, chance):
    def sample_key_dates(count):
        return {
            (chance.choice("abc"), date(2024, 1, 1) + timedelta(chance.randrange(30)))
            for _ in range(count)
        }

    facts = sorted(
        (*key_date, chance.choice([None, 1, 2, 3])) for key_date in sample_key_dates(20)
    )
    probes = sorted(sample_key_dates(60))
    joined_df = as_of_join(
        from_rows(spark, probes, "key string, date date"),
        from_rows(spark, facts, "key string, date date, value int"),
        ["key"],
    )
    assert collect_values(joined_df) == [
        (
            key,
            day,
            [None, *(fact[2] for fact in facts if fact[0] == key and fact[1] <= day)][
                -1
            ],
        )
        for key, day in probes
    ]


def test_block_join_matches_each_day_once_per_containing_period(spark, chance):
    days = [periods.OPEN_START, periods.OPEN_END, *range(2**19 - 20, 2**19 + 20)]
    intervals = {tuple(sorted(chance.choices(days, k=2))) for _ in range(80)}
    intervals.add((periods.OPEN_START, periods.OPEN_END))
    matched_df = periods.explode_period_blocks(
        from_rows(spark, intervals, "first_day int, last_day int")
    ).join(
        periods.explode_day_blocks(from_rows(spark, zip(days), "day int"), "day"),
        "block",
    )
    assert collect_values(matched_df, "first_day", "last_day", "day") == sorted(
        (start, end, day)
        for start, end in intervals
        for day in days
        if start <= day <= end
    )


def test_day_number_conversion_round_trips_min_and_max_dates(spark):
    bounds_df = from_rows(spark, [(date.min,), (date.max,)], "day date")
    assert collect_values(
        bounds_df, periods.from_day_number(periods.to_day_number("day"))
    ) == [(date.min,), (date.max,)]


def test_merges_overlapping_nested_and_adjacent_periods(spark):
    rows = [
        ("a", 1, 9),
        ("a", 2, 3),
        ("a", 10, 10),
        ("a", 12, 15),
        ("a", 12, 13),
        ("b", 5, 11),
    ]
    df = from_rows(spark, rows, "key string, first_day int, last_day int")
    merged_df = periods.merge_periods(df, ["key"])
    assert collect_values(merged_df) == [("a", 1, 10), ("a", 12, 15), ("b", 5, 11)]


def test_medians_and_ranks_are_exact(spark, chance):
    edge_values = [0.0, -1e300, 1e-30, *(1 + step * 1e-12 for step in range(9))]
    rows = [
        (chance.choice(KEYS), chance.choice([*edge_values, chance.gauss(0, 5)]))
        for _ in range(400)
    ]
    rows += [("one", 3.0), ("two", -1.0), ("two", 4.0)]
    groups = {
        key: [value for row_key, value in rows if row_key == key] for key, _ in rows
    }
    schema = "key string, value double"

    assert_same_rows(
        compute_medians(
            from_rows(spark, [*rows, ("a", None), ("none", None)], schema),
            ["key"],
            "value",
        ),
        [
            {
                "key": key,
                "value_count": len(values),
                "median": statistics.median(values),
            }
            for key, values in groups.items()
        ],
    )
    for key, value, rank in collect_values(
        with_rank(from_rows(spark, rows, schema), ["key"], "value")
    ):
        assert rank == 1 + sum(other > value for other in groups[key])


def test_scd2_history_merges_versions_across_hour_boundaries(spark, chance):
    start = datetime(2024, 3, 10)
    states = {
        (
            chance.choice("aab"),
            start + timedelta(minutes=chance.randrange(1800)),
        ): chance.choice([None, "x", "x", "x", "x", "y"])
        for _ in range(250)
    }
    rows = sorted((*key_timestamp, state) for key_timestamp, state in states.items())
    expected = []
    for key, history in groupby(rows, lambda row: row[0]):
        changes = [next(run) for _, run in groupby(history, lambda row: row[2])]
        for version, (change, next_change) in enumerate(
            pairwise([*changes, (None, None)]), start=1
        ):
            expected.append((key, version, change[2], change[1], next_change[1]))
    df = from_rows(spark, rows, "key string, seen timestamp_ntz, state string")
    assert collect_values(build_scd2_history(df, "key", "seen", ["state"])) == expected


def test_connected_components_of_chain_star_and_cycle_graphs(spark, chance):
    nodes = chance.sample(range(1000), 330)
    chain = nodes[:200]
    star = nodes[200:320]
    cycle = nodes[320:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(cycle * 2),
    ]
    roots_df = find_component_roots(from_rows(spark, edges, "node int, other int"))
    assert collect_values(roots_df) == sorted(
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
        if node != min(component)
    )


def test_mean_and_covariance(spark):
    points = np.random.default_rng(1).normal(size=(50, 3))
    df = from_rows(spark, points.tolist(), "x double, y double, z double")
    mean, covariance = mean_and_covariance(df, ["x", "y", "z"])
    assert np.allclose(mean, points.mean(axis=0))
    assert np.allclose(covariance, np.cov(points.T, bias=True))


def find_neighbours(spark, vectors, **kwargs):
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(index), vector) for index, vector in enumerate(vectors.tolist())]
    points_df = from_rows(spark, rows, "id string, vector array<double>")
    neighbours = find_nearest_neighbours(points_df, 5, **kwargs).toArrow().to_pandas()
    return vectors, neighbours.astype({"id": int, "neighbour": int})


def test_nearest_neighbour_recall_is_high_with_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(6000, 12))
    vectors[:2000] = vectors[0]
    vectors, neighbours = find_neighbours(spark, vectors, stretch=256)

    similarity = vectors @ vectors.T
    np.fill_diagonal(similarity, -np.inf)
    top_k_threshold = np.partition(similarity, -5)[:, -5]
    is_true_neighbour = neighbours.similarity >= top_k_threshold[neighbours.id] - 1e-9
    assert neighbours.groupby("id").neighbour.nunique().tolist() == [5] * len(vectors)
    assert np.allclose(
        neighbours.similarity, similarity[neighbours.id, neighbours.neighbour]
    )
    assert is_true_neighbour[neighbours.id >= 2000].mean() >= 0.9
    assert is_true_neighbour[neighbours.id < 2000].all()


@pytest.mark.parametrize("count", [0, 1, 4])
def test_nearest_neighbours_returns_all_pairs_for_fewer_than_k_vectors(spark, count):
    _, neighbours = find_neighbours(
        spark, np.random.default_rng(1).normal(size=(count, 12))
    )
    assert len(neighbours) == count * (count - 1)


def test_nearest_neighbours_breaks_ties_by_smallest_id(spark):
    _, neighbours = find_neighbours(spark, np.ones((10, 12)))
    assert neighbours[neighbours.id == 3].sort_values("place").neighbour.tolist() == [
        0,
        1,
        2,
        4,
        5,
    ]


def test_with_position_matches_row_number_across_ties_and_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(300).selectExpr(
        "id", "if(id < 200, 0, id % 5) AS key", "id % 3 AS value"
    )
    expected_df = df.selectExpr(
        "*",
        "count(*) OVER (PARTITION BY key) AS group_size",
        "row_number() OVER (PARTITION BY key ORDER BY value, id) - 1 AS position",
    )
    assert_same_rows(with_position(df, ["key"], ["value", "id"]), expected_df)
