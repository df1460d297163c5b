"""Test the physical plan properties that the jobs rely on to scale."""

import re
from datetime import date

import pytest

from fundlake.analytics.ownership import find_overlapping_claims
from fundlake.jobs import JOBS
from fundlake.operators.joins import NUM_SALTS, adaptive_join, salted_join
from fundlake.plans.lineage import GOLD, get_layer_models
from fundlake.plans.warehouse import open_models
from fundlake.sources.raw import RawTables

LAZY_JOBS = [
    "carried_daily_prices",
    "daily_trailing_yield",
    "ex_date_price_drop",
    "fund_internal_return",
    "point_in_time_price_to_book",
    "quote_ownership",
    "segment_return_index",
    "unexplained_price_jumps",
]


@pytest.fixture
def static_session(spark):
    """Return a session with AQE disabled, so physical plans are final before execution."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    return session


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", [*get_layer_models(GOLD), *LAZY_JOBS])
def test_quotes_are_parsed_once_and_all_joins_have_keys(
    static_session, plan_of, messy_dir, name
):
    if name in LAZY_JOBS:
        plan = plan_of(JOBS[name](static_session, messy_dir))
    else:
        plan = plan_of(open_models(static_session, messy_dir)[name])
    assert plan.count("raw_quotes.parquet") <= 1
    assert plan.count("parseJson") == plan.count("FileScan") > 0
    assert not re.search("CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize("tables", ["messy_dir", "large_sample_dir"])
def test_quotes_are_partially_deduplicated_before_single_shuffle(
    static_session, plan_of, request, tables
):
    input_dir = request.getfixturevalue(tables)
    plan = plan_of(open_models(static_session, input_dir)["fact_daily_quotes"])
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)
    assert "ReadSchema: struct<payload:string>" in plan


def test_loaded_at_filter_is_pushed_down_to_scan(static_session, plan_of, messy_dir):
    recent_tables = RawTables(static_session, messy_dir).loaded(since=date(2024, 7, 1))
    assert "GreaterThanOrEqual(loaded_at" in plan_of(recent_tables["raw_quotes"])


def test_salt_replication_counts_towards_broadcast_threshold(static_session, plan_of):
    lookup_rows, bytes_per_row = 10_000, 8
    facts_df = static_session.range(10**9).selectExpr("id AS day", "id % 5 AS id")

    def get_plan(threshold):
        static_session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        return plan_of(
            salted_join(facts_df, static_session.range(lookup_rows), ["id"], "day")
        )

    assert "Broadcast" not in get_plan(lookup_rows * bytes_per_row * (NUM_SALTS - 1))
    assert "Broadcast" in get_plan(lookup_rows * bytes_per_row * NUM_SALTS * 2)


def test_adaptive_join_splits_skewed_partition_with_aggregated_lookup(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
    )
    facts_df = session.range(0, 100_000, 1, 8).selectExpr(
        "id", "if(id % 10 < 8, 0, id) AS key"
    )

    joined_df = adaptive_join(
        facts_df, facts_df.groupBy("key").count(), ["key"], "left"
    )

    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in plan_of(joined_df)


def test_conflicts_are_joined_by_block_with_fixed_partition_count(
    spark, plan_of, messy_dir
):
    plan = plan_of(JOBS["ticker_ownership_conflicts"](spark, messy_dir))
    assert len(re.findall(r"hashpartitioning\(.*block.*REPARTITION_BY_NUM", plan)) == 2
    assert not re.search(
        "parseJson|CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan
    )


def test_hot_ticker_conflicts_are_distributed_across_most_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    claims_df = session.range(1000).selectExpr(
        "'HOTT11' AS ticker",
        "string(id) AS cnpj",
        "700000 AS first_day",
        "700400 AS last_day",
    )
    by_partition = (
        find_overlapping_claims(claims_df)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
    )
    partition_sizes = [row["count"] for row in by_partition.count().collect()]
    assert sum(partition_sizes) == 1000 * 999 // 2
    assert (
        len(partition_sizes) > 56 and max(partition_sizes) < sum(partition_sizes) / 16
    )
