import json

import pytest

from fundlake.operators.frames import from_rows
from fundlake.operators.repeats import find_duplicate_candidates
from fundlake.plans.lineage import LAYERS, Models, get_layer_models
from fundlake.quality import checks, suite
from fundlake.quality.declared import CHECKS
from tests.small_market import SMALL_MARKET
from tests.support import make_raw_frames, collect_values

SCHEMA = "id int, code string, low int, high int"
ROWS = [
    (1, "AB", 0, 2),
    (2, "AB", -1, 3),
    (3, "AB\n", 1, 1),
    (4, None, None, None),
    (5, None, None, 0),
    (6, "CD", 2, 1),
]

FAILING_IDS = [
    (checks.not_null("code"), [4, 5]),
    (checks.accepted("code", "AB", "it's"), [3, 6]),
    (checks.matches_pattern("code", r"\w+"), [3]),
    (checks.length("code", 2), [3]),
    (checks.non_negative("low"), [2]),
    (checks.in_range("high", 0, 2), [2]),
    (checks.in_range("low", 0, strictly=True), [1, 2]),
    (checks.ordered("high", "low"), [6]),
    (checks.ordered("id", "high", strictly=True), [1, 2]),
    (checks.not_null("low").where("high IS NOT NULL"), [5]),
]
UNIQUENESS_CHECKS = [
    checks.unique("code"),
    checks.unique("low"),
    checks.unique("code", "low"),
]
ALL_CHECKS = [check for check, _ in FAILING_IDS] + UNIQUENESS_CHECKS


@pytest.fixture
def frame(spark):
    return from_rows(spark, ROWS, SCHEMA)


@pytest.mark.parametrize(("check", "ids"), FAILING_IDS)
def test_failing_rows(frame, check, ids):
    assert collect_values(checks.get_failing_rows(frame, check), "id") == list(zip(ids))


def test_nulls_count_as_duplicates_only_in_composite_keys(frame):
    duplicates = [
        collect_values(checks.get_failing_rows(frame, check))
        for check in UNIQUENESS_CHECKS
    ]
    assert duplicates == [[("AB", 2)], [], [(None, None, 2)]]


@pytest.mark.parametrize("plain", UNIQUENESS_CHECKS)
def test_hash_based_uniqueness_finds_same_duplicates(frame, plain):
    duplicates_df = checks.get_failing_rows(
        frame, checks.unique(*plain.columns, by_hash=True)
    )
    assert collect_values(duplicates_df) == collect_values(
        checks.get_failing_rows(frame, plain)
    )


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    keys_df = from_rows(spark, [(7, None), (None, 7)], "low int, high int")
    assert find_duplicate_candidates(keys_df).count() == 2
    assert checks.get_failing_rows(
        keys_df, checks.unique("low", "high", by_hash=True)
    ).isEmpty()


@pytest.mark.parametrize(("bitmap_words", "passing"), [(1 << 20, 2000), (1, 5000)])
def test_saturated_bitmap_adds_false_positives_but_no_false_negatives(
    spark, bitmap_words, passing
):
    candidates_df = find_duplicate_candidates(
        spark.range(4000).union(spark.range(1000)), bitmap_words
    )
    assert collect_values(candidates_df, "count_if(id < 1000)", "count(*)") == [
        (2000, passing)
    ]


def test_failure_counts_and_records_match_failing_rows(frame):
    failure_counts = [len(ids) for _, ids in FAILING_IDS] + [1, 0, 1]
    expected = sorted(
        (check.name, check.subject, count)
        for check, count in zip(ALL_CHECKS, failure_counts, strict=True)
    )
    failures_df = checks.get_failure_records(frame, ALL_CHECKS)
    assert collect_values(checks.count_failures(frame, ALL_CHECKS)) == expected
    assert collect_values(failures_df.groupBy("check_name", "subject").count()) == [
        result for result in expected if result[2]
    ]
    record_json = failures_df.where("check_name = 'non_negative'").first().record
    assert json.loads(record_json) == {"id": 2, "code": "AB", "low": -1, "high": 3}


def test_empty_table_passes_all_checks(frame):
    counts_df = checks.count_failures(frame.where("false"), ALL_CHECKS)
    assert collect_values(counts_df, "failures") == [(0,)] * len(ALL_CHECKS)


def test_splits_valid_and_invalid_rows_with_failure_reasons(frame):
    selected_checks = [
        checks.non_negative("low"),
        checks.in_range("high", 0, 2),
        checks.unique("code"),
    ]
    valid_df, invalid_df = checks.split_by_checks(frame, selected_checks)
    assert collect_values(valid_df, "id") == list(zip([1, 3, 4, 5, 6]))
    assert collect_values(invalid_df, "id", "inline(failed_checks)") == [
        (2, "non_negative", "low"),
        (2, "range", "high"),
    ]
    assert invalid_df.count() == 1
    assert checks.split_by_checks(frame, UNIQUENESS_CHECKS)[1].isEmpty()


def test_declared_check_count_per_layer():
    counts = [
        sum(len(CHECKS[model]) for model in get_layer_models(layer)) for layer in LAYERS
    ]
    assert counts == [51, 26, 54]


def test_denylist_matches_whole_tokens_in_column_names(spark):
    expected = {
        "valor_cota": True,
        "x_DATA": True,
        "cotas": True,
        "database": False,
        "": False,
    }
    flagged_df = suite.with_denied_flag(
        from_rows(spark, zip(expected), "column_name string")
    )
    assert dict(collect_values(flagged_df)) == expected


def test_detects_quarterly_net_worth_not_filled_from_monthly_report(spark):
    models = Models(make_raw_frames(spark, **SMALL_MARKET))
    monthly_df = models["monthly_reports"]
    assert (
        suite.check_net_worth_filled(models["quarterly_reports"], monthly_df)
        .first()
        .failures
        == 1
    )
    assert (
        suite.check_net_worth_filled(models["quarterly_ffo"], monthly_df)
        .first()
        .failures
        == 0
    )
