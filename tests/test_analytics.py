"""Edge case tests for the analytics and audits, with hand-calculated expected results."""

import json
from datetime import date, timedelta

import pytest

from fundlake.analytics import ownership, payouts, returns, risk
from fundlake.operators.frames import from_rows
from fundlake.plans.lineage import Models
from fundlake.quality.profiling import profile_key_paths
from tests.small_market import ALPHA, make_fund, make_notice, make_quote
from tests.support import make_raw_frame, make_raw_frames, collect_values


def create_prices_df(spark, closes: dict[str, float]):
    rows = [
        (ALPHA, date.fromisoformat(day), float(close)) for day, close in closes.items()
    ]
    return from_rows(spark, rows, "cnpj string, date date, adjusted_close double")


def create_payments_df(spark, *payments: tuple[str, float]):
    rows = [
        (str(index), ALPHA, date.fromisoformat(day), None, float(amount))
        for index, (day, amount) in enumerate(payments)
    ]
    date_fields = "base_date date, payment_date date"
    schema = (
        f"distribution_key string, cnpj string, {date_fields}, adjusted_amount double"
    )
    return from_rows(spark, rows, schema)


def test_month_end_payment_counts_as_next_month_income(spark):
    prices_df = create_prices_df(
        spark, {"2024-01-31": 100, "2024-02-29": 99, "2024-04-30": 99}
    )
    payments_df = create_payments_df(spark, ("2024-01-31", 11), ("2024-04-30", 5))
    returns_df = returns.compute_monthly_returns(prices_df, payments_df)
    assert collect_values(
        returns_df, "month(month_start)", "income", "total_growth", "is_regular"
    ) == [
        (1, None, None, False),
        (2, 11, 1.1, True),
        (4, 0, 1, False),
    ]


def test_leap_day_payment_exits_trailing_window_without_precision_loss(spark):
    prices_df = create_prices_df(
        spark, {"2025-02-28": 10, "2025-03-01": 10, "2025-06-03": 10}
    )
    payments_df = create_payments_df(spark, ("2024-02-29", 1e20), ("2024-06-03", 0.1))
    yields_df = payouts.compute_trailing_yields(prices_df, payments_df)
    assert collect_values(
        yields_df, "month(date)", "payments_12m", "distributions_per_share_12m"
    ) == [
        (2, 2, 1e20),
        (3, 1, 0.1),
        (6, 0, None),
    ]


@pytest.mark.parametrize(("last_price", "growth"), [(110, 1.1), (1e7, None)])
def test_irr_discounts_every_cash_flow(spark, last_price, growth):
    prices_df = create_prices_df(spark, {"2021-01-01": 100, "2023-01-01": last_price})
    payments_df = create_payments_df(spark, ("2022-01-01", 10), ("2023-01-01", 9))
    irr_df = returns.compute_irr(prices_df, payments_df)
    assert collect_values(irr_df, "payments", "round(annual_growth, 12)") == [
        (1, growth)
    ]


def test_max_drawdown_uses_first_peak_and_first_trough(spark):
    closes = [90, 100, 100, 50, 60, 50, 100 - 1e-12, 120]
    closes_by_date = {
        f"2024-01-0{day}": close for day, close in enumerate(closes, start=1)
    }
    columns = (
        "day(peak_date)",
        "day(trough_date)",
        "trough_ratio",
        "day(recovery_date)",
    )
    assert collect_values(
        risk.compute_max_drawdowns(create_prices_df(spark, closes_by_date)), *columns
    ) == [(2, 4, 0.5, 7)]
    rising_prices_df = create_prices_df(spark, {"2024-01-01": 1, "2024-01-02": 2})
    assert collect_values(risk.compute_max_drawdowns(rising_prices_df), *columns) == [
        (1, 1, 1, None)
    ]


def test_masked_outlier_is_detected_in_second_iteration(spark):
    amounts = [1, 1.1, 0.9] * 8 + [1e6, 0.2]
    outliers_df = payouts.find_distribution_outliers(
        create_payments_df(spark, *(("2024-01-01", amount) for amount in amounts))
    )
    assert collect_values(
        outliers_df, "removed_in_round", "adjusted_amount", "direction"
    ) == [
        (1, 1e6, "high"),
        (2, 0.2, "low"),
    ]


@pytest.mark.parametrize(
    ("factors", "verdict"),
    [([0.1], "confirmed"), ([0.1, 0.1], "repeated"), ([10], "inverted")],
)
def test_only_misrecorded_splits_cause_price_jumps(spark, factors, verdict):
    raw_tables = make_raw_frames(
        spark,
        raw_funds=[make_fund(ALPHA, "AAAA11")],
        raw_quotes=[
            make_quote("AAAA11", "2024-03-01", 100),
            make_quote("AAAA11", "2024-03-04", 10),
        ],
        raw_splits=[
            {"cnpj": ALPHA, "split_date": "2024-03-01", "factor": factor}
            for factor in factors
        ],
        raw_distributions=[make_notice("a", "2024-03-01", 1)],
    )
    models = Models(raw_tables)
    prices_df = models["daily_prices"]
    splits_df = models["stage_splits"]
    expected_jumps = [] if verdict == "confirmed" else [(len(factors),)]
    yields_df = payouts.compute_split_adjusted_yields(
        models["distribution_yields"], splits_df
    )
    assert collect_values(risk.validate_splits(prices_df, splits_df), "verdict") == [
        (verdict,)
    ]
    assert (
        collect_values(risk.detect_price_jumps(prices_df, splits_df), "split_notices")
        == expected_jumps
    )
    assert collect_values(yields_df, "round(like_for_like_yield, 12)") == [(0.01,)]


def test_splits_between_same_quotes_are_validated_by_combined_factor(spark):
    factors = {"2024-03-04": 5, "2024-03-20": 0.5, "2024-04-01": 2}
    raw_tables = make_raw_frames(
        spark,
        raw_funds=[make_fund(ALPHA, "AAAA11")],
        raw_quotes=[
            make_quote("AAAA11", "2024-03-01", 100),
            make_quote("AAAA11", "2024-04-01", 255),
        ],
        raw_splits=[
            {"cnpj": ALPHA, "split_date": day, "factor": factors[day]}
            for day in factors
        ],
    )
    models = Models(raw_tables)
    validated_df = risk.validate_splits(models["daily_prices"], models["stage_splits"])
    columns = (
        "round(combined_factor, 9)",
        "quote_date_before",
        "quote_date_after",
        "verdict",
    )
    expected_combined = (2.5, date(2024, 3, 1), date(2024, 4, 1), "confirmed")
    assert collect_values(validated_df, "stated_factor", *columns) == [
        (0.5, *expected_combined),
        (2, None, None, None, "unpriced"),
        (5, *expected_combined),
    ]


def test_consecutive_ticker_owners_conflict_only_on_boundary_dates(spark):
    days = [date(2020, 1, 1) + timedelta(3 * i) for i in range(501)]
    history_df = from_rows(
        spark,
        [("AAAA11", f"{i:03d}", days[i], days[i + 1]) for i in range(500)],
        "ticker string, cnpj string, valid_from date, valid_to date",
    )
    assert collect_values(
        ownership.find_ticker_conflicts(ownership.get_ticker_claims(history_df))
    ) == [
        ("AAAA11", f"{i - 1:03d}", f"{i:03d}", days[i], days[i]) for i in range(1, 500)
    ]


def test_key_path_profiling_recurses_into_objects_but_not_arrays(spark):
    payload = {
        "": None,
        "list": [{"hidden": 1}],
        "empty": {},
        "text": "1",
        "Text": 1.5,
        "flag": True,
    }
    for _ in range(14):
        payload = {"a": payload}
    raw_df = make_raw_frame(
        spark, payload, json.dumps(payload, indent=2), {"a.a": {}}, "[1]"
    )
    profile_df = profile_key_paths(raw_df.selectExpr("'feed' AS source", "*"))
    leaf_types = {"": "null", "list": "array", "empty": "object"}
    leaf_types |= {"text": "string", "Text": "number", "flag": "boolean"}
    assert collect_values(profile_df, "path", "json_type", "occurrences") == sorted(
        [
            (".".join("a" * depth), "object", 3 if depth == 2 else 2)
            for depth in range(1, 15)
        ]
        + [("a." * 14 + key, json_type, 2) for key, json_type in leaf_types.items()]
    )
