"""Test the data models against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from fundlake.plans.lineage import Models, ancestors, get_descendants, select
from tests.small_market import (
    ALPHA,
    BETA,
    SMALL_MARKET,
    filing,
    make_fund,
    make_notice,
    make_quote,
)
from tests.support import make_raw_frames, collect_values


@pytest.fixture
def models(spark):
    return Models(make_raw_frames(spark, **SMALL_MARKET))


def test_current_funds_keeps_latest_active_record(models):
    assert collect_values(models["current_funds"], "cnpj", "ticker", "fund_type") == [
        (ALPHA, "AAAA11", "FII"),
        (BETA, "BBBC11", "FIAGRO"),
    ]


def test_distributions_are_resolved_adjusted_and_priced(models):
    quote_date = date(2024, 3, 10)
    columns = ("doc_id", "cumulative_split_factor", "adjusted_amount", "quote_date")
    assert collect_values(
        models["fact_distributions"], *columns, "distribution_yield"
    ) == [
        ("a year before", 0.1, 0.1, None, None),
        ("above the price", 1, 150, quote_date, None),
        ("before any quote", 0.1, 0.1, None, None),
        ("fresher old ticker", 0.1, 0.2, quote_date, 0.002),
        ("on the split day", 0.1, 0.1, quote_date, 0.001),
    ]


def test_monthly_history_uses_only_quotes_from_same_month(models):
    columns = ("month_start", "quote_date", "close_price", "price_to_book_ratio")
    assert collect_values(models["fund_monthly_history"], *columns) == [
        (date(2024, 3, 1), date(2024, 3, 10), 100, 1.0),
        (date(2024, 4, 1), None, None, None),
        (date(2024, 6, 1), date(2024, 6, 28), 110, 2.0),
    ]


def test_missing_quarterly_net_worth_falls_back_to_last_month_of_quarter(models):
    metric_exprs = (
        "round(distributions_per_share, 9)",
        "round(distribution_to_ffo_ratio, 9)",
    )
    assert collect_values(
        models["fund_quarterly_history"], "quarter_start", "net_worth", *metric_exprs
    ) == [
        (date(2024, 1, 1), 1000, 0.3, 0.03),
        (date(2024, 4, 1), 900, 150.1, None),
        (date(2024, 7, 1), None, None, None),
    ]


def test_indicators_use_trailing_twelve_months_from_latest_quote(models):
    columns = ("ticker", "latest_close_price", "net_worth", "price_to_book_ratio")
    metric_exprs = (
        "round(distributions_per_share_12m, 9)",
        "round(dividend_yield_12m, 9)",
    )
    assert collect_values(models["fund_indicators"], *columns, *metric_exprs) == [
        ("AAAA11", 110, None, 2.0, 150.4, 1.367272727),
        ("BBBC11", None, None, None, None, None),
    ]


def test_funds_sharing_a_ticker_produce_one_row_with_summed_distributions(spark):
    raw = make_raw_frames(
        spark,
        raw_funds=[make_fund(BETA, "AAAA11"), make_fund(ALPHA, "AAAA11")],
        raw_quotes=[make_quote("AAAA11", "2024-06-28", None)],
        raw_distributions=[
            make_notice("a", "2024-01-05", 1),
            make_notice("b", "2024-06-28", 2, cnpj=BETA),
        ],
    )
    columns = ("cnpj", "distributions_per_share_12m", "dividend_yield_12m")
    assert collect_values(Models(raw)["fund_indicators"], *columns) == [
        (ALPHA, 3, None)
    ]


def test_high_and_low_are_independently_extended_to_cover_open_and_close(spark):
    quotes = [
        make_quote("AAAA11", "2024-01-02", 7, open=5, low=9),
        make_quote("AAAA11", "2024-01-03", None, high=1, low=2),
    ]
    staged_df = Models(make_raw_frames(spark, raw_quotes=quotes))["stage_quotes"]
    assert collect_values(staged_df, "day(date)", "high_price", "low_price") == [
        (2, 7, 5),
        (3, 1, 2),
    ]


def test_ffo_is_net_income_excluding_nonrecurring_items_at_full_precision(spark):
    statement = {
        "resultado_trimestral_liquido": {"financeiro": "100,0000000001"},
        "ativos_imobiliarios": {"tvm": {"ajuste_valor": {"financeiro": -20}}},
        "recursos_liquidez": {
            "resultado_venda_aplicacoes": {"financeiro": "0.0000000003"}
        },
    }
    report = filing(
        "2024-02-01", ffo=None, data={"demonstracoes_contabil_financ": statement}
    )
    models = Models(make_raw_frames(spark, raw_fii_quarterly_reports=[report]))
    assert collect_values(models["stage_quarterly_reports"], "ffo", "net_income") == [
        (Decimal("119.9999999998"), Decimal("100.0000000001"))
    ]


def test_filings_with_same_id_are_priced_independently(spark):
    raw = make_raw_frames(
        spark,
        raw_funds=[make_fund(ALPHA, "AAAA11"), make_fund(BETA, "BBBB11")],
        raw_quotes=[
            make_quote("AAAA11", "2024-01-30", 10),
            make_quote("BBBB11", "2024-01-31", 20),
        ],
        raw_fii_monthly_reports=[filing("2024-01-01", id=1)],
        raw_fiagro_monthly_reports=[filing("2024-01-01", cnpj=BETA, id=1)],
    )
    assert collect_values(
        Models(raw)["monthly_metrics"], "cnpj", "fund_type", "close_price"
    ) == [
        (ALPHA, "FII", 10),
        (BETA, "FIAGRO", 20),
    ]


def test_quarterly_history_does_not_depend_on_quotes(spark):
    raw = make_raw_frames(spark, **SMALL_MARKET)
    del raw["raw_quotes"]
    assert Models(raw)["fund_quarterly_history"].count() == 3


def test_model_selection_follows_lineage():
    assert ancestors("dim_funds") == {"current_funds", "stage_funds"}
    assert get_descendants("quarterly_ffo") == {"fund_quarterly_history"}
    assert select(["dim_funds"], upstream=True, downstream=True) == [
        "stage_funds",
        "current_funds",
        "dim_funds",
        "fund_indicators",
    ]
    with pytest.raises(ValueError, match="unknown model"):
        select(["dim_fund"])
