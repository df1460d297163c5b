"""Data quality check definitions for each warehouse model."""

from fundlake.quality.checks import (
    Check,
    accepted,
    in_range,
    length,
    non_negative,
    not_null,
    ordered,
    matches_pattern,
    unique,
)

# Valid identifier formats and fund types.
IDENTIFIER_FORMATS = {"ticker": "[A-Z0-9]{4,8}", "cnpj": "[0-9]{14}"}
CNPJ_LENGTH = 14
FUND_TYPES = ("FII", "FIAGRO")


def _ticker_checks(column: str = "ticker") -> list[Check]:
    return [not_null(column), matches_pattern(column, IDENTIFIER_FORMATS["ticker"])]


def _key(column: str, by_hash: bool = False) -> list[Check]:
    return [not_null(column), unique(column, by_hash=by_hash)]


def _min_zero_checks(*columns: str) -> list[Check]:
    return [in_range(column, 0) for column in columns]


def _quarterly_checks(max_payout: float | None = None) -> list[Check]:
    return [
        *_ticker_checks(),
        not_null("quarter_start"),
        unique("cnpj", "quarter_start"),
        in_range("distributions_per_share", 0),
        in_range("distribution_to_ffo_ratio", 0, max_payout),
    ]


_CNPJ_FORMAT_CHECKS = [
    length("cnpj", CNPJ_LENGTH),
    matches_pattern("cnpj", IDENTIFIER_FORMATS["cnpj"]),
]
_CNPJ_CHECKS = [not_null("cnpj"), *_CNPJ_FORMAT_CHECKS]
_FUND_TYPE_CHECK = accepted("fund_type", *FUND_TYPES)

_QUOTE_CHECKS = [
    *_ticker_checks(),
    not_null("date"),
    unique("ticker", "date"),
    non_negative("close_price"),
    *_min_zero_checks("open_price", "high_price", "low_price", "close_price"),
    *_min_zero_checks("financial_volume", "trade_count"),
    ordered("high_price", "low_price"),
    ordered("high_price", "close_price"),
    ordered("close_price", "low_price"),
]

_YIELD_CHECKS = [
    *_key("distribution_key"),
    non_negative("adjusted_amount"),
    in_range("adjusted_amount", 0),
    in_range("distribution_yield", 0, 1),
]

_MONTHLY_CHECKS = [
    *_ticker_checks(),
    not_null("month_start"),
    unique("cnpj", "month_start"),
    *_min_zero_checks("shareholder_count", "price_to_book_ratio"),
]

CHECKS: dict[str, list[Check]] = {
    "stage_funds": [*_CNPJ_CHECKS, *_ticker_checks(), _FUND_TYPE_CHECK],
    "stage_quotes": _QUOTE_CHECKS,
    "stage_distributions": [
        *_CNPJ_FORMAT_CHECKS,
        *_ticker_checks(),
        not_null("base_date"),
        non_negative("amount"),
        in_range("amount", 0),
        ordered("payment_date", "base_date"),
    ],
    "stage_splits": [
        *_CNPJ_CHECKS,
        not_null("split_date"),
        non_negative("split_factor"),
        in_range("split_factor", 0, strictly=True),
    ],
    "stage_ticker_history": [*_CNPJ_CHECKS, *_ticker_checks()],
    "stage_monthly_reports": [
        *_CNPJ_FORMAT_CHECKS,
        *_ticker_checks(),
        not_null("month_start"),
        *_min_zero_checks("shareholder_count", "share_count"),
    ],
    "stage_quarterly_reports": [
        *_CNPJ_FORMAT_CHECKS,
        *_ticker_checks(),
        not_null("quarter_start"),
    ],
    "current_funds": [*_CNPJ_CHECKS, unique("cnpj"), *_ticker_checks()],
    "distribution_yields": [
        *_YIELD_CHECKS,
        non_negative("distribution_yield"),
        in_range("cumulative_split_factor", 0, strictly=True),
        in_range("base_close_price", 0),
    ],
    "monthly_metrics": _MONTHLY_CHECKS,
    "quarterly_ffo": _quarterly_checks(),
    "dim_funds": [*_CNPJ_CHECKS, *_ticker_checks(), unique("ticker"), _FUND_TYPE_CHECK],
    "fact_daily_quotes": [*_key("quote_key", by_hash=True), *_QUOTE_CHECKS],
    "fact_distributions": [*_YIELD_CHECKS, *_ticker_checks("current_ticker")],
    "fund_monthly_history": [*_key("monthly_history_key"), *_MONTHLY_CHECKS],
    "fund_quarterly_history": [
        *_key("quarterly_history_key"),
        *_quarterly_checks(max_payout=2),
    ],
    "fund_indicators": [
        *_ticker_checks(),
        unique("ticker"),
        non_negative("dividend_yield_12m"),
        non_negative("price_to_book_ratio"),
        *_min_zero_checks(
            "price_to_book_ratio", "latest_close_price", "shareholder_count"
        ),
    ],
}
