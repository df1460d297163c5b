"""Cash distribution models: split-adjusted amounts and yields derived from notices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import ratio
from fundlake.functions.text import hash_key
from fundlake.models.funds import current_listings, fund_tickers
from fundlake.models.prices import get_prices_as_of
from fundlake.models.splits import adjust_for_splits, with_split_factor
from fundlake.operators.joins import adaptive_join, salted_join
from fundlake.operators.ranking import latest_per_key

# Deduplication key shared by all versions of a distribution. Null when cnpj is null.
DISTRIBUTION_KEY = hash_key(
    "cnpj",
    "base_date",
    "coalesce(distribution_type, '')",
    "coalesce(trading_code, '')",
    "coalesce(doc_id, distribution_id, '')",
)

# Sort order for deduplication. When timestamps tie, a notice without an id takes precedence.
NOTICE_VERSION = (
    "updated_at",
    "created_at",
    "distribution_id IS NULL",
    "distribution_id",
    "amount",
    "payment_date",
    "ticker",
    "doc_id",
    "distribution_type",
)

_NOTICE_COLUMNS = (
    "distribution_key",
    "distribution_id",
    "doc_id",
    "cnpj",
    "ticker",
    "current_ticker",
    "fund_type",
    "trading_code",
    "base_date",
    "payment_date",
    "amount",
)
RESOLVED_COLUMNS = (*_NOTICE_COLUMNS, "distribution_type")
YIELD_COLUMNS = (
    *_NOTICE_COLUMNS,
    "adjusted_amount",
    "cumulative_split_factor",
    "quote_date",
    "base_close_price",
    "distribution_yield",
    "distribution_type",
)


def deduplicate_notices(notices: DataFrame) -> DataFrame:
    """Add ``distribution_key`` and keep the latest notice per key, dropping rows without a cnpj."""
    keyed_notices = notices.where("cnpj IS NOT NULL").selectExpr(
        f"{DISTRIBUTION_KEY} AS distribution_key", "*"
    )
    return latest_per_key(keyed_notices, ["distribution_key"], NOTICE_VERSION)


def with_owning_fund(
    notices: DataFrame, listings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the fund's current ticker and type, matching ``trading_code`` to any of its tickers."""
    fund_lookup = listings.selectExpr(
        "cnpj", "ticker AS trading_code", "current_ticker", "fund_type"
    )
    return salted_join(
        notices, fund_lookup, ["cnpj", "trading_code"], "distribution_key", how
    )


def resolved_distributions(notices: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per distribution paid by a current fund on one of its own tickers."""
    return with_owning_fund(deduplicate_notices(notices), listings).selectExpr(
        *RESOLVED_COLUMNS
    )


def with_adjusted_amount(distributions: DataFrame, splits: DataFrame) -> DataFrame:
    """Add the split-adjusted amount and the cumulative split factor used to compute it."""
    return with_split_factor(
        distributions, splits, "base_date", "distribution_key"
    ).selectExpr("*", f"{adjust_for_splits('amount')} AS adjusted_amount")


def aggregate_daily_payments(distributions: DataFrame) -> DataFrame:
    """Count ``payments`` and sum the adjusted amounts as ``paid``, per fund and base date.

    This limits each fund to one row per day, however many distributions it has.
    """
    return distributions.groupBy("cnpj", "base_date").agg(
        F.expr("count(*) AS payments"), F.expr("sum(adjusted_amount) AS paid")
    )


def get_base_prices(
    notices: DataFrame, tickers: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Return each fund's last known price as of each base date in its notices."""
    base_dates = notices.selectExpr("cnpj", "base_date AS date")
    return get_prices_as_of(base_dates, tickers, quotes).withColumnsRenamed(
        {"date": "base_date", "close_price": "base_close_price"}
    )


def with_yield(distributions: DataFrame, prices: DataFrame) -> DataFrame:
    """Join split-adjusted distributions to the prices from ``get_base_prices`` and add the yield.

    An amount above the price is treated as a data error and gets a null yield.
    """
    yield_expr = f"""CASE WHEN adjusted_amount <= base_close_price
                               THEN {ratio("adjusted_amount", "base_close_price")} END"""
    with_prices = adaptive_join(distributions, prices, ["cnpj", "base_date"], "left")
    return with_prices.selectExpr("*", f"{yield_expr} AS distribution_yield")


def distribution_yields(
    funds: DataFrame,
    notices: DataFrame,
    splits: DataFrame,
    quotes: DataFrame,
    ticker_history: DataFrame,
) -> DataFrame:
    """Return each resolved distribution with its split-adjusted amount, base price and yield."""
    resolved = resolved_distributions(notices, current_listings(funds, ticker_history))
    # All versions of a notice share a fund and base date, so the price lookup needs no dedup first.
    prices = get_base_prices(notices, fund_tickers(funds, ticker_history), quotes)
    return with_yield(with_adjusted_amount(resolved, splits), prices).selectExpr(
        *YIELD_COLUMNS
    )


def fact_distributions(yields: DataFrame) -> DataFrame:
    """Build the distributions fact table, renaming the notice's ticker to ``original_ticker``."""
    return yields.selectExpr(*YIELD_COLUMNS).withColumnRenamed(
        "ticker", "original_ticker"
    )
