"""Monthly and quarterly fund histories, built from the latest filings after restatements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.numbers import ratio
from fundlake.functions.text import hash_key
from fundlake.models.funds import fund_tickers
from fundlake.models.prices import get_month_end_prices
from fundlake.operators.ranking import latest_per_key

MONTH_KEY = ["cnpj", "month_start"]
QUARTER_KEY = ["cnpj", "quarter_start"]

# Sort order for deduplication. When timestamps tie, a filing without an id takes precedence.
_FILING_VERSION = ("updated_at", "created_at", "report_id IS NULL", "report_id")
_MONTHLY_METRICS = (
    "net_worth",
    "shareholder_count",
    "share_count",
    "book_value_per_share",
)
MONTHLY_VERSION = (*_FILING_VERSION, *_MONTHLY_METRICS, "ticker", "fund_type")
QUARTERLY_VERSION = (*_FILING_VERSION, "ffo", "net_income", "net_worth", "ticker")


def latest_monthly_reports(reports: DataFrame) -> DataFrame:
    """Return the latest filing per fund and month. Filings without a cnpj count as one fund."""
    return latest_per_key(reports, MONTH_KEY, MONTHLY_VERSION).drop(
        "created_at", "updated_at"
    )


def latest_quarterly_reports(reports: DataFrame) -> DataFrame:
    """Return the latest filing per fund and quarter. Filings without a cnpj count as one fund."""
    return latest_per_key(reports, QUARTER_KEY, QUARTERLY_VERSION)


def monthly_metrics(
    funds: DataFrame, reports: DataFrame, quotes: DataFrame, ticker_history: DataFrame
) -> DataFrame:
    """Enrich the latest monthly filings with the month-end price and price-to-book ratio.

    Prices are joined on fund and month, because report ids can be null or duplicated.
    """
    prices = get_month_end_prices(fund_tickers(funds, ticker_history), quotes)
    return (
        latest_monthly_reports(reports)
        .join(prices, MONTH_KEY, "left")
        .selectExpr(
            "report_id",
            "cnpj",
            "ticker",
            "fund_type",
            "month_start",
            *_MONTHLY_METRICS,
            "quote_date",
            "close_price",
            f"{ratio('close_price', 'book_value_per_share')} AS price_to_book_ratio",
        )
    )


def get_quarter_end_net_worth(months: DataFrame) -> DataFrame:
    """Return the latest non-null monthly net worth and its month, per fund and quarter."""
    return (
        months.where("net_worth IS NOT NULL")
        .groupBy("cnpj", F.expr("trunc(month_start, 'quarter') AS quarter_start"))
        .agg(
            F.expr("max(month_start) AS month_start"),
            F.expr("max_by(net_worth, month_start) AS monthly_net_worth"),
        )
    )


def fill_quarterly_net_worth(reports: DataFrame, months: DataFrame) -> DataFrame:
    """Return the latest quarterly filings, filling null net worth from the monthly filings."""
    return (
        latest_quarterly_reports(reports)
        .join(get_quarter_end_net_worth(months), QUARTER_KEY, "left")
        .withColumn("net_worth", F.expr("coalesce(net_worth, monthly_net_worth)"))
        .selectExpr(*reports.columns)
    )


def quarterly_ffo(
    reports: DataFrame, distributions: DataFrame, months: DataFrame
) -> DataFrame:
    """Join each quarter's results to the total distributions with a base date in that quarter.

    ``distribution_to_ffo_ratio`` divides a per-share amount by reported FFO, which is a fund total.
    ``analytics.payouts.compute_payout_ratios`` compares the two in the same units.
    """
    quarter = F.expr("trunc(base_date, 'quarter') AS quarter_start")
    quarterly_payments = distributions.groupBy("cnpj", quarter).agg(
        F.expr("sum(adjusted_amount) AS distributions_per_share")
    )
    return (
        fill_quarterly_net_worth(reports, months)
        .join(quarterly_payments, QUARTER_KEY, "left")
        .selectExpr(
            "report_id",
            "cnpj",
            "ticker",
            "quarter_start",
            "ffo",
            "net_income",
            "net_worth",
            "distributions_per_share",
            f"{ratio('distributions_per_share', 'ffo')} AS distribution_to_ffo_ratio",
        )
    )


def fund_monthly_history(metrics: DataFrame) -> DataFrame:
    """Add a surrogate key to the monthly metrics. The key is null when cnpj is null."""
    return metrics.selectExpr(f"{hash_key(*MONTH_KEY)} AS monthly_history_key", "*")


def fund_quarterly_history(results: DataFrame) -> DataFrame:
    """Add a surrogate key to the quarterly results. The key is null when cnpj is null."""
    return results.selectExpr(f"{hash_key(*QUARTER_KEY)} AS quarterly_history_key", "*")
