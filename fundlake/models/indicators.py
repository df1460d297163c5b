"""Latest per-fund indicators for the dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.dates import in_trailing_months
from fundlake.functions.numbers import ratio_if_both_positive, ratio

_REPORT_COLUMNS = ("net_worth", "shareholder_count", "book_value_per_share")


def fund_indicators(
    funds: DataFrame, quotes: DataFrame, distributions: DataFrame, months: DataFrame
) -> DataFrame:
    """Enrich the fund dimension with the latest price, latest filing and trailing 12-month yield.

    The 12-month window ends at each ticker's latest quote, so it does not depend on the run date.
    The latest quote and filing are used even if their values are null.
    """
    latest_quotes = quotes.groupBy("ticker").agg(
        F.expr("max(date) AS latest_quote_date"),
        F.expr("max_by(close_price, date) AS latest_close_price"),
    )
    latest_reports = months.groupBy("cnpj").agg(
        F.expr("max(month_start) AS latest_month_start"),
        *(
            F.expr(f"max_by({column}, month_start) AS {column}")
            for column in _REPORT_COLUMNS
        ),
    )
    # Pre-aggregate so that each ticker contributes at most one row per day to the join.
    daily_payments = distributions.groupBy("current_ticker", "base_date").agg(
        F.expr("sum(adjusted_amount) AS paid")
    )
    in_window = in_trailing_months("base_date", "latest_quote_date", 12)
    ticker_metrics = (
        latest_quotes.join(
            daily_payments, F.expr(f"ticker = current_ticker AND {in_window}"), "left"
        )
        .groupBy(*latest_quotes.columns)
        .agg(F.expr("sum(paid) AS distributions_per_share_12m"))
    )
    price_to_book = ratio_if_both_positive("latest_close_price", "book_value_per_share")
    return (
        funds.join(ticker_metrics, "ticker", "left")
        .join(latest_reports, "cnpj", "left")
        .selectExpr(
            "cnpj",
            "ticker",
            "fund_name",
            "fund_type",
            "segment",
            "latest_quote_date",
            "latest_close_price",
            "latest_month_start",
            *_REPORT_COLUMNS,
            f"{price_to_book} AS price_to_book_ratio",
            "distributions_per_share_12m",
            f"{ratio('distributions_per_share_12m', 'latest_close_price')} AS dividend_yield_12m",
        )
    )
