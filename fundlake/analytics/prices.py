"""Price series for charts, valuations and backtests.

Windows here run over at most one row per fund and day, so the date range bounds partition size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.numbers import ratio
from fundlake.models.prices import closes, select_preferred_quote
from fundlake.models.reports import MONTHLY_VERSION
from fundlake.operators.joins import as_of_join, salted_join
from fundlake.operators.ranking import as_struct
from fundlake.plans.warehouse import open_models

BAR_GRAINS = ("week", "month", "quarter")

_FUND_DATE_WINDOW = "PARTITION BY cnpj ORDER BY date"


def forward_fill_prices(listings: DataFrame, quotes: DataFrame) -> DataFrame:
    """Forward-fill each fund's price over all market days since its first quote, with staleness.

    Each price is exploded over the market days until the next price, so no extra rows are generated.
    """
    # One narrow row per date, so the global sort and the broadcast both stay small.
    market_days = F.broadcast(
        quotes.select("date")
        .distinct()
        .selectExpr(
            "date",
            "row_number() OVER (ORDER BY date) AS position",
            "int(count(*) OVER ()) AS days",
        )
    )
    candidates = salted_join(closes(quotes), listings, ["ticker"], spread_by="date")
    preferred_quotes = select_preferred_quote(
        candidates, "date", "ticker_priority", "ticker", "close_price"
    )
    return (
        preferred_quotes.selectExpr(
            "*", f"min(ticker_priority) OVER ({_FUND_DATE_WINDOW}) AS best_priority"
        )
        .where("ticker_priority = best_priority")
        .join(market_days, "date")
        .selectExpr(
            "*",
            f"coalesce(lead(position) OVER ({_FUND_DATE_WINDOW}) - 1, days) AS last_position",
        )
        .selectExpr(
            "cnpj",
            "ticker",
            "date AS quote_date",
            "close_price",
            "explode(sequence(position, last_position)) AS position",
        )
        .join(market_days, "position")
        .selectExpr(
            "cnpj",
            "date",
            "ticker",
            "quote_date",
            "close_price",
            "datediff(date, quote_date) AS days_stale",
        )
    )


def compute_point_in_time_price_to_book(
    prices: DataFrame, filings: DataFrame
) -> DataFrame:
    """Compute daily price-to-book from the latest reporting month loaded before each day began.

    ``filings`` are the staged monthly reports with their ``loaded_at`` timestamps.
    """
    book_values = (
        filings.where("cnpj IS NOT NULL")
        .groupBy(
            "cnpj",
            F.expr("greatest(date_add(date(loaded_at), 1), month_start) AS date"),
        )
        .agg(F.expr(f"max({as_struct('month_start', *MONTHLY_VERSION)}) AS arrived"))
        .selectExpr("cnpj", "date", f"max(arrived) OVER ({_FUND_DATE_WINDOW}) AS best")
        .selectExpr("cnpj", "date", "best.month_start", "best.book_value_per_share")
    )
    daily_prices = prices.select("cnpj", "date", "close_price")
    return as_of_join(daily_prices, book_values, ["cnpj"]).selectExpr(
        "*", f"{ratio('close_price', 'book_value_per_share')} AS price_to_book_ratio"
    )


def build_ohlc_bars(quotes: DataFrame) -> DataFrame:
    """Build OHLC bars with trading totals per ticker and calendar week, month and quarter."""
    periods = ", ".join(f"'{grain}', trunc(date, '{grain}')" for grain in BAR_GRAINS)
    return (
        quotes.selectExpr(
            "*", f"stack({len(BAR_GRAINS)}, {periods}) AS (grain, period_start)"
        )
        .groupBy("ticker", "grain", "period_start")
        .agg(
            F.expr("min_by(open_price, nvl2(open_price, date, NULL)) AS open_price"),
            F.expr("max(high_price) AS high_price"),
            F.expr("min(low_price) AS low_price"),
            F.expr("max_by(close_price, nvl2(close_price, date, NULL)) AS close_price"),
            F.expr("try_sum(financial_volume) AS financial_volume"),
            F.expr("try_sum(trade_count) AS trade_count"),
            F.expr("count(*) AS quote_days"),
        )
    )


def fund_daily_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Combine each fund's tickers into a single split-adjusted price series.

    Most other analyses use this series as input.
    """
    return open_models(spark, source_dir)["daily_prices"]


def carried_daily_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forward-fill prices on days when a fund did not trade, and report their staleness in days.

    Portfolios need a valuation on every market day, but many funds trade infrequently.
    """
    models = open_models(spark, source_dir)
    return forward_fill_prices(models["listings"], models["closing_quotes"])


def point_in_time_price_to_book(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return price-to-book using the book value available at the start of each trading day.

    This prevents look-ahead bias in backtests from later filings or restatements.
    """
    models = open_models(spark, source_dir)
    return compute_point_in_time_price_to_book(
        models["daily_prices"], models["monthly_arrivals"]
    )


def price_bars(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate each ticker's quotes into weekly, monthly and quarterly OHLC bars."""
    return build_ohlc_bars(open_models(spark, source_dir)["stage_quotes"])
