"""From quotes, which are per ticker, to prices, which are per fund.

One rule picks among a fund's tickers everywhere: the current ticker, however stale its quote, then
the latest date, then the smallest ticker.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.text import hash_key
from fundlake.models.splits import adjust_for_splits, with_split_factor
from fundlake.operators.joins import as_of_join, salted_join


def fact_daily_quotes(quotes: DataFrame) -> DataFrame:
    """The staged quotes under a surrogate key. Prices are not adjusted for splits."""
    return quotes.selectExpr(f"{hash_key('ticker', 'date')} AS quote_key", "*")


def closes(quotes: DataFrame) -> DataFrame:
    """The quotes that can price a fund: those with a close, be it zero or negative."""
    return quotes.where("close_price IS NOT NULL").selectExpr(
        "ticker", "date", "date AS quote_date", "close_price"
    )


def select_preferred_quote(
    candidates: DataFrame, period: str, *columns: str
) -> DataFrame:
    """The ``columns`` of the best candidate quote of each fund and ``period``."""
    rank = (
        "ticker_priority AS priority, -unix_date(quote_date) AS age, ticker AS symbol"
    )
    return (
        candidates.groupBy("cnpj", period)
        .agg(F.expr(f"min(struct({rank}, {', '.join(columns)})) AS best"))
        .selectExpr("cnpj", period, *(f"best.{column}" for column in columns))
    )


def get_prices_as_of(
    fund_days: DataFrame, tickers: DataFrame, quotes: DataFrame
) -> DataFrame:
    """The last known close for each ``cnpj`` and ``date`` in ``fund_days`` that has one.

    Each ticker and day is looked up once, however many funds or events ask for it, and the quotes
    are shuffled once.
    """
    wanted = salted_join(fund_days.distinct(), tickers, ["cnpj"], spread_by="date")
    probes = wanted.select("ticker", "date").distinct()
    found = as_of_join(probes, closes(quotes), ["ticker"]).where(
        "quote_date IS NOT NULL"
    )
    candidates = wanted.join(found, ["ticker", "date"])
    return select_preferred_quote(candidates, "date", "quote_date", "close_price")


def month_end_closes(quotes: DataFrame) -> DataFrame:
    """Each ticker's last close within each calendar month."""
    return (
        closes(quotes)
        .groupBy("ticker", F.expr("trunc(date, 'month') AS month_start"))
        .agg(
            F.expr("max(date) AS date"),
            F.expr("max_by(close_price, quote_date) AS close_price"),
        )
    )


def get_month_end_prices(tickers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Each fund's last close within each calendar month."""
    month_ends = month_end_closes(quotes).withColumnRenamed("date", "quote_date")
    candidates = salted_join(month_ends, tickers, ["ticker"], spread_by="month_start")
    return select_preferred_quote(
        candidates, "month_start", "quote_date", "close_price"
    )


def daily_prices(
    listings: DataFrame, quotes: DataFrame, splits: DataFrame
) -> DataFrame:
    """One split-adjusted price per current fund and day with a positive close, across renames."""
    traded = quotes.where("close_price > 0").selectExpr(
        "ticker", "date", "date AS quote_date", "close_price", "financial_volume"
    )
    candidates = salted_join(traded, listings, ["ticker"], spread_by="date")
    chosen = select_preferred_quote(
        candidates, "date", "ticker", "close_price", "financial_volume"
    )
    return with_split_factor(chosen, splits, "date", spread_by="date").selectExpr(
        "*", f"{adjust_for_splits('close_price')} AS adjusted_close"
    )
