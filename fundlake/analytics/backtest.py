"""Backtests of the dashboard's dividend yield and valuation screens."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.analytics.payouts import compute_trailing_yields
from fundlake.analytics.prices import compute_point_in_time_price_to_book
from fundlake.analytics.returns import compute_total_returns
from fundlake.operators.frames import union_all
from fundlake.operators.order_statistics import with_position
from fundlake.plans.warehouse import open_models
from fundlake.storage.scratch import materialize

NUM_PORTFOLIOS = 5


def get_month_end_quotes(quotes: DataFrame) -> DataFrame:
    """Return the latest quote with a positive close for each ticker and month.

    A fund's last trading day of a month is also the last for every ticker that could price it on
    that day, so this subset yields the same month-end prices as the full quote history.
    """
    value_cols = ("close_price", "financial_volume")
    latest_aggs = (
        F.expr(f"max_by({column}, date) AS {column}") for column in value_cols
    )
    return (
        quotes.where("close_price > 0")
        .groupBy("ticker", F.expr("trunc(date, 'month')"))
        .agg(F.expr("max(date) AS last_date"), *latest_aggs)
        .selectExpr("ticker", "last_date AS date", *value_cols)
    )


def month_end_indicators(
    prices: DataFrame, distributions: DataFrame, filings: DataFrame
) -> DataFrame:
    """Compute indicator values on each fund's last trading day of every month, in long format."""
    month_end_prices = (
        prices.groupBy("cnpj", F.expr("trunc(date, 'month')"))
        .agg(F.expr("max(struct(date, close_price, adjusted_close)) AS last"))
        .select("cnpj", "last.*")
    )
    indicators = {
        "dividend_yield_12m": compute_trailing_yields(month_end_prices, distributions),
        "price_to_book_ratio": compute_point_in_time_price_to_book(
            month_end_prices, filings
        ),
    }
    return union_all(
        df.selectExpr(f"'{name}' AS indicator", "cnpj", "date", f"{name} AS value")
        for name, df in indicators.items()
    )


def assign_portfolios(
    indicators: DataFrame, num_portfolios: int = NUM_PORTFOLIOS
) -> DataFrame:
    """Assign funds with a positive value to next month's quantile portfolios, lowest first."""
    signals = indicators.where("value > 0").selectExpr(
        "indicator",
        "cnpj",
        "add_months(trunc(date, 'month'), 1) AS month_start",
        # Round so that the ranking doesn't depend on floating-point summation order.
        "round(value, 9) AS value",
    )
    fund_window = "PARTITION BY indicator, cnpj ORDER BY month_start"
    previous_assignment = f"lag(struct(month_start, portfolio)) OVER ({fund_window})"
    return (
        with_position(signals, ["indicator", "month_start"], ["value", "cnpj"])
        .selectExpr(
            "*", f"int(1 + {num_portfolios} * position div group_size) AS portfolio"
        )
        .selectExpr(
            "indicator",
            "portfolio",
            "month_start",
            "cnpj",
            f"{previous_assignment} AS before",
        )
        .selectExpr(
            "* EXCEPT (before)",
            "before IS DISTINCT FROM (add_months(month_start, -1), portfolio) AS is_entrant",
        )
    )


def compute_portfolio_returns(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute monthly size, turnover and growth per portfolio, excluding irregular returns."""
    regular_returns = returns.where("is_regular").select(
        "cnpj", "month_start", "total_growth"
    )
    portfolio_window = Window.partitionBy("indicator", "portfolio").orderBy(
        "month_start"
    )
    return (
        members.join(regular_returns, ["cnpj", "month_start"], "left")
        .groupBy("indicator", "portfolio", "month_start")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("count_if(is_entrant) AS entrants"),
            F.expr("count(total_growth) AS priced_members"),
            F.expr("avg(total_growth) AS mean_growth"),
        )
        .withColumn(
            "cumulative_growth",
            F.product(F.expr("nvl(mean_growth, 1)")).over(portfolio_window),
        )
    )


def indicator_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backtest yield and price-to-book quintile portfolios, rebalanced monthly.

    Portfolios are formed at the previous month end from point-in-time data.
    """
    models = open_models(spark, source_dir)
    models["closing_quotes"] = get_month_end_quotes(models["closing_quotes"])
    models.share("daily_prices", "adjusted_distributions")
    indicators = month_end_indicators(
        models["daily_prices"],
        models["adjusted_distributions"],
        models["monthly_arrivals"],
    )
    return compute_portfolio_returns(
        assign_portfolios(materialize(indicators)), compute_total_returns(models)
    )
