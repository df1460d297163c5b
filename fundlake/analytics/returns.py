"""Total return analytics: monthly returns, segment indices, market beta and IRR."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundlake.functions.numbers import TOLERANCE, quotient
from fundlake.models.distributions import aggregate_daily_payments
from fundlake.operators.joins import salted_join
from fundlake.plans.lineage import Models
from fundlake.plans.warehouse import open_models
from fundlake.storage.scratch import materialize

# A monthly growth factor outside this range is more likely a data error than a market move.
REGULAR_GROWTH_RANGE = (0.6, 1.7)

MIN_BETA_MONTHS = 12

# Search bounds for the internal rate of return (IRR), as annual growth factors.
GROWTH_BRACKET = (0.01, 100)
_BISECTION_ITERATIONS = 50
_DAYS_PER_YEAR = 365


def compute_monthly_returns(prices: DataFrame, distributions: DataFrame) -> DataFrame:
    """Compute each fund's total return between successive month-end prices, as a growth factor.

    Holders at the close of the base date receive the payment, so a distribution is attributed to
    the first month end after that date.
    """
    month_ends = prices.groupBy("cnpj", F.expr("trunc(date, 'month')")).agg(
        F.expr("max(date) AS end_date"),
        F.expr("max_by(adjusted_close, date) AS end_price"),
    )
    month_end_events = month_ends.selectExpr(
        "cnpj", "end_date AS day", "end_date", "end_price"
    )
    timeline = month_end_events.unionByName(
        aggregate_daily_payments(distributions).selectExpr(
            "cnpj", "date_add(base_date, 1) AS day", "paid"
        ),
        allowMissingColumns=True,
    )
    monthly_totals = (
        timeline.withColumn(
            "end_date",
            F.expr("min(end_date) OVER (PARTITION BY cnpj ORDER BY day DESC)"),
        )
        .where("end_date IS NOT NULL")
        .groupBy("cnpj", "end_date")
        .agg(
            F.expr("max(end_price) AS end_price"),
            F.expr("zeroifnull(sum(paid)) AS paid"),
        )
    )
    fund_window = Window.partitionBy("cnpj").orderBy("end_date")
    low, high = REGULAR_GROWTH_RANGE
    is_regular = f"""add_months(previous.month_start, 1) = month_start
                     AND total_growth BETWEEN {low} - {TOLERANCE} AND {high} + {TOLERANCE}"""
    return (
        monthly_totals.selectExpr("*", "trunc(end_date, 'month') AS month_start")
        .withColumn(
            "previous", F.lag(F.struct("month_start", "end_price")).over(fund_window)
        )
        .selectExpr(
            "*", f"{quotient('end_price + paid', 'previous.end_price')} AS total_growth"
        )
        .withColumn("growth_so_far", F.product("total_growth").over(fund_window))
        .selectExpr(
            "cnpj",
            "month_start",
            "end_date",
            "end_price",
            "if(previous IS NULL, NULL, paid) AS income",
            "total_growth",
            "coalesce(growth_so_far, 1D) AS cumulative_growth",
            f"({is_regular}) IS TRUE AS is_regular",
        )
    )


def compute_total_returns(models: Models) -> DataFrame:
    """Apply ``compute_monthly_returns`` to the prices and distributions in ``models``."""
    return compute_monthly_returns(
        models["daily_prices"], models["adjusted_distributions"]
    )


def build_segment_index(
    returns: DataFrame, monthly_reports: DataFrame, funds: DataFrame
) -> DataFrame:
    """Build a base-100 total return index per segment, weighted by prior-month net worth."""
    weights = monthly_reports.where("net_worth > 0").selectExpr(
        "cnpj",
        "add_months(month_start, 1) AS month_start",
        "double(net_worth) AS weight",
    )
    segment_window = Window.partitionBy("segment").orderBy("month_start")
    return (
        returns.where("is_regular")
        .join(funds.select("cnpj", "segment"), "cnpj")
        .join(weights, ["cnpj", "month_start"])
        .groupBy("segment", "month_start")
        .agg(
            F.expr("count(*) AS members"),
            F.expr("sum(weight * total_growth) / sum(weight) AS weighted_growth"),
        )
        .withColumn(
            "index_level", 100 * F.product("weighted_growth").over(segment_window)
        )
    )


def compute_market_betas(returns: DataFrame) -> DataFrame:
    """Compute each fund's beta and correlation to the equal-weighted market over regular months."""
    regular_returns = materialize(
        returns.where("is_regular").select("cnpj", "month_start", "total_growth")
    )
    market_returns = regular_returns.groupBy("month_start").agg(
        F.expr("avg(total_growth) AS market_growth")
    )
    correlation = quotient("covariance", "fund_spread * market_spread")
    # Market returns are safe to broadcast: one row per calendar month.
    return (
        regular_returns.join(F.broadcast(market_returns), "month_start")
        .groupBy("cnpj")
        .agg(
            F.expr("count(*) AS months"),
            F.expr("avg(total_growth) AS mean_growth"),
            F.expr("covar_samp(total_growth, market_growth) AS covariance"),
            F.expr("stddev_samp(total_growth) AS fund_spread"),
            F.expr("stddev_samp(market_growth) AS market_spread"),
        )
        .where(f"months >= {MIN_BETA_MONTHS}")
        .selectExpr(
            "cnpj",
            "months",
            "mean_growth",
            f"""CASE WHEN market_spread >= {TOLERANCE}
                     THEN {quotient("covariance", "market_spread * market_spread")} END AS beta""",
            f"""CASE WHEN least(fund_spread, market_spread) >= {TOLERANCE}
                     THEN greatest(-1D, least(1D, {correlation})) END AS correlation""",
        )
    )


def compute_irr(prices: DataFrame, distributions: DataFrame) -> DataFrame:
    """Compute each fund's buy-and-hold IRR from first to last quote, as an annual growth factor.

    Cash flows are summed per day before ``collect_list``, so the date range bounds the array size.
    Their present value decreases as the rate rises, so bisection finds the unique solution.
    """
    holdings = (
        prices.groupBy("cnpj")
        .agg(
            F.expr("min(date) AS first_date"),
            F.expr("max(date) AS last_date"),
            F.expr("min_by(adjusted_close, date) AS cost"),
            F.expr("max_by(adjusted_close, date) AS proceeds"),
        )
        .where(f"datediff(last_date, first_date) >= {_DAYS_PER_YEAR}")
    )
    in_holding_period = "base_date >= first_date AND base_date < last_date"
    distribution_flows = (
        salted_join(
            distributions,
            holdings,
            ["cnpj"],
            "distribution_key",
            "inner",
            in_holding_period,
        )
        .groupBy(
            "cnpj",
            F.expr("datediff(coalesce(payment_date, base_date), first_date) AS days"),
        )
        .agg(F.expr("count(*) AS payments"), F.expr("sum(adjusted_amount) AS cash"))
        .groupBy("cnpj")
        .agg(
            F.expr("sum(payments) AS payments"),
            F.expr(
                "sort_array(collect_list(if(cash > 0, struct(days, cash), NULL))) AS receipts"
            ),
        )
    )
    sale_flow = "struct(datediff(last_date, first_date) AS days, proceeds AS cash)"
    return (
        holdings.join(distribution_flows, "cnpj", "left")
        .selectExpr(
            "*", f"array_append(coalesce(receipts, array()), {sale_flow}) AS flows"
        )
        .selectExpr(
            "cnpj",
            "first_date",
            "last_date",
            "zeroifnull(payments) AS payments",
            f"{_irr_bisection_expr()} AS annual_growth",
        )
    )


def _irr_bisection_expr() -> str:
    """Build SQL that solves for IRR from ``flows`` and ``cost`` by bisection on log growth."""

    def present_value_expr(rate: str) -> str:
        discounted = f"flow.cash * exp(-({rate}) * flow.days / {_DAYS_PER_YEAR})"
        return f"aggregate(flows, 0D, (total, flow) -> total + {discounted})"

    low, high = (f"{math.log(growth)}D" for growth in GROWTH_BRACKET)
    midpoint = f"rate + ({high} - ({low})) / pow(2, step)"
    bisection = f"""aggregate(sequence(1, {_BISECTION_ITERATIONS}), {low},
                           (rate, step) -> if({present_value_expr(midpoint)} >= cost, {midpoint}, rate))"""
    return f"""CASE WHEN cost BETWEEN {present_value_expr(high)} AND {present_value_expr(low)}
                    THEN exp({bisection}) END"""


def monthly_total_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compound each fund's monthly price changes and distributions into a total return."""
    return compute_total_returns(open_models(spark, source_dir))


def segment_return_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a total return index for each segment, weighted by fund net worth."""
    models = open_models(spark, source_dir)
    return build_segment_index(
        compute_total_returns(models),
        models["monthly_reports"],
        models["current_funds"],
    )


def fund_market_beta(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress each fund's monthly returns on the market's to measure systematic risk."""
    return compute_market_betas(compute_total_returns(open_models(spark, source_dir)))


def fund_internal_return(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each fund's annualized IRR over its full price history, including distributions."""
    models = open_models(spark, source_dir)
    return compute_irr(models["daily_prices"], models["adjusted_distributions"])
