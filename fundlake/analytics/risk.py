"""Volatility, drawdown and price anomaly analytics on split-adjusted prices.

Window inputs have at most one row per fund and day, so partition size is bounded by the date range.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.numbers import TOLERANCE, quotient, snap_to_zero
from fundlake.models.splits import build_split_periods
from fundlake.operators.joins import as_of_join
from fundlake.plans.warehouse import open_models

ROLLING_DAYS = 90

# A price ratio between consecutive quotes outside these bounds is flagged as a jump.
JUMP_DOWN, JUMP_UP = 0.55, 1.8

# Multiplicative tolerance for matching an observed price move to a stated split factor.
SPLIT_TOLERANCE_FACTOR = 1.3

# Relative tolerance for treating two adjusted prices as equal.
_PRICE_TOLERANCE = 1e-12

_FUND_DATE_WINDOW = "PARTITION BY cnpj ORDER BY date"


def _ratio_to_previous(price: str) -> str:
    return quotient(price, f"lag({price}) OVER ({_FUND_DATE_WINDOW})")


def _is_at_least(value: str, threshold: str) -> str:
    return f"{value} >= {threshold} * (1 - {_PRICE_TOLERANCE})"


def compute_rolling_statistics(
    prices: DataFrame, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """Compute trailing trading frequency, averages and volatility per fund and trading day."""
    window_spec = "PARTITION BY cnpj ORDER BY day"
    rolling_window = f"OVER ({window_spec} RANGE {window_days - 1} PRECEDING)"
    price_ratio = quotient(
        "adjusted_close", f"lag(adjusted_close) OVER ({window_spec})"
    )
    return (
        prices.selectExpr(
            "*", "unix_date(date) AS day", "double(financial_volume) AS volume"
        )
        .selectExpr("*", f"ln({price_ratio}) AS log_return")
        .selectExpr(
            "cnpj",
            "date",
            f"count(*) {rolling_window} AS trading_days",
            f"avg(volume) {rolling_window} AS average_volume",
            f"avg(adjusted_close) {rolling_window} AS average_price",
            f"stddev_samp(log_return) {rolling_window} AS volatility",
        )
        .withColumn("volatility", F.expr(snap_to_zero("volatility")))
    )


def compute_max_drawdowns(prices: DataFrame) -> DataFrame:
    """Compute each fund's maximum drawdown, with its peak, trough and recovery dates."""
    fund_window = "OVER (PARTITION BY cnpj)"
    at_trough = _is_at_least("trough_ratio", "depth")
    at_peak = _is_at_least("adjusted_close", "peak_price")
    no_drawdown = _is_at_least("trough_ratio", "1")
    recovered = f"{at_peak} AND date > trough_date AND NOT {no_drawdown}"
    return (
        prices.selectExpr(
            "*", f"max(adjusted_close) OVER ({_FUND_DATE_WINDOW}) AS high_water"
        )
        .selectExpr("*", f"{quotient('adjusted_close', 'high_water')} AS depth")
        .selectExpr("*", f"min(depth) {fund_window} AS trough_ratio")
        .selectExpr(
            "*",
            f"min(if({at_trough}, date, NULL)) {fund_window} AS trough_date",
            f"min(if({at_trough}, high_water, NULL)) {fund_window} AS peak_price",
        )
        .groupBy("cnpj")
        .agg(
            F.expr(f"min(date) FILTER (WHERE {at_peak}) AS peak_date"),
            F.expr("min(peak_price) AS peak_price"),
            F.expr("min(trough_date) AS trough_date"),
            F.expr(f"min(if({no_drawdown}, 1D, trough_ratio)) AS trough_ratio"),
            F.expr(f"min(date) FILTER (WHERE {recovered}) AS recovery_date"),
        )
    )


def detect_price_jumps(prices: DataFrame, splits: DataFrame) -> DataFrame:
    """Return price jumps that remain after split adjustment, with diagnostic columns."""
    jumps = prices.selectExpr(
        "cnpj",
        "date",
        f"lag(date) OVER ({_FUND_DATE_WINDOW}) AS previous_date",
        f"{_ratio_to_previous('close_price')} AS raw_ratio",
        f"{_ratio_to_previous('adjusted_close')} AS adjusted_ratio",
        f"ticker != lag(ticker) OVER ({_FUND_DATE_WINDOW}) AS ticker_changed",
    ).where(
        f"adjusted_ratio NOT BETWEEN {JUMP_DOWN} - {TOLERANCE} AND {JUMP_UP} + {TOLERANCE}"
    )
    split_counts = splits.groupBy(F.expr("cnpj AS split_fund"), "split_date").count()
    join_condition = (
        "cnpj = split_fund AND split_date >= previous_date AND split_date < date"
    )
    return (
        jumps.join(split_counts, F.expr(join_condition), "left")
        .groupBy(*jumps.columns)
        .agg(F.expr("zeroifnull(sum(count)) AS split_notices"))
        .selectExpr("* EXCEPT (ticker_changed)", "ticker_changed")
    )


def validate_splits(prices: DataFrame, splits: DataFrame) -> DataFrame:
    """Validate stated split factors against the observed price move, per fund and split date.

    Splits between the same two quotes are evaluated together using their ``combined_factor``.
    ``verdict`` is confirmed if that factor matches the move, repeated if it matches with each day's
    notices counted once, inverted if the reciprocal of that deduplicated factor matches,
    contradicted if none match, and unpriced if a quote is missing on either side.
    """
    next_close = f"lead(close_price) OVER ({_FUND_DATE_WINDOW})"
    price_moves = prices.selectExpr(
        "cnpj",
        "date",
        "date AS quoted_before",
        f"lead(date) OVER ({_FUND_DATE_WINDOW}) AS quoted_after",
        f"{quotient(next_close, 'close_price')} AS market_factor",
    )
    split_periods = build_split_periods(splits).withColumnRenamed("split_date", "date")

    def sum_log_factors(power: str) -> str:
        return f"sum({power} * ln(day_factor)) OVER (PARTITION BY cnpj, quoted_before)"

    def matches_market(power: str) -> str:
        return f"abs(ln(market_factor) - {sum_log_factors(power)}) < ln({SPLIT_TOLERANCE_FACTOR})"

    return as_of_join(split_periods, price_moves, ["cnpj"]).selectExpr(
        "cnpj",
        "date AS split_date",
        "notices",
        "day_factor AS stated_factor",
        "period_factor AS cumulative_split_factor",
        "nvl2(market_factor, quoted_before, NULL) AS quote_date_before",
        "quoted_after AS quote_date_after",
        f"nvl2(market_factor, exp({sum_log_factors('1')}), NULL) AS combined_factor",
        "market_factor",
        f"""CASE WHEN market_factor IS NULL THEN 'unpriced'
                 WHEN {matches_market("1")} THEN 'confirmed'
                 WHEN {matches_market("1 / notices")} THEN 'repeated'
                 WHEN {matches_market("-1 / notices")} THEN 'inverted'
                 ELSE 'contradicted' END AS verdict""",
    )


def rolling_risk_liquidity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute rolling 90-day liquidity and volatility metrics for each fund."""
    return compute_rolling_statistics(open_models(spark, source_dir)["daily_prices"])


def max_drawdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each fund's maximum drawdown and its peak, trough and recovery dates."""
    return compute_max_drawdowns(open_models(spark, source_dir)["daily_prices"])


def unexplained_price_jumps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag price jumps that are not explained by a recorded split.

    These usually indicate a missing or incorrect split notice, a unit error or a reused ticker.
    """
    models = open_models(spark, source_dir)
    return detect_price_jumps(models["daily_prices"], models["stage_splits"])


def split_notice_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate recorded splits against market prices to find duplicate and inverted notices."""
    models = open_models(spark, source_dir)
    return validate_splits(models["daily_prices"], models["stage_splits"])
