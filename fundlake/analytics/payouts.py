"""Distribution analytics: yields, payment streaks, payout ratios and outlier detection."""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.dates import in_trailing_months, month_number
from fundlake.functions.numbers import TOLERANCE, quotient, ratio, snap_to_zero
from fundlake.models.distributions import aggregate_daily_payments
from fundlake.models.reports import MONTH_KEY, QUARTER_KEY
from fundlake.models.splits import adjust_for_splits, with_split_factor
from fundlake.operators.frames import union_all
from fundlake.operators.joins import as_of_join, salted_join
from fundlake.plans.warehouse import open_models
from fundlake.storage.scratch import Scratch

# A payment below this fraction of the previous payment counts as a cut.
CUT_RATIO_THRESHOLD = 0.9

MAX_DAYS_FROM_BASE_DATE = 7

OUTLIER_SIGMA_THRESHOLD = 3
_OUTLIER_MARGIN = 1e-6


def is_cut(amount: str, previous_amount: str) -> str:
    return f"{quotient(amount, previous_amount)} < {CUT_RATIO_THRESHOLD} - {TOLERANCE}"


def compute_trailing_payments(distributions: DataFrame) -> DataFrame:
    """Compute each fund's trailing 12-month payment totals on every ``date`` they change.

    Each window is summed independently: subtracting cumulative sums would let one very large amount
    cause precision loss in all later totals, long after it has left the window.
    """
    # A payment leaves the window on its anniversary, or a day later if it fell on 29 February.
    anniversary = "add_months(base_date, 12)"
    expiry = f"date_add({anniversary}, int({in_trailing_months('base_date', anniversary, 12)}))"
    events = aggregate_daily_payments(distributions).selectExpr(
        "cnpj",
        f"stack(2, base_date, payments, paid, {expiry}, 0L, NULL) AS (date, payments, paid)",
    )
    daily_totals = events.groupBy("cnpj", "date").agg(
        F.expr("sum(payments) AS payments"), F.expr("sum(paid) AS paid")
    )

    def trailing_sum_expr(column: str) -> str:
        sum_365d, sum_366d = (
            f"sum({column}) OVER (PARTITION BY cnpj ORDER BY date RANGE {window_days - 1} PRECEDING)"
            for window_days in (365, 366)
        )
        return (
            f"if(datediff(date, add_months(date, -12)) = 366, {sum_366d}, {sum_365d})"
        )

    return daily_totals.selectExpr(
        "cnpj",
        "date",
        f"{trailing_sum_expr('payments')} AS payments_12m",
        f"{trailing_sum_expr('paid')} AS distributions_per_share_12m",
    )


def compute_trailing_yields(prices: DataFrame, distributions: DataFrame) -> DataFrame:
    """Compute the daily trailing 12-month yield from split-adjusted prices and payments."""
    daily_prices = prices.select("cnpj", "date", "adjusted_close")
    return as_of_join(
        daily_prices, compute_trailing_payments(distributions), ["cnpj"]
    ).selectExpr(
        *daily_prices.columns,
        "zeroifnull(payments_12m) AS payments_12m",
        "distributions_per_share_12m",
        f"{quotient('distributions_per_share_12m', 'adjusted_close')} AS dividend_yield_12m",
    )


def compute_split_adjusted_yields(yields: DataFrame, splits: DataFrame) -> DataFrame:
    """Return each priced distribution's published yield and its yield on a split-adjusted price."""
    priced_yields = yields.where("base_close_price > 0").drop("cumulative_split_factor")
    return (
        with_split_factor(
            priced_yields, splits, "quote_date", spread_by="distribution_key"
        )
        .selectExpr("*", f"{adjust_for_splits('base_close_price')} AS adjusted_price")
        .selectExpr(
            "distribution_key",
            "cnpj",
            "base_date",
            "adjusted_amount",
            "adjusted_price",
            "distribution_yield AS published_yield",
            f"{quotient('adjusted_amount', 'adjusted_price')} AS like_for_like_yield",
        )
    )


def compute_ex_dividend_drops(prices: DataFrame, distributions: DataFrame) -> DataFrame:
    """Compute the ex-dividend price drop as a fraction of the payment, per fund and base date."""
    fund_window = "OVER (PARTITION BY cnpj ORDER BY date)"
    price_pairs = prices.selectExpr(
        "cnpj",
        "date AS before_date",
        "adjusted_close AS price_before",
        f"lead(date) {fund_window} AS after_date",
        f"lead(adjusted_close) {fund_window} AS price_after",
    )
    # Explode each price pair into its few candidate base dates to allow an equi-join.
    min_base_date = (
        f"greatest(before_date, date_sub(after_date, {MAX_DAYS_FROM_BASE_DATE}))"
    )
    max_base_date = f"least(date_add(before_date, {MAX_DAYS_FROM_BASE_DATE}), date_sub(after_date, 1))"
    candidates = price_pairs.where(
        f"after_date IS NOT NULL AND {min_base_date} <= {max_base_date}"
    ).selectExpr(
        "*",
        f"explode(sequence(unix_date({min_base_date}), unix_date({max_base_date}))) AS base_day",
    )
    payments = aggregate_daily_payments(distributions).where("paid > 0")
    drop_ratio = snap_to_zero(quotient("price_before - price_after", "paid"))
    return (
        payments.selectExpr("*", "unix_date(base_date) AS base_day")
        .join(candidates, ["cnpj", "base_day"])
        .selectExpr(
            "cnpj",
            "base_date",
            "paid AS total_amount",
            "before_date",
            "price_before",
            "after_date",
            "price_after",
            f"{drop_ratio} AS drop_ratio",
        )
    )


def find_payment_streaks(distributions: DataFrame) -> DataFrame:
    """Find each fund's streaks of consecutive paying months and count the cuts in each."""
    fund_window = "OVER (PARTITION BY cnpj ORDER BY month_start)"
    is_consecutive = f"add_months(lag(month_start) {fund_window}, 1) = month_start"
    return (
        distributions.groupBy(
            "cnpj", F.expr("trunc(base_date, 'month') AS month_start")
        )
        .agg(F.expr("sum(adjusted_amount) AS paid"))
        .where("paid > 0")
        .selectExpr(
            "*",
            f"{month_number('month_start')} - row_number() {fund_window} AS streak",
            f"{is_consecutive} AND {is_cut('paid', f'lag(paid) {fund_window}')} AS is_cut",
        )
        .groupBy("cnpj", "streak")
        .agg(
            F.expr("min(month_start) AS first_month"),
            F.expr("max(month_start) AS last_month"),
            F.expr("int(count(*)) AS months"),
            F.expr("sum(paid) AS total_amount"),
            F.expr("int(count_if(is_cut)) AS cuts"),
        )
        .drop("streak")
    )


def compute_payout_ratios(
    quarterly_reports: DataFrame, distributions: DataFrame, monthly_reports: DataFrame
) -> DataFrame:
    """Compute quarterly cash paid, FFO and the trailing four-quarter payout ratio.

    Cash paid is the amount per share times that month's share count; it is null for a quarter if
    any paying month has no share count.
    """
    share_counts = monthly_reports.where("share_count > 0").selectExpr(
        *MONTH_KEY, "double(share_count) AS shares"
    )
    quarterly_cash = (
        distributions.groupBy(
            "cnpj", F.expr("trunc(base_date, 'month') AS month_start")
        )
        .agg(F.expr("sum(double(amount)) AS per_share"))
        .join(share_counts, MONTH_KEY, "left")
        .groupBy("cnpj", F.expr("trunc(month_start, 'quarter') AS quarter_start"))
        .agg(
            F.expr("sum(per_share * shares) AS cash"),
            F.expr("any(shares IS NULL) AS is_unknown"),
        )
    )
    window_4q = "OVER (PARTITION BY cnpj ORDER BY month RANGE 9 PRECEDING)"

    def trailing_sum_expr(column: str) -> str:
        return f"if(count({column}) {window_4q} = 4, try_sum({column}) {window_4q}, NULL) AS {column}_4q"

    return (
        quarterly_reports.where("cnpj IS NOT NULL")
        .join(quarterly_cash, QUARTER_KEY, "left")
        .selectExpr(
            "*",
            "if(is_unknown, NULL, zeroifnull(cash)) AS cash_paid",
            f"{month_number('quarter_start')} AS month",
        )
        .selectExpr(
            *QUARTER_KEY,
            "ffo",
            "cash_paid",
            trailing_sum_expr("cash_paid"),
            trailing_sum_expr("ffo"),
        )
        .selectExpr("*", f"{ratio('cash_paid_4q', 'ffo_4q')} AS payout_ratio_4q")
    )


def find_distribution_outliers(distributions: DataFrame) -> DataFrame:
    """Find each fund's outliers by iterative three-sigma clipping of the log amounts.

    A large outlier inflates the standard deviation and masks smaller ones, so clipping repeats until
    nothing is removed. A fund with no outliers in an iteration has converged and is skipped after it.
    """
    scratch = Scratch(distributions.sparkSession)
    columns = ("distribution_key", "cnpj", "base_date", "adjusted_amount")
    remaining = scratch.materialize(
        distributions.where("adjusted_amount > 0").select(*columns)
    )
    log_amount = "ln(adjusted_amount)"
    outlier_dfs = []
    for iteration in count(1):
        unconverged_stats = (
            remaining.groupBy("cnpj")
            .agg(
                F.expr(f"avg({log_amount}) AS centre"),
                F.expr(
                    f"{OUTLIER_SIGMA_THRESHOLD} * stddev_pop({log_amount}) + {_OUTLIER_MARGIN} AS reach"
                ),
                F.expr(f"min({log_amount}) AS lowest"),
                F.expr(f"max({log_amount}) AS highest"),
            )
            .where("greatest(highest - centre, centre - lowest) > reach")
        )
        direction = f"""CASE WHEN {log_amount} - centre > reach THEN 'high'
                             WHEN centre - {log_amount} > reach THEN 'low' END"""
        classified = scratch.materialize(
            salted_join(
                remaining, unconverged_stats, ["cnpj"], "distribution_key"
            ).selectExpr(
                *columns,
                f"{iteration} AS removed_in_round",
                f"{direction} AS direction",
            )
        )
        outlier_dfs.append(classified.where("direction IS NOT NULL"))
        if outlier_dfs[-1].isEmpty():
            return union_all(outlier_dfs)
        remaining = classified.where("direction IS NULL").select(*columns)


def daily_trailing_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each fund's split-adjusted trailing 12-month yield on each trading day."""
    models = open_models(spark, source_dir)
    return compute_trailing_yields(
        models["daily_prices"], models["adjusted_distributions"]
    )


def like_for_like_yields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Restate each payment's yield so that it is unaffected by later splits.

    The published yield adjusts the amount but not the price, so a ten-for-one split divides all of
    a fund's earlier yields by ten.
    """
    models = open_models(spark, source_dir)
    models.share("current_funds", "stage_ticker_history", "stage_distributions")
    return compute_split_adjusted_yields(
        models["distribution_yields"], models["stage_splits"]
    )


def ex_date_price_drop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each payment with the price drop after its base date.

    A ratio far from 1 suggests an incorrect amount or date, or an illiquid market.
    """
    models = open_models(spark, source_dir)
    return compute_ex_dividend_drops(
        models["daily_prices"], models["adjusted_distributions"]
    )


def payout_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the length and number of cuts of each fund's monthly payment streaks."""
    return find_payment_streaks(
        open_models(spark, source_dir)["adjusted_distributions"]
    )


def trailing_cash_payout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure distribution coverage by comparing trailing four-quarter cash paid with FFO."""
    models = open_models(spark, source_dir)
    return compute_payout_ratios(
        models["quarterly_reports"],
        models["resolved_distributions"],
        models["monthly_reports"],
    )


def distribution_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report payments that are outliers within their fund's distribution history."""
    return find_distribution_outliers(
        open_models(spark, source_dir)["adjusted_distributions"]
    )
