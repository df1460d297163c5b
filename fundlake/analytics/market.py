"""Market-level analytics: segment rollups, administrator market share and fund growth."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.dates import month_number
from fundlake.functions.numbers import quotient, ratio
from fundlake.incremental.attribute_history import (
    EFFECTIVE_ORDER,
    get_records_with_effective_at,
)
from fundlake.models.reports import MONTH_KEY
from fundlake.operators.joins import as_of_join
from fundlake.operators.order_statistics import compute_medians, with_rank
from fundlake.operators.ranking import first_per_key, top_n_per_key
from fundlake.plans.warehouse import open_models
from fundlake.storage.scratch import materialize

TOP_N_PER_SEGMENT = 10


def compute_market_rollup(monthly_metrics: DataFrame, funds: DataFrame) -> DataFrame:
    """Roll up monthly size, holders and exact median price-to-book by segment, type and market."""
    fund_metrics = materialize(
        monthly_metrics.drop("fund_type")
        .join(funds.select("cnpj", "fund_type", "segment"), "cnpj")
        .selectExpr(
            "month_start",
            "fund_type",
            "segment",
            "net_worth",
            "shareholder_count",
            "price_to_book_ratio",
        )
    )
    metrics_by_level = fund_metrics.selectExpr(
        "*",
        """explode(array(
            struct(month_start, 'segment' AS level, fund_type, segment),
            struct(month_start, 'type' AS level, fund_type, NULL AS segment),
            struct(month_start, 'market' AS level, NULL AS fund_type, NULL AS segment)
        )) AS cell""",
    )
    totals = metrics_by_level.groupBy("cell").agg(
        F.expr("count(*) AS funds"),
        F.expr("try_sum(net_worth) AS net_worth"),
        F.expr("try_sum(shareholder_count) AS shareholder_count"),
    )
    medians = compute_medians(
        metrics_by_level.where("price_to_book_ratio > 0"),
        ["cell"],
        "price_to_book_ratio",
    )
    return totals.join(medians, "cell", "left").selectExpr(
        "cell.*",
        "funds",
        "net_worth",
        "shareholder_count",
        "median AS median_price_to_book",
    )


def get_top_yields_by_segment(
    indicators: DataFrame, top_n: int = TOP_N_PER_SEGMENT
) -> DataFrame:
    """Return each segment's ``top_n`` yields, with its fund count and exact median yield."""
    output_cols = ("ticker", "cnpj", "dividend_yield_12m", "price_to_book_ratio")
    fund_yields = materialize(
        indicators.select("segment", *output_cols).dropna(subset="dividend_yield_12m")
    )
    # Round so that floating-point summation order doesn't break ties between equal yields.
    top_funds = top_n_per_key(
        fund_yields, ["segment"], ["round(dividend_yield_12m, 9) DESC", "ticker"], top_n
    )
    segment_stats = compute_medians(
        fund_yields, ["segment"], "dividend_yield_12m"
    ).selectExpr(
        "segment AS peer_segment",
        "value_count AS segment_funds",
        "median AS segment_median_yield",
    )
    return top_funds.join(segment_stats, F.expr("segment <=> peer_segment")).select(
        "segment", "place", *output_cols, "segment_funds", "segment_median_yield"
    )


def compute_administrator_market_share(
    monthly_reports: DataFrame, fund_records: DataFrame
) -> DataFrame:
    """Compute each administrator's net worth, market share and rank as of each month end.

    A master record applies to a month if it is effective at the first instant of the next month.
    """
    effective_month = "trunc(date(effective_at - INTERVAL 1 MICROSECOND), 'month')"
    dated_records = get_records_with_effective_at(fund_records).selectExpr(
        "*", f"{effective_month} AS month_start"
    )
    effective_records = first_per_key(
        dated_records, MONTH_KEY, ["effective_at DESC", *EFFECTIVE_ORDER]
    )
    reports_with_admin = as_of_join(
        monthly_reports.where("net_worth > 0").select(*MONTH_KEY, "net_worth"),
        effective_records.select(*MONTH_KEY, "administrator"),
        ["cnpj"],
        "month_start",
    )
    admin_totals = materialize(
        reports_with_admin.where("administrator IS NOT NULL")
        .groupBy("month_start", "administrator")
        .agg(F.expr("count(*) AS funds"), F.expr("try_sum(net_worth) AS net_worth"))
    )
    # Safe to broadcast: one row per calendar month.
    market_totals = admin_totals.groupBy("month_start").agg(
        F.expr("sum(double(net_worth)) AS market_worth")
    )
    return (
        with_rank(admin_totals, ["month_start"], "net_worth")
        .join(F.broadcast(market_totals), "month_start")
        .selectExpr(
            *admin_totals.columns,
            f"{quotient('net_worth', 'market_worth')} AS market_share",
            "place",
        )
    )


def compute_growth_rates(monthly_reports: DataFrame) -> DataFrame:
    """Compute month-over-month and year-over-year ratios of net worth and shareholder count."""

    def growth_ratio_expr(column: str, lag: int) -> str:
        lag_frame = f"RANGE BETWEEN {lag} PRECEDING AND {lag} PRECEDING"
        return ratio(
            column, f"max({column}) OVER (PARTITION BY cnpj ORDER BY month {lag_frame})"
        )

    metric_cols = {"net_worth": "net_worth", "holder": "shareholder_count"}
    return (
        monthly_reports.where("cnpj IS NOT NULL")
        .selectExpr("*", f"{month_number('month_start')} AS month")
        .selectExpr(
            *MONTH_KEY,
            *metric_cols.values(),
            *(
                f"{growth_ratio_expr(column, lag)} AS {label}_ratio_{lag}m"
                for label, column in metric_cols.items()
                for lag in (1, 12)
            ),
        )
    )


def segment_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate monthly net worth and shareholder count by segment, by fund type and overall.

    Each row also includes the exact median price-to-book ratio of its funds.
    """
    models = open_models(spark, source_dir)
    return compute_market_rollup(models["monthly_metrics"], models["current_funds"])


def segment_yield_leaders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the ten highest-yielding funds per segment, with the segment median for comparison."""
    return get_top_yields_by_segment(open_models(spark, source_dir)["fund_indicators"])


def administrator_market_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank administrators by their point-in-time share of each month's total net worth."""
    models = open_models(spark, source_dir)
    return compute_administrator_market_share(
        models["monthly_reports"], models["stage_funds"]
    )


def fund_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report month-over-month and year-over-year growth in net worth and shareholder count."""
    return compute_growth_rates(open_models(spark, source_dir)["monthly_reports"])
