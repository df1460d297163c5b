"""Single-pass approximate aggregations over the largest tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlake.functions.payload import read_fields
from fundlake.models import bronze
from fundlake.operators.frames import union_all
from fundlake.plans.warehouse import open_models
from fundlake.sources import fields
from fundlake.sources.raw import RawTables

PERCENTILES = (1, 25, 50, 75, 99)

# Accuracy for percentile_approx: the relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

# Each distinct-count sketch keeps the 2 ** 14 smallest hashes, for a standard error of 0.8%.
_SKETCH_BITS = 14

# A ticker is a heavy hitter if it accounts for at least 1 / HEAVY_HITTER_DIVISOR of the rows.
HEAVY_HITTER_DIVISOR = 500

# Metrics to compute percentiles for, mapped to their source model and date column.
_METRICS = {
    "financial_volume": ("closing_quotes", "date"),
    "distribution_yield": ("fact_distributions", "base_date"),
    "price_to_book_ratio": ("fund_monthly_history", "month_start"),
}


def estimate_yearly_percentiles(metric_values: DataFrame) -> DataFrame:
    """Estimate percentiles of ``value`` for each ``metric``, per year of ``day`` and overall."""
    fractions = ", ".join(f"{percent / 100}D" for percent in PERCENTILES)
    percents = ", ".join(map(str, PERCENTILES))
    return (
        metric_values.where("value IS NOT NULL")
        .selectExpr("*", "explode(array(lpad(year(day), 4, '0'), 'all')) AS period")
        .groupBy("metric", "period")
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr(
                f"percentile_approx(value, array({fractions}), {_RANK_ACCURACY}) AS estimates"
            ),
        )
        .selectExpr(
            "*", f"inline(arrays_zip(array({percents}), estimates)) AS (pct, estimate)"
        )
        .select("metric", "period", "pct", "value_count", "estimate")
    )


def estimate_feed_coverage(quotes: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and ticker-days per month, per year and overall.

    Monthly sketches are rolled up into the longer periods. A merged theta sketch depends only on
    the set of values, so duplicates and row order do not affect the estimates.
    """
    hash_exprs = {
        "tickers": "xxhash64(ticker)",
        "ticker_days": "xxhash64(ticker, date)",
    }
    monthly_sketches = quotes.groupBy(F.expr("left(string(date), 7) AS month")).agg(
        F.expr("count(*) AS row_count"),
        *(
            F.expr(f"theta_sketch_agg({hash_expr}, {_SKETCH_BITS}) AS {name}")
            for name, hash_expr in hash_exprs.items()
        ),
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(month, left(month, 4), 'all')) AS period"
        )
        .groupBy("period")
        .agg(
            F.expr("sum(row_count) AS row_count"),
            *(
                F.expr(
                    f"theta_sketch_estimate(theta_union_agg({name}, {_SKETCH_BITS})) AS {name}"
                )
                for name in hash_exprs
            ),
        )
    )


def find_heavy_hitter_tickers(raw_quotes: DataFrame) -> DataFrame:
    """Return tickers that account for at least 0.2% of the feed's rows.

    The counts are exact, because map-side partial aggregation makes counting cheap compared
    with parsing.
    """
    tickers = read_fields(raw_quotes, {"ticker": fields.QUOTES["ticker"]})
    counts = tickers.where("ticker IS NOT NULL").groupBy("ticker").count()
    return (
        counts.withColumn("total_rows", counts.selectExpr("sum(count)").scalar())
        .where(f"count * {HEAVY_HITTER_DIVISOR} >= total_rows")
        .withColumnRenamed("count", "estimated_rows")
    )


def approx_metric_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate volume, yield and price-to-book quantiles for setting bands and thresholds."""
    models = open_models(spark, source_dir)
    models.share(
        "closing_quotes", "current_funds", "stage_ticker_history", "stage_distributions"
    )
    return estimate_yearly_percentiles(
        union_all(
            models[model].selectExpr(
                f"'{metric}' AS metric",
                f"{date_column} AS day",
                f"double({metric}) AS value",
            )
            for metric, (model, date_column) in _METRICS.items()
        )
    )


def approx_active_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate distinct tickers per month and year to detect drops in quote feed coverage."""
    raw_quotes = RawTables(spark, source_dir)["raw_quotes"]
    return estimate_feed_coverage(
        bronze.QUOTES.only("ticker", "date").stage(raw_quotes)
    )


def approx_heavy_tickers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the tickers that account for a disproportionate share of raw quote rows."""
    return find_heavy_hitter_tickers(RawTables(spark, source_dir)["raw_quotes"])
