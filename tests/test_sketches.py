"""Compare sketch estimates with exact counts and ranks."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from fundlake.analytics import sketches
from tests.support import query_reference_rows, make_raw_frame, collect_values


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, sample_dir
):
    groups = defaultdict(list)
    for metric, model, date_column in [
        ("financial_volume", "fact_daily_quotes", "date"),
        ("distribution_yield", "fact_distributions", "base_date"),
        ("price_to_book_ratio", "fund_monthly_history", "month_start"),
    ]:
        for row in query_reference_rows(sample_dir, model):
            if row[metric] is not None:
                groups[metric, str(row[date_column].year)].append(float(row[metric]))
                groups[metric, "all"].append(float(row[metric]))

    estimates = collect_values(sketches.approx_metric_quantiles(spark, sample_dir))

    assert len(estimates) == len(groups) * len(sketches.PERCENTILES)
    for metric, period, percentile, count, estimate in estimates:
        values = sorted(groups[metric, period])
        value_tolerance = abs(estimate) * 1e-9
        min_rank = bisect_left(values, estimate - value_tolerance) + 1
        max_rank = bisect_right(values, estimate + value_tolerance)
        rank_tolerance = 0.002 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert (
            min_rank - rank_tolerance
            <= count * percentile / 100
            <= max_rank + rank_tolerance
        )


def test_coverage_estimates_match_exact_counts(spark, messy_dir):
    groups = defaultdict(list)
    for row in query_reference_rows(messy_dir, "quote_versions"):
        for period in (f"{row['date']:%Y-%m}", f"{row['date']:%Y}", "all"):
            groups[period].append((row["ticker"], row["date"]))
    assert collect_values(sketches.approx_active_tickers(spark, messy_dir)) == sorted(
        (period, len(rows), len(dict(rows)), len(set(rows)))
        for period, rows in groups.items()
    )


def test_coverage_beyond_sketch_size_ignores_duplicates_and_row_order(spark):
    quotes_df = spark.range(200_000).selectExpr(
        "string(id div 4) AS ticker", "date_add(DATE '2024-01-30', int(id % 4)) AS date"
    )
    columns = ("period", "tickers", "ticker_days")
    baseline = collect_values(sketches.estimate_feed_coverage(quotes_df), *columns)
    with_duplicates = collect_values(
        sketches.estimate_feed_coverage(quotes_df.union(quotes_df).repartition(3)),
        *columns,
    )
    assert baseline == with_duplicates
    for period, tickers, ticker_days in baseline:
        assert abs(tickers / 50_000 - 1) < 0.05
        assert abs(ticker_days / (100_000 if "-" in period else 200_000) - 1) < 0.05


def test_heavy_hitters_count_every_row_with_a_ticker(spark):
    rare_rows = [{"ticker": f"R{index}"} for index in range(698)]
    frequent_rows = [{"symbol": "hot"}, {"ticker": "HOT"}] * 150 + [
        {"ticker": "HOT "}
    ] * 2
    rows = [*rare_rows, *frequent_rows, {}, None]
    assert collect_values(
        sketches.find_heavy_hitter_tickers(make_raw_frame(spark, *rows))
    ) == [
        ("HOT", 300, 1000),
        ("HOT ", 2, 1000),
    ]
