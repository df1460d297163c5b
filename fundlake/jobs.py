"""Every batch job in one place.

Each takes a session and the folder of the raw tables, and returns a DataFrame. Jobs that publish
tables also take a ``target_dir``. Analyses that need no load times can be pointed at a warehouse
instead, and then read its published models.
"""

from fundlake.analytics import (
    backtest,
    market,
    ownership,
    payouts,
    prices,
    returns,
    risk,
    sketches,
)
from fundlake.incremental import attribute_history, snapshots
from fundlake.learning import anomalies, clusters, comovement, payments, segments
from fundlake.plans import publishing
from fundlake.quality import audits, profiling, rejects, screening, validation

_ALL_JOBS = (
    publishing.warehouse_refresh,
    publishing.warehouse_build,
    screening.warehouse_screened_build,
    publishing.dim_funds,
    publishing.fact_daily_quotes,
    publishing.fact_distributions,
    publishing.fund_monthly_history,
    publishing.fund_quarterly_history,
    publishing.fund_indicators,
    publishing.stage_funds,
    publishing.stage_quotes,
    publishing.stage_distributions,
    publishing.stage_splits,
    publishing.stage_ticker_history,
    publishing.stage_monthly_reports,
    publishing.stage_quarterly_reports,
    publishing.current_funds,
    publishing.fund_tickers,
    publishing.resolved_distributions,
    validation.warehouse_test,
    validation.check_bronze_layer,
    validation.check_silver_layer,
    validation.check_gold_layer,
    validation.gold_quarantine,
    validation.column_name_audit,
    validation.check_failure_records,
    validation.warehouse_catalog,
    rejects.staging_rejects,
    rejects.distribution_reconciliation,
    profiling.payload_schema_drift,
    profiling.lost_numeric_values,
    profiling.source_freshness,
    audits.malformed_identifiers,
    audits.duplicate_keys,
    audits.quarterly_fill_audit,
    audits.orphan_references,
    audits.report_restatements,
    audits.missing_monthly_reports,
    attribute_history.fund_attribute_history,
    snapshots.indicator_snapshots,
    prices.fund_daily_prices,
    prices.carried_daily_prices,
    prices.point_in_time_price_to_book,
    prices.price_bars,
    ownership.ticker_ownership_conflicts,
    ownership.quote_ownership,
    ownership.fund_identity_groups,
    risk.unexplained_price_jumps,
    risk.rolling_risk_liquidity,
    risk.max_drawdown,
    risk.split_notice_audit,
    returns.monthly_total_return,
    returns.segment_return_index,
    returns.fund_market_beta,
    returns.fund_internal_return,
    backtest.indicator_backtest,
    payouts.daily_trailing_yield,
    payouts.like_for_like_yields,
    payouts.ex_date_price_drop,
    payouts.payout_streaks,
    payouts.trailing_cash_payout,
    payouts.distribution_outliers,
    market.segment_rollup,
    market.segment_yield_leaders,
    market.administrator_market_share,
    market.fund_growth,
    sketches.approx_metric_quantiles,
    sketches.approx_active_tickers,
    sketches.approx_heavy_tickers,
    comovement.approx_similar_funds,
    comovement.return_factors,
    clusters.fund_peer_clusters,
    payments.distribution_forecast,
    payments.distribution_cut_risk,
    segments.segment_imputation,
    anomalies.quote_anomaly_scores,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
