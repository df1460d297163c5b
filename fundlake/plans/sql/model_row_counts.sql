SELECT * FROM (VALUES
    ('stage_funds', 'bronze', (SELECT count(*) FROM stage_funds)),
    ('stage_quotes', 'bronze', (SELECT count(*) FROM stage_quotes)),
    ('stage_distributions', 'bronze', (SELECT count(*) FROM stage_distributions)),
    ('stage_splits', 'bronze', (SELECT count(*) FROM stage_splits)),
    ('stage_ticker_history', 'bronze', (SELECT count(*) FROM stage_ticker_history)),
    ('stage_monthly_reports', 'bronze', (SELECT count(*) FROM stage_monthly_reports)),
    ('stage_quarterly_reports', 'bronze', (SELECT count(*) FROM stage_quarterly_reports)),
    ('current_funds', 'silver', (SELECT count(*) FROM current_funds)),
    ('distribution_yields', 'silver', (SELECT count(*) FROM fact_distributions)),
    ('monthly_metrics', 'silver', (SELECT count(*) FROM fund_monthly_history)),
    ('quarterly_ffo', 'silver', (SELECT count(*) FROM fund_quarterly_history)),
    ('dim_funds', 'gold', (SELECT count(*) FROM dim_funds)),
    ('fact_daily_quotes', 'gold', (SELECT count(*) FROM fact_daily_quotes)),
    ('fact_distributions', 'gold', (SELECT count(*) FROM fact_distributions)),
    ('fund_monthly_history', 'gold', (SELECT count(*) FROM fund_monthly_history)),
    ('fund_quarterly_history', 'gold', (SELECT count(*) FROM fund_quarterly_history)),
    ('fund_indicators', 'gold', (SELECT count(*) FROM fund_indicators))
) AS counts (model, layer, row_count)
