WITH RECURSIVE lineage (model, parents) AS (VALUES
    ('current_funds', ['stage_funds']),
    ('distribution_yields', ['current_funds', 'stage_distributions', 'stage_splits', 'stage_quotes',
                             'stage_ticker_history']),
    ('monthly_metrics', ['current_funds', 'stage_monthly_reports', 'stage_quotes',
                         'stage_ticker_history']),
    ('quarterly_ffo', ['stage_quarterly_reports', 'distribution_yields', 'monthly_metrics']),
    ('dim_funds', ['current_funds']),
    ('fact_daily_quotes', ['stage_quotes']),
    ('fact_distributions', ['distribution_yields']),
    ('fund_monthly_history', ['monthly_metrics']),
    ('fund_quarterly_history', ['quarterly_ffo']),
    ('fund_indicators', ['dim_funds', 'fact_daily_quotes', 'fact_distributions', 'monthly_metrics'])
), verdicts AS (
    SELECT model, count(*) FILTER (failures > 0) AS failed FROM declared_check_failures
    GROUP BY model
), stopped (model, is_skipped) AS (
    SELECT model, false FROM verdicts WHERE failed > 0
    UNION
    SELECT lineage.model, true FROM stopped JOIN lineage ON list_contains(parents, stopped.model)
)
SELECT model,
       CASE WHEN is_skipped THEN 'skipped' WHEN failed > 0 THEN 'failed' ELSE 'passed' END
           AS status,
       if(is_skipped, NULL, row_count) AS row_count,
       if(is_skipped, NULL, failed) AS failed_checks
FROM model_row_counts
JOIN verdicts USING (model)
LEFT JOIN (FROM stopped WHERE is_skipped) USING (model)
