WITH described (table_name, column_name) AS (
    SELECT 'stage_funds', column_name FROM (DESCRIBE FROM stage_funds)
    UNION ALL SELECT 'stage_quotes', column_name FROM (DESCRIBE FROM stage_quotes)
    UNION ALL SELECT 'stage_distributions', column_name FROM (DESCRIBE FROM stage_distributions)
    UNION ALL SELECT 'stage_splits', column_name FROM (DESCRIBE FROM stage_splits)
    UNION ALL SELECT 'stage_ticker_history', column_name FROM (DESCRIBE FROM stage_ticker_history)
    UNION ALL SELECT 'stage_monthly_reports', column_name FROM (DESCRIBE FROM stage_monthly_reports)
    UNION ALL SELECT 'stage_quarterly_reports', column_name
              FROM (DESCRIBE FROM stage_quarterly_reports)
    UNION ALL SELECT 'current_funds', column_name FROM (DESCRIBE FROM current_funds)
    UNION ALL SELECT 'distribution_yields', replace(column_name, 'original_', '')
              FROM (DESCRIBE FROM fact_distributions)
    UNION ALL SELECT 'monthly_metrics', column_name
              FROM (DESCRIBE SELECT * EXCLUDE (monthly_history_key) FROM fund_monthly_history)
    UNION ALL SELECT 'quarterly_ffo', column_name
              FROM (DESCRIBE SELECT * EXCLUDE (quarterly_history_key) FROM fund_quarterly_history)
    UNION ALL SELECT 'dim_funds', column_name FROM (DESCRIBE FROM dim_funds)
    UNION ALL SELECT 'fact_daily_quotes', column_name FROM (DESCRIBE FROM fact_daily_quotes)
    UNION ALL SELECT 'fact_distributions', column_name FROM (DESCRIBE FROM fact_distributions)
    UNION ALL SELECT 'fund_monthly_history', column_name FROM (DESCRIBE FROM fund_monthly_history)
    UNION ALL SELECT 'fund_quarterly_history', column_name
              FROM (DESCRIBE FROM fund_quarterly_history)
    UNION ALL SELECT 'fund_indicators', column_name FROM (DESCRIBE FROM fund_indicators)
)
SELECT *, list_has_any(string_split(lower(column_name), '_'), [
    'patrimonio', 'liquido', 'numero', 'cotistas', 'cotas', 'valor', 'data',
    'pagamento', 'negociacao'
]) AS denied
FROM (
    SELECT layer, table_name, column_name FROM described JOIN model_row_counts ON model = table_name
    UNION
    SELECT 'raw', source, unnest(json_keys(payload)) FROM all_payloads WHERE readable
)
