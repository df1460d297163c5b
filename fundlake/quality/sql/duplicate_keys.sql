SELECT dataset, key_1, key_2, count(*) AS row_count, count(DISTINCT updated_at) AS update_times
FROM (
    SELECT 'quotes', ticker, date::VARCHAR, updated_at FROM quote_versions
    UNION ALL SELECT 'funds', cnpj, ticker, updated_at FROM stage_funds
    UNION ALL SELECT 'ticker_history', cnpj, ticker, updated_at FROM stage_ticker_history
    UNION ALL SELECT 'splits', cnpj, split_date::VARCHAR, updated_at FROM stage_splits
    UNION ALL SELECT 'distributions', cnpj, distribution_key, updated_at FROM keyed_notices
    UNION ALL SELECT 'monthly_reports', cnpj, month_start::VARCHAR, updated_at
              FROM stage_monthly_reports
    UNION ALL SELECT 'quarterly_reports', cnpj, quarter_start::VARCHAR, updated_at
              FROM stage_quarterly_reports
) AS occurrences (dataset, key_1, key_2, updated_at)
GROUP BY ALL
HAVING row_count > 1
