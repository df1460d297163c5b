-- Each bronze row's identifiers and business date.
SELECT 'stage_funds' AS model, ticker, cnpj, NULL::DATE AS day FROM stage_funds
UNION ALL SELECT 'stage_quotes', ticker, NULL, date FROM stage_quotes
UNION ALL SELECT 'stage_distributions', ticker, cnpj, base_date FROM stage_distributions
UNION ALL SELECT 'stage_splits', NULL, cnpj, split_date FROM stage_splits
UNION ALL SELECT 'stage_ticker_history', ticker, cnpj, NULL FROM stage_ticker_history
UNION ALL SELECT 'stage_monthly_reports', ticker, cnpj, month_start FROM stage_monthly_reports
UNION ALL SELECT 'stage_quarterly_reports', ticker, cnpj, quarter_start FROM stage_quarterly_reports
