SELECT unnest([
    'raw_funds', 'raw_quotes', 'raw_distributions', 'raw_splits', 'raw_ticker_history',
    'raw_fii_monthly_reports', 'raw_fiagro_monthly_reports', 'raw_fii_quarterly_reports'
]) AS source
