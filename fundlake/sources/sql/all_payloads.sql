SELECT source, payload, loaded_at, readable, updated_at
FROM (
    FROM typed_funds
    UNION ALL BY NAME FROM typed_quotes
    UNION ALL BY NAME FROM typed_distributions
    UNION ALL BY NAME FROM typed_splits
    UNION ALL BY NAME FROM typed_ticker_history
    UNION ALL BY NAME FROM typed_fii_monthly_reports
    UNION ALL BY NAME FROM typed_fiagro_monthly_reports
    UNION ALL BY NAME FROM typed_fii_quarterly_reports
)
