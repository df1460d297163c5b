WITH judged AS (
    SELECT *, CASE WHEN cnpj IS NULL THEN 'missing_cnpj'
                   WHEN ticker IS NULL THEN 'missing_ticker' END AS fault
    FROM (FROM typed_funds UNION ALL BY NAME FROM typed_ticker_history)
    UNION ALL BY NAME
    SELECT *, CASE WHEN ticker IS NULL THEN 'missing_ticker'
                   WHEN date IS NULL THEN 'missing_date' END AS fault
    FROM typed_quotes
    UNION ALL BY NAME
    SELECT *, CASE WHEN document_status != 'A' THEN 'document_status'
                   WHEN NOT is_active THEN 'inactive'
                   WHEN ticker IS NULL THEN 'missing_ticker'
                   WHEN base_date IS NULL THEN 'missing_date'
                   WHEN amount IS NULL THEN 'missing_value'
                   WHEN amount < 0 THEN 'bad_value'
                   WHEN payment_date < base_date THEN 'paid_before_base' END AS fault
    FROM typed_distributions
    UNION ALL BY NAME
    SELECT *, CASE WHEN cnpj IS NULL THEN 'missing_cnpj'
                   WHEN split_date IS NULL THEN 'missing_date'
                   WHEN split_factor IS NULL THEN 'missing_value'
                   WHEN split_factor <= 0 THEN 'bad_value' END AS fault
    FROM split_notices
    UNION ALL BY NAME
    SELECT *, CASE WHEN document_status != 'A' THEN 'document_status'
                   WHEN extraction_error IS NOT NULL THEN 'extraction_error'
                   WHEN ticker IS NULL THEN 'missing_ticker'
                   WHEN period IS NULL THEN 'missing_date' END AS fault
    FROM (
        FROM typed_fii_monthly_reports
        UNION ALL BY NAME FROM typed_fiagro_monthly_reports
        UNION ALL BY NAME FROM typed_fii_quarterly_reports
    )
)
SELECT source, if(readable, fault, 'unreadable') AS reason, payload, loaded_at
FROM judged
WHERE reason IS NOT NULL
