SELECT report_id, if(source LIKE '%fiagro%', 'FIAGRO', 'FII') AS fund_type, cnpj, ticker,
       date_trunc('month', period)::DATE AS month_start,
       net_worth, shareholder_count, share_count,
       ifnull(stated_book_value::DOUBLE, if(share_count != 0, net_worth / share_count, NULL))
           AS book_value_per_share,
       created_at, updated_at, loaded_at
FROM (FROM typed_fii_monthly_reports UNION ALL FROM typed_fiagro_monthly_reports)
WHERE ifnull(document_status, 'A') = 'A' AND extraction_error IS NULL
  AND ticker IS NOT NULL AND period IS NOT NULL
