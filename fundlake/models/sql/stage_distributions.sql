SELECT distribution_id, doc_id, cnpj, ticker, trading_code, base_date, payment_date, amount,
       distribution_type, 'A' AS document_status, is_active, created_at, updated_at
FROM typed_distributions AS notice
WHERE is_active AND ifnull(notice.document_status, 'A') = 'A'
  AND ticker IS NOT NULL AND amount >= 0 AND base_date <= ifnull(payment_date, base_date)
