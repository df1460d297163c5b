SELECT report_id, cnpj, ticker, date_trunc('quarter', period)::DATE AS quarter_start,
       ifnull(stated_ffo, net_result - list_sum([
           0, property_sales, property_sale_costs, security_revaluation, security_sales,
           inventory_sales, inventory_sale_costs, liquidity_revaluation, liquidity_sales
       ])) AS ffo,
       ifnull(stated_net_income, net_result) AS net_income,
       net_worth, created_at, updated_at, loaded_at
FROM typed_fii_quarterly_reports
WHERE ifnull(document_status, 'A') = 'A' AND extraction_error IS NULL
  AND ticker IS NOT NULL AND period IS NOT NULL
