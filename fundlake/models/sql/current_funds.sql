SELECT DISTINCT ON (cnpj) *
FROM stage_funds
WHERE is_active
ORDER BY updated_at DESC, created_at DESC, ticker, fund_id DESC, fund_name DESC, fund_type DESC,
         administrator DESC, manager DESC, segment DESC
