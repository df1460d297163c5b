SELECT DISTINCT ON (ticker) * EXCLUDE (fund_id)
FROM current_funds
ORDER BY updated_at DESC, created_at DESC, cnpj
