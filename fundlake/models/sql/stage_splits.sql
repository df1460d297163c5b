SELECT split_id, cnpj, split_date, split_factor, created_at, updated_at
FROM split_notices
WHERE cnpj IS NOT NULL AND split_date IS NOT NULL AND split_factor > 0
