SELECT fund_id, cnpj, ticker, fund_name,
       if(contains(upper(type_text), 'AGRO'), 'FIAGRO', 'FII') AS fund_type,
       administrator, manager, segment, is_active, created_at, updated_at
FROM typed_funds
WHERE cnpj IS NOT NULL AND ticker IS NOT NULL
