SELECT md5(concat(cnpj, '|', base_date, '|', distribution_type, '|', trading_code, '|',
                  ifnull(doc_id, distribution_id))) AS distribution_key, *
FROM stage_distributions
WHERE cnpj IS NOT NULL
