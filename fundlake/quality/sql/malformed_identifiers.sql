SELECT model, column_name, bad_value, length(bad_value)::INT AS value_length, count(*) AS row_count
FROM staged_identifiers UNPIVOT (bad_value FOR column_name IN (ticker, cnpj))
WHERE if(column_name = 'ticker', bad_value NOT SIMILAR TO '[A-Z0-9]{4,8}',
         bad_value NOT SIMILAR TO '[0-9]{14}')
GROUP BY ALL
