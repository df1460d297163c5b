-- One row per silver row and check, with whether the row fails it. A repeated key fails once.
-- A stand-in row keeps the checks of an empty model in the list.
SELECT 'current_funds' AS model, is_row, unnest(map_entries(MAP {
    'not_null cnpj': cnpj IS NULL,
    'unique cnpj': row_number() OVER (PARTITION BY cnpj) = 2 AND cnpj IS NOT NULL,
    'length cnpj': length(cnpj) != 14,
    'pattern cnpj': cnpj NOT SIMILAR TO '[0-9]{14}',
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}'
})) AS verdict
FROM (SELECT *, true AS is_row FROM current_funds UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'distribution_yields' AS model, is_row, unnest(map_entries(MAP {
    'not_null distribution_key': distribution_key IS NULL,
    'unique distribution_key':
        row_number() OVER (PARTITION BY distribution_key) = 2 AND distribution_key IS NOT NULL,
    'non_negative adjusted_amount': adjusted_amount < 0,
    'non_negative distribution_yield': distribution_yield < 0,
    'range adjusted_amount': adjusted_amount < 0,
    'range base_close_price': base_close_price < 0,
    'range distribution_yield': distribution_yield NOT BETWEEN 0 AND 1,
    'range cumulative_split_factor': cumulative_split_factor <= 0
})) AS verdict
FROM (SELECT *, true AS is_row FROM fact_distributions UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'monthly_metrics' AS model, is_row, unnest(map_entries(MAP {
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'not_null month_start': month_start IS NULL,
    'range shareholder_count': shareholder_count < 0,
    'range price_to_book_ratio': price_to_book_ratio < 0,
    'unique cnpj,month_start': row_number() OVER (PARTITION BY cnpj, month_start) = 2
})) AS verdict
FROM (SELECT *, true AS is_row FROM fund_monthly_history UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'quarterly_ffo' AS model, is_row, unnest(map_entries(MAP {
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'not_null quarter_start': quarter_start IS NULL,
    'range distributions_per_share': distributions_per_share < 0,
    'unique cnpj,quarter_start': row_number() OVER (PARTITION BY cnpj, quarter_start) = 2,
    'range distribution_to_ffo_ratio': distribution_to_ffo_ratio < 0
})) AS verdict
FROM (SELECT *, true AS is_row FROM fund_quarterly_history UNION ALL BY NAME SELECT false AS is_row)
