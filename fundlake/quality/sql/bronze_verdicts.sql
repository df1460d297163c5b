-- One row per bronze row and check, with whether the row fails it. A repeated key fails once.
-- A stand-in row keeps the checks of an empty model in the list.
SELECT 'stage_funds' AS model, is_row, unnest(map_entries(MAP {
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'not_null cnpj': cnpj IS NULL,
    'length cnpj': length(cnpj) != 14,
    'pattern cnpj': cnpj NOT SIMILAR TO '[0-9]{14}',
    'accepted fund_type': fund_type NOT IN ('FII', 'FIAGRO')
})) AS verdict
FROM (SELECT *, true AS is_row FROM stage_funds UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'stage_quotes' AS model, is_row, unnest(map_entries(MAP {
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'not_null date': date IS NULL,
    'non_negative close_price': close_price < 0,
    'range open_price': open_price < 0,
    'range high_price': high_price < 0,
    'range low_price': low_price < 0,
    'range close_price': close_price < 0,
    'range financial_volume': financial_volume < 0,
    'range trade_count': trade_count < 0,
    'ordered high_price,low_price': high_price < low_price,
    'ordered high_price,close_price': high_price < close_price,
    'ordered close_price,low_price': close_price < low_price,
    'unique ticker,date': row_number() OVER (PARTITION BY ticker, date) = 2
})) AS verdict
FROM (SELECT *, true AS is_row FROM stage_quotes UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'stage_distributions' AS model, is_row, unnest(map_entries(MAP {
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'length cnpj': length(cnpj) != 14,
    'pattern cnpj': cnpj NOT SIMILAR TO '[0-9]{14}',
    'not_null base_date': base_date IS NULL,
    'non_negative amount': amount < 0,
    'range amount': amount < 0,
    'ordered payment_date,base_date': payment_date < base_date
})) AS verdict
FROM (SELECT *, true AS is_row FROM stage_distributions UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'stage_splits' AS model, is_row, unnest(map_entries(MAP {
    'not_null cnpj': cnpj IS NULL,
    'not_null split_date': split_date IS NULL,
    'length cnpj': length(cnpj) != 14,
    'pattern cnpj': cnpj NOT SIMILAR TO '[0-9]{14}',
    'non_negative split_factor': split_factor < 0,
    'range split_factor': split_factor <= 0
})) AS verdict
FROM (SELECT *, true AS is_row FROM stage_splits UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'stage_ticker_history' AS model, is_row, unnest(map_entries(MAP {
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'not_null cnpj': cnpj IS NULL,
    'length cnpj': length(cnpj) != 14,
    'pattern cnpj': cnpj NOT SIMILAR TO '[0-9]{14}'
})) AS verdict
FROM (SELECT *, true AS is_row FROM stage_ticker_history UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'stage_monthly_reports' AS model, is_row, unnest(map_entries(MAP {
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'length cnpj': length(cnpj) != 14,
    'pattern cnpj': cnpj NOT SIMILAR TO '[0-9]{14}',
    'not_null month_start': month_start IS NULL,
    'range shareholder_count': shareholder_count < 0,
    'range share_count': share_count < 0
})) AS verdict
FROM (SELECT *, true AS is_row FROM stage_monthly_reports UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'stage_quarterly_reports' AS model, is_row, unnest(map_entries(MAP {
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'length cnpj': length(cnpj) != 14,
    'pattern cnpj': cnpj NOT SIMILAR TO '[0-9]{14}',
    'not_null quarter_start': quarter_start IS NULL
})) AS verdict
FROM (SELECT *, true AS is_row FROM stage_quarterly_reports
      UNION ALL BY NAME SELECT false AS is_row)
