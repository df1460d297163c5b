-- One row per gold row and check, with whether the row fails it. A repeated key fails once.
-- A stand-in row keeps the checks of an empty model in the list.
SELECT 'dim_funds' AS model, ticker AS row_key,
       is_row, unnest(map_entries(MAP {
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'unique ticker': row_number() OVER (PARTITION BY ticker) = 2 AND ticker IS NOT NULL,
    'not_null cnpj': cnpj IS NULL,
    'length cnpj': length(cnpj) != 14,
    'pattern cnpj': cnpj NOT SIMILAR TO '[0-9]{14}',
    'accepted fund_type': fund_type NOT IN ('FII', 'FIAGRO')
})) AS verdict
FROM (SELECT *, true AS is_row FROM dim_funds UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'fact_daily_quotes' AS model, quote_key AS row_key,
       is_row, unnest(map_entries(MAP {
    'not_null quote_key': quote_key IS NULL,
    'unique quote_key': row_number() OVER (PARTITION BY quote_key) = 2 AND quote_key IS NOT NULL,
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
FROM (SELECT *, true AS is_row FROM fact_daily_quotes UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'fact_distributions' AS model, distribution_key AS row_key,
       is_row, unnest(map_entries(MAP {
    'not_null distribution_key': distribution_key IS NULL,
    'unique distribution_key':
        row_number() OVER (PARTITION BY distribution_key) = 2 AND distribution_key IS NOT NULL,
    'not_null current_ticker': current_ticker IS NULL,
    'pattern current_ticker': current_ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'non_negative adjusted_amount': adjusted_amount < 0,
    'range adjusted_amount': adjusted_amount < 0,
    'range distribution_yield': distribution_yield NOT BETWEEN 0 AND 1
})) AS verdict
FROM (SELECT *, true AS is_row FROM fact_distributions UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'fund_indicators' AS model, ticker AS row_key,
       is_row, unnest(map_entries(MAP {
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'unique ticker': row_number() OVER (PARTITION BY ticker) = 2 AND ticker IS NOT NULL,
    'non_negative dividend_yield_12m': dividend_yield_12m < 0,
    'non_negative price_to_book_ratio': price_to_book_ratio < 0,
    'range price_to_book_ratio': price_to_book_ratio < 0,
    'range latest_close_price': latest_close_price < 0,
    'range shareholder_count': shareholder_count < 0
})) AS verdict
FROM (SELECT *, true AS is_row FROM fund_indicators UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'fund_monthly_history' AS model, monthly_history_key AS row_key,
       is_row, unnest(map_entries(MAP {
    'not_null monthly_history_key': monthly_history_key IS NULL,
    'unique monthly_history_key':
        row_number() OVER (PARTITION BY monthly_history_key) = 2
          AND monthly_history_key IS NOT NULL,
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'not_null month_start': month_start IS NULL,
    'range shareholder_count': shareholder_count < 0,
    'range price_to_book_ratio': price_to_book_ratio < 0,
    'unique cnpj,month_start': row_number() OVER (PARTITION BY cnpj, month_start) = 2
})) AS verdict
FROM (SELECT *, true AS is_row FROM fund_monthly_history UNION ALL BY NAME SELECT false AS is_row)
UNION ALL
SELECT 'fund_quarterly_history' AS model, quarterly_history_key AS row_key,
       is_row, unnest(map_entries(MAP {
    'not_null quarterly_history_key': quarterly_history_key IS NULL,
    'unique quarterly_history_key':
        row_number() OVER (PARTITION BY quarterly_history_key) = 2
          AND quarterly_history_key IS NOT NULL,
    'not_null ticker': ticker IS NULL,
    'pattern ticker': ticker NOT SIMILAR TO '[A-Z0-9]{4,8}',
    'not_null quarter_start': quarter_start IS NULL,
    'range distributions_per_share': distributions_per_share < 0,
    'unique cnpj,quarter_start': row_number() OVER (PARTITION BY cnpj, quarter_start) = 2,
    'range distribution_to_ffo_ratio': distribution_to_ffo_ratio NOT BETWEEN 0 AND 2
})) AS verdict
FROM (SELECT *, true AS is_row FROM fund_quarterly_history UNION ALL BY NAME SELECT false AS is_row)
