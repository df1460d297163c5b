SELECT segment,
       row_number() OVER (peers ORDER BY round(dividend_yield_12m, 9) DESC, ticker)::INT AS place,
       ticker, cnpj, dividend_yield_12m, price_to_book_ratio,
       count(*) OVER peers AS segment_funds,
       median(dividend_yield_12m) OVER peers AS segment_median_yield
FROM fund_indicators
WHERE dividend_yield_12m IS NOT NULL
WINDOW peers AS (PARTITION BY segment)
QUALIFY place <= 10
