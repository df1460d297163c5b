WITH screens AS (
    SELECT 'dividend_yield_12m' AS indicator, cnpj, date, dividend_yield_12m AS value
    FROM daily_trailing_yield
    UNION ALL
    SELECT 'price_to_book_ratio', cnpj, date, price_to_book_ratio FROM point_in_time_price_to_book
), held AS (
    SELECT indicator, s.cnpj, (r.month_start + INTERVAL 1 MONTH)::DATE AS month_start,
           (1 + 5 * (row_number() OVER (peers ORDER BY round(value, 9), s.cnpj) - 1)
                // count(*) OVER peers)::INT AS portfolio
    FROM screens AS s JOIN monthly_total_return AS r ON r.cnpj = s.cnpj AND r.end_date = s.date
    WHERE value > 0
    WINDOW peers AS (PARTITION BY indicator, r.month_start)
)
SELECT *, product(ifnull(mean_growth, 1))
              OVER (PARTITION BY indicator, portfolio ORDER BY month_start) AS cumulative_growth
FROM (
    SELECT h.indicator, h.portfolio, h.month_start, count(*) AS members,
           count(*) - count(earlier.cnpj) AS entrants, count(r.cnpj) AS priced_members,
           avg(r.total_growth) AS mean_growth
    FROM held AS h
    LEFT JOIN held AS earlier
           ON earlier.indicator = h.indicator AND earlier.portfolio = h.portfolio
          AND earlier.cnpj = h.cnpj AND earlier.month_start + INTERVAL 1 MONTH = h.month_start
    LEFT JOIN monthly_total_return AS r
           ON r.cnpj = h.cnpj AND r.month_start = h.month_start AND r.is_regular
    GROUP BY ALL
)
