WITH month_ends AS (
    SELECT cnpj, date_trunc('month', date)::DATE AS month_start,
           max(date) AS end_date, arg_max(adjusted_close, date) AS end_price
    FROM fund_daily_prices GROUP BY ALL
), earned AS (
    SELECT *, if(previous IS NULL, NULL, (
        SELECT ifnull(sum(adjusted_amount), 0) FROM fact_distributions AS d
        WHERE d.cnpj = m.cnpj AND base_date >= previous.end_date AND base_date < end_date
    )) AS income
    FROM (
        SELECT *, lag(month_ends) OVER (PARTITION BY cnpj ORDER BY month_start) AS previous
        FROM month_ends
    ) AS m
)
SELECT * EXCLUDE (previous),
       (end_price + income) / previous.end_price AS total_growth,
       product(ifnull(total_growth, 1)) OVER (PARTITION BY cnpj ORDER BY month_start)
           AS cumulative_growth,
       (date_diff('month', previous.month_start, month_start) = 1
        AND total_growth BETWEEN 0.6 - 1e-9 AND 1.7 + 1e-9) IS TRUE AS is_regular
FROM earned
