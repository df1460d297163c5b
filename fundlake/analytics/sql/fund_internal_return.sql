WITH RECURSIVE holdings AS (
    SELECT cnpj, min(date) AS first_date, max(date) AS last_date,
           arg_min(adjusted_close, date) AS bought, arg_max(adjusted_close, date) AS sold
    FROM fund_daily_prices GROUP BY cnpj HAVING last_date - first_date >= 365
), flows (cnpj, years, cash) AS (
    SELECT cnpj, 0, -bought FROM holdings
    UNION ALL
    SELECT cnpj, (last_date - first_date) / 365, sold FROM holdings
    UNION ALL
    SELECT cnpj, (ifnull(payment_date, base_date) - first_date) / 365, adjusted_amount
    FROM holdings JOIN fact_distributions USING (cnpj)
    WHERE base_date >= first_date AND base_date < last_date
), brackets (cnpj, step, low, high) AS (
    SELECT cnpj, 0, 0.01::DOUBLE, 100::DOUBLE
    FROM flows GROUP BY cnpj
    HAVING sum(cash / pow(0.01, years)) >= 0 AND sum(cash / pow(100, years)) <= 0
    UNION ALL
    SELECT cnpj, step + 1, if(gain >= 0, middle, low), if(gain >= 0, high, middle)
    FROM (
        SELECT brackets.*, (low + high) / 2 AS middle,
               sum(cash / pow((low + high) / 2, years)) AS gain
        FROM brackets JOIN flows USING (cnpj) WHERE step < 60 GROUP BY ALL
    )
)
SELECT cnpj, first_date, last_date, count(*) - 2 AS payments, low AS annual_growth
FROM holdings JOIN flows USING (cnpj) LEFT JOIN (FROM brackets WHERE step = 60) USING (cnpj)
GROUP BY ALL
