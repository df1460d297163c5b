WITH typical AS (
    SELECT cnpj, date_trunc('quarter', base_date)::DATE AS quarter_start,
           median(adjusted_amount) AS amount
    FROM fact_distributions WHERE adjusted_amount > 0 GROUP BY ALL
)
SELECT t.cnpj, t.quarter_start, p.amount AS previous_amount, t.amount AS actual_amount
FROM typical AS t
JOIN typical AS p ON p.cnpj = t.cnpj AND p.quarter_start + INTERVAL 3 MONTH = t.quarter_start
