WITH RECURSIVE paying AS (
    SELECT cnpj, date_trunc('month', base_date)::DATE AS month_start, sum(adjusted_amount) AS paid
    FROM fact_distributions GROUP BY ALL HAVING paid > 0
), walked AS (
    SELECT m.*, m.month_start AS first_month, false AS is_cut
    FROM paying AS m
    ANTI JOIN paying AS p ON p.cnpj = m.cnpj AND p.month_start + INTERVAL 1 MONTH = m.month_start
    UNION ALL
    SELECT m.*, first_month, m.paid / p.paid < 0.9 - 1e-9
    FROM paying AS m
    JOIN walked AS p ON p.cnpj = m.cnpj AND p.month_start + INTERVAL 1 MONTH = m.month_start
)
SELECT cnpj, first_month, max(month_start) AS last_month, count(*)::INT AS months,
       sum(paid) AS total_amount, (count(*) FILTER (is_cut))::INT AS cuts
FROM walked
GROUP BY ALL
