SELECT *, 100 * product(weighted_growth) OVER (PARTITION BY segment ORDER BY month_start)
           AS index_level
FROM (
    SELECT segment, r.month_start, count(*) AS members,
           weighted_avg(total_growth, net_worth::DOUBLE) AS weighted_growth
    FROM monthly_total_return AS r
    JOIN current_funds AS f ON f.cnpj = r.cnpj
    JOIN fund_monthly_history AS m
      ON m.cnpj = r.cnpj AND m.month_start = r.month_start - INTERVAL 1 MONTH
    WHERE is_regular AND net_worth > 0
    GROUP BY segment, r.month_start
)
