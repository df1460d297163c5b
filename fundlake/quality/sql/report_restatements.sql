SELECT restated.*, net_worth AS published_net_worth, net_worth - first_net_worth AS net_worth_change
FROM (
    SELECT cnpj, month_start, count(DISTINCT net_worth) AS distinct_values,
           min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
           first(net_worth ORDER BY loaded_at, net_worth) AS first_net_worth
    FROM monthly_arrivals
    WHERE net_worth IS NOT NULL
    GROUP BY ALL
    HAVING distinct_values > 1
) AS restated
JOIN fund_monthly_history USING (cnpj, month_start)
