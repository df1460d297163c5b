SELECT DISTINCT ON (cnpj, quarter_start)
       cnpj, date_trunc('quarter', month_start)::DATE AS quarter_start, month_start,
       net_worth AS monthly_net_worth
FROM fund_monthly_history
WHERE net_worth IS NOT NULL
ORDER BY month_start DESC
