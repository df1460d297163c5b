SELECT p.cnpj, date, adjusted_close, count(base_date) AS payments_12m,
       sum(adjusted_amount) AS distributions_per_share_12m,
       sum(adjusted_amount) / adjusted_close AS dividend_yield_12m
FROM fund_daily_prices AS p
LEFT JOIN fact_distributions AS d
       ON d.cnpj = p.cnpj AND base_date > date - INTERVAL 12 MONTH AND base_date <= date
GROUP BY p.cnpj, date, adjusted_close
