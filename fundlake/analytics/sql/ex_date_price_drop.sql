SELECT d.*, b.date AS before_date, b.adjusted_close AS price_before,
       a.date AS after_date, a.adjusted_close AS price_after,
       if(abs(price_before - price_after) / total_amount < 1e-9,
          0, (price_before - price_after) / total_amount) AS drop_ratio
FROM (
    SELECT cnpj, base_date, sum(adjusted_amount) AS total_amount FROM fact_distributions
    GROUP BY ALL
) AS d
ASOF JOIN fund_daily_prices AS b ON b.cnpj = d.cnpj AND base_date >= b.date
ASOF JOIN fund_daily_prices AS a ON a.cnpj = d.cnpj AND base_date < a.date
WHERE total_amount > 0 AND base_date - b.date <= 7 AND a.date - base_date <= 7
