SELECT DISTINCT ON (cnpj, market.date)
       cnpj, market.date, ticker, q.date AS quote_date, close_price,
       (market.date - q.date)::INT AS days_stale
FROM (SELECT DISTINCT date FROM stage_quotes) AS market
JOIN (
    SELECT *, lead(date, 1, DATE 'infinity') OVER (PARTITION BY cnpj, ticker ORDER BY date) AS until
    FROM fund_quotes SEMI JOIN current_funds USING (cnpj)
) AS q ON q.date <= market.date AND market.date < until
ORDER BY ticker_priority, q.date DESC, ticker
