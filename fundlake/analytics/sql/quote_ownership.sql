SELECT q.ticker, date, close_price,
       first(cnpj ORDER BY first_day DESC, cnpj) AS cnpj, count(DISTINCT c.cnpj) AS claimants
FROM stage_quotes AS q
LEFT JOIN ticker_claims AS c ON c.ticker = q.ticker AND date BETWEEN first_day AND final_day
GROUP BY ALL
