SELECT a.ticker, a.cnpj AS cnpj_a, b.cnpj AS cnpj_b,
       nullif(min(greatest(a.first_day, b.first_day)), DATE '-infinity') AS overlap_from,
       nullif(max(least(a.final_day, b.final_day)), DATE 'infinity') AS overlap_to
FROM ticker_claims AS a
JOIN ticker_claims AS b ON a.ticker = b.ticker AND a.cnpj < b.cnpj
WHERE a.ticker != '' AND a.first_day <= b.final_day AND b.first_day <= a.final_day
GROUP BY ALL
