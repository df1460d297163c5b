WITH RECURSIVE pairs AS (
    SELECT DISTINCT cnpj, ticker
    FROM staged_identifiers
    WHERE model IN ('stage_funds', 'stage_ticker_history')
      AND ticker SIMILAR TO '[A-Z0-9]{4,8}' AND cnpj SIMILAR TO '[0-9]{14}'
), reachable (cnpj, other) AS (
    SELECT cnpj, cnpj FROM pairs
    UNION
    SELECT r.cnpj, b.cnpj
    FROM reachable AS r JOIN pairs AS a ON a.cnpj = r.other JOIN pairs AS b ON b.ticker = a.ticker
)
SELECT r.cnpj, min(other) AS group_id,
       count(DISTINCT other) AS group_funds, count(DISTINCT ticker) AS group_tickers
FROM reachable AS r JOIN pairs ON pairs.cnpj = r.other
GROUP BY r.cnpj
