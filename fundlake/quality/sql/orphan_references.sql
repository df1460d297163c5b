WITH registered AS (
    FROM staged_identifiers WHERE model IN ('stage_funds', 'stage_ticker_history')
), lost AS (
    SELECT model, day, ticker AS identifier, ticker IN (SELECT ticker FROM registered) AS is_known
    FROM staged_identifiers
    WHERE model = 'stage_quotes'
      AND ticker NOT IN (SELECT ticker FROM fund_tickers SEMI JOIN current_funds USING (cnpj))
    UNION ALL
    SELECT model, day, cnpj, cnpj IN (SELECT cnpj FROM registered)
    FROM staged_identifiers ANTI JOIN current_funds USING (cnpj)
    WHERE day IS NOT NULL AND cnpj IS NOT NULL
)
SELECT model, identifier, if(is_known, 'known', 'unknown') AS reason,
       count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM lost
GROUP BY ALL
