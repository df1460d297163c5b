SELECT cnpj, date, previous.date AS previous_date,
       close_price::DOUBLE / previous.close_price AS raw_ratio,
       adjusted_close / previous.adjusted_close AS adjusted_ratio,
       (SELECT count(*) FROM stage_splits AS s
        WHERE s.cnpj = step.cnpj AND split_date >= previous.date
          AND split_date < date) AS split_notices,
       ticker != previous.ticker AS ticker_changed
FROM (
    SELECT *, lag(p) OVER (PARTITION BY cnpj ORDER BY date) AS previous FROM fund_daily_prices AS p
) AS step
WHERE adjusted_ratio > 1.8 + 1e-9 OR adjusted_ratio < 0.55 - 1e-9
