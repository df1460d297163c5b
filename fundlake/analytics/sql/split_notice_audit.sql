SELECT * EXCLUDE (counted_once),
       CASE WHEN market_factor IS NULL THEN 'unpriced'
            WHEN market_factor / combined_factor BETWEEN 1 / 1.3 AND 1.3 THEN 'confirmed'
            WHEN market_factor / counted_once BETWEEN 1 / 1.3 AND 1.3 THEN 'repeated'
            WHEN market_factor * counted_once BETWEEN 1 / 1.3 AND 1.3 THEN 'inverted'
            ELSE 'contradicted' END AS verdict
FROM (
    SELECT s.*, product(stated_factor) OVER (PARTITION BY s.cnpj ORDER BY split_date DESC)
               AS cumulative_split_factor,
           if(b.date < a.date, b.date, NULL) AS quote_date_before,
           if(b.date < a.date, a.date, NULL) AS quote_date_after,
           if(b.date < a.date, product(stated_factor) OVER gap, NULL) AS combined_factor,
           a.close_price::DOUBLE / b.close_price AS market_factor,
           product(pow(stated_factor, 1 / notices)) OVER gap AS counted_once
    FROM (
        SELECT cnpj, split_date, count(*) AS notices, product(split_factor) AS stated_factor
        FROM stage_splits GROUP BY ALL
    ) AS s
    ASOF LEFT JOIN fund_daily_prices AS b ON b.cnpj = s.cnpj AND split_date >= b.date
    ASOF LEFT JOIN fund_daily_prices AS a ON a.cnpj = s.cnpj AND split_date < a.date
    WINDOW gap AS (PARTITION BY s.cnpj, b.date)
)
