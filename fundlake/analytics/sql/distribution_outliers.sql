WITH RECURSIVE passes AS (
    SELECT distribution_key, cnpj, base_date, adjusted_amount,
           0 AS removed_in_round, NULL::VARCHAR AS direction
    FROM fact_distributions WHERE adjusted_amount > 0
    UNION ALL
    SELECT distribution_key, cnpj, base_date, adjusted_amount, removed_in_round + 1,
           if(abs(distance) > 3 * spread + 1e-6, if(distance > 0, 'high', 'low'), NULL) AS verdict
    FROM (
        SELECT *, ln(adjusted_amount) - avg(ln(adjusted_amount)) OVER (PARTITION BY cnpj)
                   AS distance,
               stddev_pop(ln(adjusted_amount)) OVER (PARTITION BY cnpj) AS spread
        FROM passes WHERE direction IS NULL
    )
    QUALIFY count(verdict) OVER () > 0
)
FROM passes WHERE direction IS NOT NULL
