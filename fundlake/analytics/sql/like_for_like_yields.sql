SELECT distribution_key, cnpj, base_date, adjusted_amount,
       base_close_price::DOUBLE * price_factor AS adjusted_price,
       distribution_yield AS published_yield,
       adjusted_amount / adjusted_price AS like_for_like_yield
FROM (
    SELECT *, (SELECT ifnull(product(split_factor), 1) FROM stage_splits AS s
               WHERE s.cnpj = d.cnpj AND split_date >= quote_date) AS price_factor
    FROM fact_distributions AS d
)
WHERE base_close_price > 0
