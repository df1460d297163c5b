SELECT *, close_price::DOUBLE * cumulative_split_factor AS adjusted_close
FROM (
    SELECT DISTINCT ON (cnpj, date) cnpj, date, ticker, close_price, financial_volume,
           (SELECT ifnull(product(split_factor), 1) FROM stage_splits AS s
            WHERE s.cnpj = q.cnpj AND split_date >= date) AS cumulative_split_factor
    FROM fund_quotes AS q SEMI JOIN current_funds USING (cnpj)
    WHERE close_price > 0
    ORDER BY ticker_priority, ticker
)
