SELECT distribution_key, distribution_id, doc_id, cnpj, ticker AS original_ticker, current_ticker,
       fund_type, trading_code, base_date, payment_date, amount,
       amount::DOUBLE * factor AS adjusted_amount,
       factor AS cumulative_split_factor,
       base.date AS quote_date,
       base.close_price AS base_close_price,
       if(base_close_price > 0 AND adjusted_amount <= base_close_price,
          adjusted_amount / base_close_price, NULL) AS distribution_yield,
       distribution_type
FROM (
    SELECT *,
           (SELECT ifnull(product(split_factor), 1) FROM stage_splits AS s
            WHERE s.cnpj = d.cnpj AND split_date >= base_date) AS factor,
           (SELECT first(q ORDER BY ticker_priority, date DESC, q.ticker) FROM fund_quotes AS q
            WHERE q.cnpj = d.cnpj AND date <= base_date) AS base
    FROM resolved_distributions AS d
)
