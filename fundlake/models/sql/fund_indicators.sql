SELECT f.cnpj, f.ticker, f.fund_name, f.fund_type, f.segment,
       q.date AS latest_quote_date, q.close_price AS latest_close_price,
       m.month_start AS latest_month_start,
       m.net_worth, m.shareholder_count, m.book_value_per_share,
       if(q.close_price > 0 AND m.book_value_per_share > 0,
          q.close_price / m.book_value_per_share, NULL) AS price_to_book_ratio,
       paid AS distributions_per_share_12m,
       if(q.close_price > 0, paid / q.close_price, NULL) AS dividend_yield_12m
FROM dim_funds AS f
LEFT JOIN (SELECT DISTINCT ON (ticker) * FROM stage_quotes ORDER BY date DESC) AS q
       ON q.ticker = f.ticker
LEFT JOIN (SELECT DISTINCT ON (cnpj) * FROM fund_monthly_history ORDER BY month_start DESC) AS m
       ON m.cnpj = f.cnpj
LEFT JOIN LATERAL (
    SELECT sum(adjusted_amount) AS paid
    FROM fact_distributions
    WHERE current_ticker = f.ticker AND base_date > q.date - INTERVAL 12 MONTH
      AND base_date <= q.date
) ON true
