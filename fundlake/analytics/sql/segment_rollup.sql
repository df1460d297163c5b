SELECT month_start,
       CASE grouping(f.fund_type, segment)
           WHEN 0 THEN 'segment' WHEN 1 THEN 'type' ELSE 'market' END AS level,
       f.fund_type, segment, count(*) AS funds,
       sum(net_worth) AS net_worth, sum(shareholder_count) AS shareholder_count,
       median(price_to_book_ratio) FILTER (price_to_book_ratio > 0) AS median_price_to_book
FROM fund_monthly_history JOIN current_funds AS f USING (cnpj)
GROUP BY month_start, ROLLUP (f.fund_type, segment)
