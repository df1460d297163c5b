SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start,
       any_value(open_price ORDER BY date) AS open_price,
       max(high_price) AS high_price, min(low_price) AS low_price,
       any_value(close_price ORDER BY date DESC) AS close_price,
       sum(financial_volume) AS financial_volume, sum(trade_count) AS trade_count,
       count(*) AS quote_days
FROM (SELECT *, unnest(['week', 'month', 'quarter']) AS grain FROM stage_quotes)
GROUP BY ALL
