-- Every quote with a close, once for each fund that has or had its ticker.
SELECT cnpj, ticker_priority, ticker, date, close_price, financial_volume
FROM fund_tickers JOIN stage_quotes USING (ticker)
WHERE close_price IS NOT NULL
