SELECT distribution_key, distribution_id, doc_id, n.cnpj, n.ticker, f.ticker AS current_ticker,
       fund_type, trading_code, base_date, payment_date, amount, distribution_type
FROM newest_notices AS n
JOIN current_funds AS f ON f.cnpj = n.cnpj
SEMI JOIN fund_tickers AS t ON t.cnpj = n.cnpj AND t.ticker = n.trading_code
