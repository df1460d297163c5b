SELECT cnpj, ticker, 1 AS ticker_priority FROM current_funds
UNION
SELECT cnpj, ticker, 2 FROM stage_ticker_history ANTI JOIN current_funds USING (cnpj, ticker)
