SELECT md5(ticker || '|' || date) AS quote_key, * FROM stage_quotes
