SELECT DISTINCT ticker, cnpj,
       ifnull(valid_from, DATE '-infinity') AS first_day,
       ifnull(valid_to, DATE 'infinity') AS final_day
FROM stage_ticker_history
WHERE cnpj != '' AND first_day <= final_day
