SELECT ticker, days[1].date AS latest_date, days[1].close_price AS latest_close,
       days[2].date AS previous_date, days[2].close_price AS previous_close,
       if(latest_close > 0 AND previous_close > 0, latest_close::DOUBLE / previous_close, NULL)
           AS price_ratio
FROM (SELECT ticker, list(q ORDER BY date DESC) AS days FROM stage_quotes AS q GROUP BY ticker)
