SELECT cnpj, date, count(*) OVER recent AS trading_days,
       avg(financial_volume::DOUBLE) OVER recent AS average_volume,
       avg(adjusted_close) OVER recent AS average_price,
       if(stddev_samp(log_return) OVER recent < 1e-9, 0, stddev_samp(log_return) OVER recent)
           AS volatility
FROM (
    SELECT *, ln(adjusted_close / lag(adjusted_close) OVER (PARTITION BY cnpj ORDER BY date))
              AS log_return
    FROM fund_daily_prices
)
WINDOW recent AS (PARTITION BY cnpj ORDER BY date RANGE INTERVAL 89 DAY PRECEDING)
