SELECT cnpj, count(*) AS months, avg(total_growth) AS mean_growth,
       if(stddev_samp(market) < 1e-9, NULL, regr_slope(total_growth, market)) AS beta,
       if(stddev_samp(market) < 1e-9 OR stddev_samp(total_growth) < 1e-9,
          NULL, corr(total_growth, market)) AS correlation
FROM (
    SELECT *, avg(total_growth) OVER (PARTITION BY month_start) AS market
    FROM monthly_total_return WHERE is_regular
)
GROUP BY cnpj
HAVING count(*) >= 12
