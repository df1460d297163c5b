WITH depths AS (
    SELECT cnpj, date, max(adjusted_close) OVER (PARTITION BY cnpj ORDER BY date) AS peak_price,
           adjusted_close / peak_price AS depth
    FROM fund_daily_prices
), troughs AS (
    SELECT DISTINCT ON (cnpj) *, min(depth) OVER (PARTITION BY cnpj) AS trough_ratio
    FROM depths
    QUALIFY depth <= trough_ratio * (1 + 1e-12)
    ORDER BY date
)
SELECT t.cnpj, min(p.date) AS peak_date, peak_price, t.date AS trough_date, trough_ratio,
       min(p.date) FILTER (p.date > t.date AND trough_ratio < 1 - 1e-12) AS recovery_date
FROM troughs AS t
JOIN fund_daily_prices AS p ON p.cnpj = t.cnpj AND adjusted_close >= peak_price * (1 - 1e-12)
GROUP BY ALL
