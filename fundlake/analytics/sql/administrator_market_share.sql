SELECT *, net_worth::DOUBLE / sum(net_worth) OVER (PARTITION BY month_start) AS market_share,
       rank() OVER (PARTITION BY month_start ORDER BY net_worth DESC)::INT AS place
FROM (
    SELECT month_start, administrator, count(*) AS funds, sum(net_worth) AS net_worth
    FROM fund_monthly_history AS m
    ASOF JOIN fund_attribute_history AS v
      ON v.cnpj = m.cnpj AND month_start + INTERVAL 1 MONTH >= valid_from
    WHERE m.net_worth > 0
    GROUP BY ALL
)
WHERE administrator IS NOT NULL
