SELECT m.cnpj, m.month_start, m.net_worth, m.shareholder_count,
       m.net_worth::DOUBLE / if(a.net_worth > 0, a.net_worth, NULL) AS net_worth_ratio_1m,
       m.net_worth::DOUBLE / if(b.net_worth > 0, b.net_worth, NULL) AS net_worth_ratio_12m,
       m.shareholder_count::DOUBLE / if(a.shareholder_count > 0, a.shareholder_count, NULL)
           AS holder_ratio_1m,
       m.shareholder_count::DOUBLE / if(b.shareholder_count > 0, b.shareholder_count, NULL)
           AS holder_ratio_12m
FROM fund_monthly_history AS m
LEFT JOIN fund_monthly_history AS a
       ON a.cnpj = m.cnpj AND a.month_start = m.month_start - INTERVAL 1 MONTH
LEFT JOIN fund_monthly_history AS b
       ON b.cnpj = m.cnpj AND b.month_start = m.month_start - INTERVAL 12 MONTH
WHERE m.cnpj IS NOT NULL
