WITH quarters AS (
    SELECT q.cnpj, quarter_start, ffo,
           if(count(amount) = count(*) FILTER (share_count > 0),
              ifnull(sum(amount::DOUBLE * share_count::DOUBLE), 0), NULL) AS cash_paid
    FROM fund_quarterly_history AS q
    LEFT JOIN resolved_distributions AS d
           ON d.cnpj = q.cnpj AND date_trunc('quarter', base_date) = quarter_start
    LEFT JOIN fund_monthly_history AS m
           ON m.cnpj = d.cnpj AND date_trunc('month', base_date) = month_start
    WHERE q.cnpj IS NOT NULL
    GROUP BY q.cnpj, quarter_start, ffo
)
SELECT *, if(count(cash_paid) OVER recent = 4, sum(cash_paid) OVER recent, NULL) AS cash_paid_4q,
       if(count(ffo) OVER recent = 4, sum(ffo) OVER recent, NULL) AS ffo_4q,
       if(ffo_4q > 0, cash_paid_4q / ffo_4q, NULL) AS payout_ratio_4q
FROM quarters
WINDOW recent AS (PARTITION BY cnpj ORDER BY quarter_start RANGE INTERVAL 9 MONTH PRECEDING)
