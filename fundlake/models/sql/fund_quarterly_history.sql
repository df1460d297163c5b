WITH standing AS (
    SELECT DISTINCT ON (cnpj, quarter_start) *,
           (SELECT sum(adjusted_amount) FROM fact_distributions AS d
            WHERE d.cnpj = r.cnpj AND date_trunc('quarter', base_date) = quarter_start) AS paid
    FROM stage_quarterly_reports AS r
    ORDER BY updated_at DESC, created_at DESC, report_id DESC NULLS FIRST, ffo DESC,
             net_income DESC, net_worth DESC, ticker DESC
)
SELECT md5(cnpj || '|' || quarter_start) AS quarterly_history_key,
       report_id, cnpj, ticker, quarter_start, ffo, net_income,
       ifnull(net_worth, monthly_net_worth) AS net_worth,
       paid AS distributions_per_share,
       if(ffo > 0, paid / ffo, NULL) AS distribution_to_ffo_ratio
FROM standing LEFT JOIN quarter_end_months USING (cnpj, quarter_start)
