-- Each loss is the difference between the rows that enter a step and those that leave it.
WITH reached AS (
    SELECT date_trunc('month', base_date)::DATE AS month_start, histogram_exact(step, range(7)) AS n
    FROM (
        SELECT 0::BIGINT AS step, base_date FROM typed_distributions
        UNION ALL SELECT 1, base_date FROM stage_distributions
        UNION ALL SELECT 2, base_date FROM keyed_notices
        UNION ALL SELECT 3, base_date FROM newest_notices
        UNION ALL SELECT 4, base_date FROM newest_notices SEMI JOIN current_funds USING (cnpj)
        UNION ALL SELECT 5, base_date FROM resolved_distributions
    )
    GROUP BY ALL
)
SELECT month_start,
       n[0]::BIGINT AS raw_rows,
       (n[0] - n[1])::BIGINT AS rejected,
       (n[1] - n[2])::BIGINT AS no_cnpj,
       (n[2] - n[3])::BIGINT AS superseded,
       (n[3] - n[4])::BIGINT AS no_current_fund,
       (n[4] - n[5])::BIGINT AS unknown_code,
       n[5]::BIGINT AS published
FROM reached
