SELECT model, count(*) AS checks, count(*) FILTER (found > 0) AS failed_checks,
       sum(found)::BIGINT AS failures, max(found) = 0 AS passed
FROM (
    SELECT model, failures AS found FROM declared_check_failures
    UNION ALL SELECT 'fund_quarterly_history', count(*) FROM quarterly_fill_audit WHERE violated
    UNION ALL SELECT 'catalog', count(*) FROM column_name_audit WHERE denied AND layer != 'raw'
)
GROUP BY model
