SELECT model, split_part(verdict.key, ' ', 1) AS check_name,
       split_part(verdict.key, ' ', 2) AS subject,
       count(*) FILTER (is_row AND verdict.value) AS failures
FROM bronze_verdicts
GROUP BY ALL
