SELECT model, row_key, split_part(verdict.key, ' ', 1) AS check_name,
       split_part(verdict.key, ' ', 2) AS subject
FROM gold_verdicts
WHERE is_row AND verdict.value AND check_name != 'unique'
