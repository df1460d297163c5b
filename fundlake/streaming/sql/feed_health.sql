SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS row_count,
       count(*) FILTER (NOT readable) AS unreadable_rows,
       count(*) FILTER (readable AND NOT is_kept) AS rejected_rows,
       count(*) FILTER (is_kept AND loaded_at::DATE - date > 3) AS late_rows,
       count(*) FILTER (is_kept AND (
           high_price IS DISTINCT FROM list_max([high_price, open_price, close_price])
           OR low_price IS DISTINCT FROM list_min([low_price, open_price, close_price])
       )) AS repaired_rows
FROM (SELECT *, ticker IS NOT NULL AND date IS NOT NULL AS is_kept FROM typed_quotes)
GROUP BY ALL
