SELECT source, count(loaded_at) AS row_count, max(loaded_at) AS last_loaded_at,
       floor(epoch(max(max(loaded_at)) OVER () - max(loaded_at)))::BIGINT AS seconds_behind,
       count(delay) AS timed_rows, count(*) FILTER (delay > 86400) AS late_rows,
       list_sort(list(delay))[(timed_rows * 50 + 99) // 100] AS median_lag,
       list_sort(list(delay))[(timed_rows * 99 + 99) // 100] AS p99_lag,
       max(delay) AS max_lag
FROM source_names LEFT JOIN (
    SELECT *, floor(epoch(loaded_at - updated_at))::BIGINT AS delay FROM all_payloads
) USING (source)
GROUP BY source
