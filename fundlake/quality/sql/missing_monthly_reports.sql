WITH expected AS (
    SELECT cnpj, latest, unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE
               AS month_start
    FROM (
        SELECT cnpj, min(month_start) AS earliest, max(max(month_start)) OVER () AS latest
        FROM stage_monthly_reports GROUP BY cnpj
    ) SEMI JOIN current_funds USING (cnpj)
), missing AS (
    SELECT *, month_start - to_months(row_number() OVER (PARTITION BY cnpj ORDER BY month_start))
               AS run
    FROM expected ANTI JOIN stage_monthly_reports USING (cnpj, month_start)
)
SELECT cnpj, min(month_start) AS first_month, max(month_start) AS last_month,
       count(*)::INT AS months_missing, bool_or(month_start = latest) AS is_open
FROM missing
GROUP BY cnpj, run
