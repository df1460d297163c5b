WITH standing AS (
    SELECT DISTINCT ON (cnpj, month_start) * EXCLUDE (created_at, updated_at)
    FROM stage_monthly_reports
    ORDER BY updated_at DESC, created_at DESC, report_id DESC NULLS FIRST, net_worth DESC,
             shareholder_count DESC, share_count DESC, book_value_per_share DESC, ticker DESC,
             fund_type DESC
), month_ends AS (
    SELECT DISTINCT ON (cnpj, month_start)
           cnpj, date_trunc('month', date)::DATE AS month_start, date AS quote_date, close_price
    FROM fund_quotes
    ORDER BY ticker_priority, date DESC, ticker
)
SELECT md5(cnpj || '|' || month_start) AS monthly_history_key, *,
       if(book_value_per_share > 0, close_price / book_value_per_share, NULL) AS price_to_book_ratio
FROM standing LEFT JOIN month_ends USING (cnpj, month_start)
