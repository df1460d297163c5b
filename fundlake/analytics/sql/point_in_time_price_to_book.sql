SELECT DISTINCT ON (p.cnpj, date) p.cnpj, date, close_price, month_start, book_value_per_share,
       if(book_value_per_share > 0, close_price / book_value_per_share, NULL) AS price_to_book_ratio
FROM fund_daily_prices AS p
LEFT JOIN monthly_arrivals AS r ON r.cnpj = p.cnpj AND loaded_at < date AND month_start <= date
ORDER BY month_start DESC, updated_at DESC, created_at DESC, report_id DESC NULLS FIRST,
         net_worth DESC, shareholder_count DESC, share_count DESC, book_value_per_share DESC
