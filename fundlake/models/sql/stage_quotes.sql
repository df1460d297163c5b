SELECT DISTINCT ON (ticker, date) * EXCLUDE (loaded_at)
FROM quote_versions
ORDER BY updated_at DESC, created_at DESC, financial_volume DESC, trade_count DESC,
         close_price DESC, open_price DESC, high_price DESC, low_price DESC
