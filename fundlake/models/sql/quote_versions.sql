SELECT ticker, date, open_price,
       list_max([high_price, open_price, close_price]) AS high_price,
       list_min([low_price, open_price, close_price]) AS low_price,
       close_price, financial_volume, trade_count, created_at, updated_at, loaded_at
FROM typed_quotes
WHERE ticker IS NOT NULL AND date IS NOT NULL
