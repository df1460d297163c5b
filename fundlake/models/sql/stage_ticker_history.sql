SELECT * EXCLUDE (source, payload, loaded_at, readable)
FROM typed_ticker_history
WHERE cnpj IS NOT NULL AND ticker IS NOT NULL
