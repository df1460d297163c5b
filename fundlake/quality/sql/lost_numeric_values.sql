-- A stand-in row per source keeps the fields of an empty table in the list.
WITH readings AS (
    SELECT source, readable, unnest([
        ('open_price', open_price, open_price_json_type, open_price_under_any_key),
        ('close_price', close_price, close_price_json_type, close_price_under_any_key),
        ('high_price', high_price, high_price_json_type, high_price_under_any_key),
        ('low_price', low_price, low_price_json_type, low_price_under_any_key),
        ('financial_volume', financial_volume,
         financial_volume_json_type, financial_volume_under_any_key),
        ('trade_count', trade_count, trade_count_json_type, trade_count_under_any_key)
    ]) AS reading
    FROM (FROM typed_quotes UNION ALL BY NAME SELECT 'raw_quotes' AS source)
    UNION ALL
    SELECT source, readable, unnest([
        ('amount', amount, amount_json_type, amount_under_any_key)
    ]) AS reading
    FROM (FROM typed_distributions UNION ALL BY NAME SELECT 'raw_distributions' AS source)
    UNION ALL
    SELECT source, readable, unnest([
        ('net_worth', net_worth, net_worth_json_type, net_worth_under_any_key),
        ('shareholder_count', shareholder_count,
         shareholder_count_json_type, shareholder_count_under_any_key),
        ('share_count', share_count, share_count_json_type, share_count_under_any_key),
        ('stated_book_value', stated_book_value,
         stated_book_value_json_type, stated_book_value_under_any_key)
    ]) AS reading
    FROM (
        FROM typed_fii_monthly_reports UNION ALL FROM typed_fiagro_monthly_reports
        UNION ALL BY NAME FROM source_names WHERE source LIKE '%monthly%'
    )
)
SELECT source, field,
       count(*) FILTER (readable AND kind IS NULL) AS absent,
       count(*) FILTER (kind = 'NULL') AS json_null,
       count(*) FILTER (kind != 'NULL' AND number IS NULL) AS invalid,
       count(number) AS parsed,
       count(fallback) FILTER (number IS NULL) AS recoverable
FROM (
    SELECT *, reading[1] AS field, reading[2] AS number, reading[3] AS kind, reading[4] AS fallback
    FROM readings
)
GROUP BY ALL
