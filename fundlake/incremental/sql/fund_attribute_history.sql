WITH observed AS (
    SELECT DISTINCT ON (cnpj, valid_from) cnpj, ifnull(updated_at, created_at) AS valid_from,
           struct_pack(ticker, fund_name, administrator, manager, segment, is_active) AS state
    FROM stage_funds
    WHERE valid_from IS NOT NULL
    ORDER BY updated_at DESC, created_at DESC, ticker, fund_id DESC, fund_name DESC, fund_type DESC,
             administrator DESC, manager DESC, segment DESC, is_active DESC
), changes AS (
    FROM observed
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cnpj ORDER BY valid_from)
)
SELECT cnpj, (row_number() OVER in_order)::INT AS version, state.*,
       valid_from, lead(valid_from) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (PARTITION BY cnpj ORDER BY valid_from)
