SELECT DISTINCT ON (distribution_key) *
FROM keyed_notices
ORDER BY updated_at DESC, created_at DESC, distribution_id DESC NULLS FIRST, amount DESC,
         payment_date DESC, ticker DESC, doc_id DESC, distribution_type DESC
