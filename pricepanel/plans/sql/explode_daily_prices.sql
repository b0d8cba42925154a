-- Daily price rows of 2026-05-31: every variant with a market price neither NULL nor 0.
WITH f AS (
  SELECT run_date, fetched_at, query_set, page, position, payload, json_extract_string(payload, '$.id') AS card_id
  FROM card_feed
  WHERE status = 200 AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'),
l AS (
  SELECT * FROM f WHERE run_date = DATE '2026-05-31'
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY fetched_at DESC, page DESC, position DESC) = 1),
e AS (
  SELECT l.*, k AS variant,
    TRY_CAST(json_extract_string(payload, '$.tcgplayer.prices."' || k || '".market') AS DOUBLE) AS market
  FROM l, unnest(json_keys(payload, '$.tcgplayer.prices')) AS t(k))
SELECT card_id AS id, variant, market AS market_price, '2026-05-31' AS date
FROM e WHERE market IS NOT NULL AND market <> 0
