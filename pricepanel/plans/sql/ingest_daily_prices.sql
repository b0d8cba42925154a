-- Prices of 2026-05-20 for registry sets without stored rows that day, tracked cards only.
WITH f AS (
  SELECT run_date, fetched_at, query_set, page, position, payload, json_extract_string(payload, '$.id') AS card_id
  FROM card_feed
  WHERE status = 200 AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'),
due AS (
  SELECT DISTINCT set_id FROM card_registry r
  WHERE NOT EXISTS (SELECT 1 FROM daily_prices d WHERE d.date = '2026-05-20' AND starts_with(d.id, r.set_id || '-'))),
rows AS (
  SELECT f.card_id, f.fetched_at, t.k AS variant,
    TRY_CAST(json_extract_string(payload, '$.tcgplayer.prices."' || t.k || '".market') AS DOUBLE) AS market
  FROM f, unnest(json_keys(payload, '$.tcgplayer.prices')) AS t(k)
  WHERE f.run_date = DATE '2026-05-20' AND f.query_set IN (SELECT set_id FROM due)
    AND f.card_id IN (SELECT id FROM card_registry WHERE id IS NOT NULL))
SELECT card_id AS id, variant, arg_max(market, struct_pack(t := fetched_at, m := market)) AS market_price,
  '2026-05-20' AS date
FROM rows WHERE market IS NOT NULL AND market <> 0 GROUP BY 1, 2
