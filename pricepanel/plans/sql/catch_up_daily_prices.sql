-- Tracked prices of the whole feed whose card, variant and day no stored row holds.
WITH f AS (
  SELECT run_date, fetched_at, payload, json_extract_string(payload, '$.id') AS id
  FROM card_feed
  WHERE status = 200 AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'),
rows AS (
  SELECT f.id, f.fetched_at, strftime(f.run_date, '%Y-%m-%d') AS date, t.k AS variant,
    TRY_CAST(json_extract_string(payload, '$.tcgplayer.prices."' || t.k || '".market') AS DOUBLE) AS market
  FROM f, unnest(json_keys(payload, '$.tcgplayer.prices')) AS t(k)
  WHERE f.id IN (SELECT id FROM card_registry WHERE id IS NOT NULL))
SELECT id, variant, arg_max(market, struct_pack(t := fetched_at, m := market)) AS market_price, date
FROM rows r WHERE market <> 0
  AND NOT EXISTS (SELECT 1 FROM daily_prices d WHERE d.id = r.id AND d.variant = r.variant AND d.date = r.date)
GROUP BY id, variant, date
