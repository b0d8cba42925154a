-- Per tracked card, variant and run date: the earliest on-time landing's price (ties to the lower price).
WITH f AS (
  SELECT run_date, fetched_at, payload, json_extract_string(payload, '$.id') AS card_id
  FROM card_feed
  WHERE status = 200 AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'
    AND fetched_at < CAST(run_date + INTERVAL 4 DAY AS TIMESTAMPTZ)),
e AS (
  SELECT f.card_id, f.run_date, f.fetched_at, t.k AS variant,
    TRY_CAST(json_extract_string(payload, '$.tcgplayer.prices."' || t.k || '".market') AS DOUBLE) AS market
  FROM f, unnest(json_keys(payload, '$.tcgplayer.prices')) AS t(k)
  WHERE f.card_id IN (SELECT id FROM card_registry WHERE id IS NOT NULL))
SELECT card_id AS id, variant, arg_min(market, struct_pack(t := fetched_at, m := market)) AS market_price,
  run_date AS date
FROM e WHERE market IS NOT NULL AND market <> 0 GROUP BY card_id, variant, run_date
