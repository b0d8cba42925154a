-- Variants priced strictly above 5 in each card's latest usable payload of 2026-05-31.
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
SELECT card_id AS id, json_extract_string(payload, '$.name') AS name, json_extract_string(payload, '$.number') AS number,
  json_extract_string(payload, '$.rarity') AS rarity, json_extract_string(payload, '$.set.id') AS set_id,
  json_extract_string(payload, '$.set.name') AS set_name, json_extract_string(payload, '$.set.releaseDate') AS set_release_date,
  json_extract_string(payload, '$.images.small') AS image_small, json_extract_string(payload, '$.images.large') AS image_large,
  json_extract_string(payload, '$.tcgplayer.url') AS tcgplayer_url, variant, market AS tcgplayer_market_price
FROM e WHERE market > 5.0
