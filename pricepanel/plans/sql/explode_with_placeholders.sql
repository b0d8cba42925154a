-- Variants above 5 of 2026-05-31 cards with a URL, plus one placeholder row per URL card without prices.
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
  FROM l, unnest(json_keys(payload, '$.tcgplayer.prices')) AS t(k)),
base AS (
  SELECT card_id AS id, json_extract_string(payload, '$.name') AS name, json_extract_string(payload, '$.number') AS number,
    json_extract_string(payload, '$.rarity') AS rarity, json_extract_string(payload, '$.set.id') AS set_id,
    json_extract_string(payload, '$.set.name') AS set_name, json_extract_string(payload, '$.set.series') AS set_series,
    json_extract_string(payload, '$.set.releaseDate') AS set_release_date,
    json_extract_string(payload, '$.set.images.symbol') AS set_image_symbol,
    json_extract_string(payload, '$.set.images.logo') AS set_image_logo,
    json_extract_string(payload, '$.tcgplayer.url') AS tcgplayer_url, payload
  FROM l WHERE json_extract_string(payload, '$.tcgplayer.url') IS NOT NULL)
SELECT b.id, b.name, b.number, b.rarity, b.set_id, b.set_name, b.set_series, b.set_release_date, b.set_image_symbol,
  b.set_image_logo, b.tcgplayer_url, e.variant, e.market AS tcgplayer_market_price
FROM base b JOIN e ON e.card_id = b.id WHERE e.market > 5.0
UNION ALL
SELECT b.id, b.name, b.number, b.rarity, b.set_id, b.set_name, b.set_series, b.set_release_date, b.set_image_symbol,
  b.set_image_logo, b.tcgplayer_url, NULL, NULL
FROM base b WHERE coalesce(len(json_keys(b.payload, '$.tcgplayer.prices')), 0) = 0
