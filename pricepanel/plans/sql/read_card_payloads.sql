-- One typed row per usable feed row and price entry; cards without prices give one NULL-price row.
WITH f AS (
  SELECT run_date, fetched_at, query_set, page, position, payload, json_extract_string(payload, '$.id') AS card_id
  FROM card_feed
  WHERE status = 200 AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'),
k AS (
  SELECT f.*, t.k AS variant FROM f, unnest(json_keys(payload, '$.tcgplayer.prices')) AS t(k)
  UNION ALL
  SELECT f.*, NULL FROM f WHERE coalesce(len(json_keys(payload, '$.tcgplayer.prices')), 0) = 0)
SELECT run_date, fetched_at, query_set, card_id, json_extract_string(payload, '$.name') AS name,
  json_extract_string(payload, '$.number') AS number, json_extract_string(payload, '$.rarity') AS rarity,
  json_extract_string(payload, '$.set.id') AS set_id, json_extract_string(payload, '$.set.name') AS set_name,
  json_extract_string(payload, '$.set.series') AS set_series,
  json_extract_string(payload, '$.set.releaseDate') AS set_release_date,
  json_extract_string(payload, '$.tcgplayer.url') AS tcgplayer_url, variant,
  TRY_CAST(json_extract_string(payload, '$.tcgplayer.prices."' || variant || '".market') AS DOUBLE) AS market,
  TRY_CAST(json_extract_string(payload, '$.tcgplayer.prices."' || variant || '".low') AS DOUBLE) AS low,
  TRY_CAST(json_extract_string(payload, '$.tcgplayer.prices."' || variant || '".mid') AS DOUBLE) AS mid,
  TRY_CAST(json_extract_string(payload, '$.tcgplayer.prices."' || variant || '".high') AS DOUBLE) AS high
FROM k
