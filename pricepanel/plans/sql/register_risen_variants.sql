-- Variants above 5 of cards in registered sets that the registry lacks, without cards that still wait for a price.
WITH f AS (
  SELECT run_date, fetched_at, page, position, payload, json_extract_string(payload, '$.id') AS id
  FROM card_feed
  WHERE status = 200 AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'),
l AS (
  SELECT * FROM f
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_date DESC, fetched_at DESC, page DESC, position DESC) = 1),
e AS (
  SELECT l.*, k AS variant, json_extract_string(payload, '$.set.id') AS set_id, json_extract_string(payload, '$.rarity') AS rarity,
    TRY_CAST(json_extract_string(payload, '$.tcgplayer.prices."' || k || '".market') AS DOUBLE) AS market
  FROM l, unnest(json_keys(payload, '$.tcgplayer.prices')) AS t(k))
SELECT id, json_extract_string(payload, '$.name') AS name, json_extract_string(payload, '$.number') AS number, rarity, set_id,
  json_extract_string(payload, '$.set.name') AS set_name, json_extract_string(payload, '$.set.series') AS set_series,
  json_extract_string(payload, '$.set.releaseDate') AS set_release_date,
  json_extract_string(payload, '$.images.small') AS image_small, json_extract_string(payload, '$.images.large') AS image_large,
  json_extract_string(payload, '$.tcgplayer.url') AS tcgplayer_url, variant, market AS tcgplayer_market_price,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM set_rules s WHERE s.set_id = e.set_id AND s.is_specialty) THEN 1 ELSE 0 END AS BIGINT) AS is_specialty_set,
  (SELECT min(packs_per_slot) FROM slot_rates s WHERE s.set_id = e.set_id AND s.rarity = e.rarity) AS packs_per_slot
FROM e
WHERE market > 5.0 AND json_extract_string(payload, '$.tcgplayer.url') IS NOT NULL
  AND set_id IN (SELECT set_id FROM card_registry)
  AND id NOT IN (SELECT id FROM card_registry WHERE tcgplayer_market_price IS NULL)
  AND NOT EXISTS (SELECT 1 FROM card_registry r WHERE r.id = e.id AND coalesce(r.variant, 'normal') = e.variant)
