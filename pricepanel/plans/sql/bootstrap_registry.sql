-- Registry from scratch: latest usable payload per card, variants above 5 with a URL, enriched.
WITH f AS (
  SELECT run_date, fetched_at, query_set, page, position, payload, json_extract_string(payload, '$.id') AS card_id
  FROM card_feed
  WHERE status = 200 AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'),
l AS (
  SELECT * FROM f
  QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY run_date DESC, fetched_at DESC, page DESC, position DESC) = 1),
e AS (
  SELECT l.*, k AS variant,
    TRY_CAST(json_extract_string(payload, '$.tcgplayer.prices."' || k || '".market') AS DOUBLE) AS market
  FROM l, unnest(json_keys(payload, '$.tcgplayer.prices')) AS t(k)),
rows AS (
  SELECT card_id AS id, json_extract_string(payload, '$.name') AS name, json_extract_string(payload, '$.number') AS number,
  json_extract_string(payload, '$.rarity') AS rarity, json_extract_string(payload, '$.set.id') AS set_id,
  json_extract_string(payload, '$.set.name') AS set_name, json_extract_string(payload, '$.set.releaseDate') AS set_release_date,
  json_extract_string(payload, '$.images.small') AS image_small, json_extract_string(payload, '$.images.large') AS image_large,
  json_extract_string(payload, '$.tcgplayer.url') AS tcgplayer_url, variant, market AS tcgplayer_market_price
  FROM e WHERE market > 5.0 AND json_extract_string(payload, '$.tcgplayer.url') IS NOT NULL),
rates AS (SELECT set_id, rarity, first(packs_per_slot) AS packs_per_slot FROM slot_rates GROUP BY 1, 2),
counts AS (SELECT set_id, rarity, CAST(count(*) AS DOUBLE) AS n FROM rows WHERE rarity IS NOT NULL GROUP BY 1, 2)
SELECT r.*,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM set_rules s WHERE s.set_id = r.set_id AND s.is_specialty) THEN 1 ELSE 0 END AS BIGINT) AS is_specialty_set,
  rt.packs_per_slot, c.n AS cards_in_rarity_slot, c.n * rt.packs_per_slot AS packs_per_specific_card
FROM rows r
LEFT JOIN rates rt ON rt.set_id = r.set_id AND rt.rarity = r.rarity
LEFT JOIN counts c ON c.set_id = r.set_id AND c.rarity = r.rarity
