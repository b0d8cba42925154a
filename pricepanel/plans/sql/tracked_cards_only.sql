-- Usable feed rows of cards the registry tracks, matched on card id alone.
WITH f AS (
  SELECT run_date, fetched_at, query_set, page, position, payload, json_extract_string(payload, '$.id') AS card_id
  FROM card_feed
  WHERE status = 200 AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT')
SELECT run_date, fetched_at, query_set, page, position, card_id FROM f
WHERE card_id IN (SELECT id FROM card_registry WHERE id IS NOT NULL)
