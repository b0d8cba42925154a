-- Per run date: tracked price entries that landed 4 days or more after the run date, their series,
-- the series with no on-time price that day, and the first and last late landing.
WITH f AS (
  SELECT run_date, fetched_at, payload, json_extract_string(payload, '$.id') AS card_id,
    fetched_at >= CAST(run_date + INTERVAL 4 DAY AS TIMESTAMPTZ) AS late
  FROM card_feed
  WHERE status = 200 AND (CASE WHEN json_valid(payload) THEN json_type(payload) END) = 'OBJECT'),
e AS (
  SELECT f.card_id, f.run_date, f.fetched_at, f.late, t.k AS variant,
    TRY_CAST(json_extract_string(payload, '$.tcgplayer.prices."' || t.k || '".market') AS DOUBLE) AS market
  FROM f, unnest(json_keys(payload, '$.tcgplayer.prices')) AS t(k)
  WHERE f.card_id IN (SELECT id FROM card_registry WHERE id IS NOT NULL)),
priced AS (SELECT * FROM e WHERE market IS NOT NULL AND market <> 0),
ontime AS (SELECT DISTINCT card_id, variant, run_date FROM priced WHERE NOT late)
SELECT l.run_date AS date, CAST(count(*) AS BIGINT) AS late_rows,
  CAST(count(DISTINCT l.card_id || chr(1) || l.variant) AS BIGINT) AS late_series,
  CAST(count(DISTINCT CASE WHEN o.card_id IS NULL THEN l.card_id || chr(1) || l.variant END) AS BIGINT)
    AS uncovered_series,
  min(l.fetched_at) AS first_fetched_at, max(l.fetched_at) AS last_fetched_at
FROM priced l
LEFT JOIN ontime o ON o.card_id = l.card_id AND o.variant = l.variant AND o.run_date = l.run_date
WHERE l.late
GROUP BY l.run_date
