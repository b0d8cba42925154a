-- 1 when the registry row's set is marked specialty, else 0.
SELECT id, variant, set_id,
  CAST(CASE WHEN EXISTS (SELECT 1 FROM set_rules s WHERE s.set_id = r.set_id AND s.is_specialty) THEN 1 ELSE 0 END AS BIGINT) AS is_specialty_set
FROM card_registry r
