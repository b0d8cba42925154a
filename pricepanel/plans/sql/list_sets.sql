-- Distinct set versions of the registry ordered by name, then id.
SELECT DISTINCT set_id, set_name AS name, set_series AS series, set_image_logo AS image_logo,
  set_image_symbol AS image_symbol
FROM card_registry
ORDER BY name, set_id, series NULLS LAST, image_logo NULLS LAST, image_symbol NULLS LAST
