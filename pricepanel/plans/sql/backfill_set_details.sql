-- Registry rows with set series and images overwritten from each set's first listing.
WITH s AS (
  SELECT id, series, images.symbol AS symbol, images.logo AS logo
  FROM card_sets QUALIFY row_number() OVER (PARTITION BY id ORDER BY position) = 1)
SELECT r.id, r.variant, r.set_id, s.series AS set_series, s.symbol AS set_image_symbol, s.logo AS set_image_logo
FROM card_registry r LEFT JOIN s ON s.id = r.set_id
