-- One row per listed set from its first listing.
SELECT id AS set_id, name, series, CAST(try_strptime(releaseDate, '%Y/%m/%d') AS DATE) AS release_date,
  images.symbol AS image_symbol, images.logo AS image_logo
FROM card_sets QUALIFY row_number() OVER (PARTITION BY id ORDER BY position) = 1
