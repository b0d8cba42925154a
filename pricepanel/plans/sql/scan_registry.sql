-- Typed registry rows: parsed release date, defaulted variant.
SELECT id AS card_id, name, number, rarity, set_id, set_name,
  CAST(try_strptime(set_release_date, '%Y/%m/%d') AS DATE) AS set_release_date,
  image_small, image_large, tcgplayer_url, coalesce(variant, 'normal') AS variant,
  tcgplayer_market_price, is_specialty_set, packs_per_specific_card
FROM card_registry
