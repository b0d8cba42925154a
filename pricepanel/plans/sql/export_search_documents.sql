-- One search document per registered card and variant (highest-priced row of a repeated key).
SELECT id || '_' || coalesce(variant, 'normal') AS object_id, id AS card_id, name,
  coalesce(variant, 'normal') AS variant, rarity, set_id, set_name, image_small
FROM card_registry
QUALIFY row_number() OVER (PARTITION BY id, coalesce(variant, 'normal')
  ORDER BY tcgplayer_market_price DESC NULLS LAST, variant DESC NULLS LAST, name DESC NULLS LAST,
           number DESC NULLS LAST, rarity DESC NULLS LAST, set_id DESC NULLS LAST, set_name DESC NULLS LAST) = 1
