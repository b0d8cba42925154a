-- Descriptive registry fields of every card and variant named in the forecast request log.
WITH reg AS (
  SELECT * FROM (
    SELECT id AS card_id, coalesce(variant, 'normal') AS v, *,
      row_number() OVER (PARTITION BY id, coalesce(variant, 'normal')
                         ORDER BY tcgplayer_market_price DESC NULLS LAST, name, number, rarity) AS rn
    FROM card_registry) WHERE rn = 1)
SELECT card_id, v AS variant, name, number, rarity, set_id, set_name, image_large, tcgplayer_url
FROM reg r WHERE EXISTS (SELECT 1 FROM forecast_requests q WHERE q.card_id = r.card_id AND q.variant = r.v)
