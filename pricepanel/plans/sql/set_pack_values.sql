-- Per set: the value that its cards add to an average booster pack at current prices.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3),
d AS (
  SELECT id AS card_id, variant, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS price_month,
         CAST(sum(CAST(market_price AS DECIMAL(12,2))) AS DOUBLE) / count(market_price) AS daily_price
  FROM (SELECT DISTINCT * FROM daily_prices) GROUP BY 1, 2, 3),
s AS (
  SELECT card_id, variant, max(price_date) AS price_date, arg_max(p, price_date) AS monthly_price,
         arg_min(p, price_date) AS launch_price, max(p) AS peak_price
  FROM m GROUP BY 1, 2),
reg AS (
  SELECT * FROM (
    SELECT id AS card_id, coalesce(variant, 'normal') AS v, *,
      row_number() OVER (PARTITION BY id, coalesce(variant, 'normal')
                         ORDER BY tcgplayer_market_price DESC NULLS LAST, name, number, rarity) AS rn
    FROM card_registry) WHERE rn = 1),
catalog AS (
  SELECT r.set_id, r.rarity, coalesce(d.daily_price, s.monthly_price) AS current_price
  FROM reg r
  LEFT JOIN s ON s.card_id = r.card_id AND s.variant = r.v
  LEFT JOIN d ON s.card_id = d.card_id AND s.variant = d.variant
    AND CAST(date_trunc('month', s.price_date) AS DATE) = d.price_month),
slots AS (
  SELECT DISTINCT set_id, rarity, packs_per_slot FROM slot_rates WHERE packs_per_slot > 0),
cards AS (
  SELECT c.set_id, c.rarity, c.current_price,
    coalesce(c.current_price, 0) / (packs_per_slot * count(*) OVER (PARTITION BY c.set_id, c.rarity)) AS adds
  FROM catalog c JOIN slots USING (set_id, rarity)),
rarities AS (
  SELECT set_id, rarity, round(sum(adds), 9) AS adds FROM cards GROUP BY ALL)
SELECT set_id, sum(adds) AS pack_value, count(*) AS card_count, count(*) - count(current_price) AS unpriced_cards,
  (SELECT r.rarity FROM rarities r WHERE r.set_id = cards.set_id ORDER BY r.adds DESC, r.rarity LIMIT 1) AS top_rarity
FROM cards GROUP BY set_id
