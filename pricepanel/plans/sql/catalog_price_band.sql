-- Catalog rows whose latest daily price lies within 10 and 100 inclusive.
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
    FROM card_registry) WHERE rn = 1)
SELECT r.card_id, r.v AS variant, r.name, r.number, r.rarity, r.set_id, r.set_name, r.image_small,
  s.launch_price, s.peak_price, s.monthly_price, d.daily_price, coalesce(d.daily_price, s.monthly_price) AS current_price
FROM reg r
LEFT JOIN s ON s.card_id = r.card_id AND s.variant = r.v
LEFT JOIN d ON s.card_id = d.card_id AND s.variant = d.variant
  AND CAST(date_trunc('month', s.price_date) AS DATE) = d.price_month
WHERE d.daily_price >= 10.0 AND d.daily_price <= 100.0
