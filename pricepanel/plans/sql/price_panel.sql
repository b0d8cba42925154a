-- Monthly prices with registry metadata, the month's daily mean, launch price and running high.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3),
reg AS (
  SELECT * FROM (
    SELECT id AS card_id, coalesce(variant, 'normal') AS v, *,
      CAST(try_strptime(set_release_date, '%Y/%m/%d') AS DATE) AS release,
      row_number() OVER (PARTITION BY id, coalesce(variant, 'normal')
                         ORDER BY tcgplayer_market_price DESC NULLS LAST, name, number, rarity) AS rn
    FROM card_registry) WHERE rn = 1),
d AS (
  SELECT id AS card_id, variant, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS price_month,
         CAST(sum(CAST(market_price AS DECIMAL(12,2))) AS DOUBLE) / count(market_price) AS daily_price
  FROM (SELECT DISTINCT * FROM daily_prices) GROUP BY 1, 2, 3)
SELECT m.card_id, m.variant, m.price_date, m.p AS monthly_price, r.name, r.set_id, r.set_name,
  r.release AS set_release_date, r.rarity, r.is_specialty_set, r.packs_per_specific_card, d.daily_price,
  first_value(m.p) OVER (PARTITION BY m.card_id, m.variant ORDER BY m.price_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS launch_price,
  max(m.p) OVER (PARTITION BY m.card_id, m.variant ORDER BY m.price_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price_running_max
FROM m LEFT JOIN reg r ON r.card_id = m.card_id AND r.v = m.variant
LEFT JOIN d ON d.card_id = m.card_id AND d.variant = m.variant AND d.price_month = CAST(date_trunc('month', m.price_date) AS DATE)
