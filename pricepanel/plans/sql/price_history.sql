-- Chart data of the series with the most monthly rows: monthly price and the month's daily mean.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3),
pick AS (
  SELECT card_id, variant FROM m GROUP BY 1, 2 ORDER BY count(*) DESC, card_id, variant LIMIT 1),
d AS (
  SELECT id AS card_id, variant, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS price_month,
         CAST(sum(CAST(market_price AS DECIMAL(12,2))) AS DOUBLE) / count(market_price) AS daily_price
  FROM (SELECT DISTINCT * FROM daily_prices) GROUP BY 1, 2, 3)
SELECT m.price_date, m.p AS monthly_price, d.daily_price
FROM m JOIN pick USING (card_id, variant)
LEFT JOIN d ON m.card_id = d.card_id AND m.variant = d.variant
  AND CAST(date_trunc('month', m.price_date) AS DATE) = d.price_month
ORDER BY m.price_date
