-- Newest monthly row per series with its month's daily mean, first price and all-time high.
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
         arg_min(p, price_date) AS launch_price, max(p) AS price_running_max
  FROM m GROUP BY 1, 2)
SELECT s.card_id, s.variant, s.price_date, s.monthly_price, d.daily_price, s.launch_price, s.price_running_max
FROM s LEFT JOIN d ON s.card_id = d.card_id AND s.variant = d.variant
  AND CAST(date_trunc('month', s.price_date) AS DATE) = d.price_month
