-- Date and value of the last monthly price of every series.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3)
SELECT card_id, variant, max(price_date) AS last_date, arg_max(p, price_date) AS last_price
FROM m WHERE p IS NOT NULL GROUP BY 1, 2
