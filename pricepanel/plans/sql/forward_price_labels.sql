-- Latest price within the next 31, 92 and 183 days of each monthly price.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3)
SELECT card_id, variant, price_date,
  last_value(p) OVER (PARTITION BY card_id, variant ORDER BY price_date
    RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 31 DAY FOLLOWING) AS next_1m_price,
  last_value(p) OVER (PARTITION BY card_id, variant ORDER BY price_date
    RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 92 DAY FOLLOWING) AS next_3m_price,
  last_value(p) OVER (PARTITION BY card_id, variant ORDER BY price_date
    RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 183 DAY FOLLOWING) AS next_6m_price
FROM m
