-- Series and dates stored with more than one monthly row.
SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
  CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT price) AS BIGINT) AS distinct_prices,
  min(price) AS min_price, max(price) AS max_price
FROM monthly_prices GROUP BY 1, 2, 3 HAVING count(*) > 1
