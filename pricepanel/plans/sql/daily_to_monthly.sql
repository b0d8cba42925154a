-- Mean daily marketplace price per series and calendar month.
SELECT id AS card_id, variant, CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS price_month,
  CAST(sum(CAST(market_price AS DECIMAL(12,2))) AS DOUBLE) / count(market_price) AS daily_price,
  CAST(count(DISTINCT date) AS BIGINT) AS day_count
FROM (SELECT DISTINCT * FROM daily_prices) GROUP BY 1, 2, 3
