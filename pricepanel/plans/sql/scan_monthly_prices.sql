-- Typed monthly price rows with a defaulted variant; repeats kept.
SELECT id AS card_id, CAST(date AS DATE) AS price_date, price AS nm_price,
  coalesce(variant, 'normal') AS variant, scraped_at
FROM monthly_prices
