-- Newest monthly row of the requested series on or before the requested date (or newest overall).
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3)
SELECT r.request_id, r.card_id, r.variant, max(m.price_date) AS feature_date, arg_max(m.p, m.price_date) AS monthly_price
FROM forecast_requests r JOIN m ON m.card_id = r.card_id AND m.variant = r.variant
  AND (r.price_date IS NULL OR m.price_date <= r.price_date)
GROUP BY 1, 2, 3
