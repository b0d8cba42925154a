-- Dollar errors of the no-change forecast on the test rows.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3),
reg AS (SELECT DISTINCT id AS card_id, coalesce(variant, 'normal') AS variant FROM card_registry),
lab AS (
  SELECT m.card_id, m.variant, m.price_date, m.p AS monthly_price,
    last_value(m.p) OVER (PARTITION BY m.card_id, m.variant ORDER BY m.price_date
      RANGE BETWEEN INTERVAL 1 DAY FOLLOWING AND INTERVAL 92 DAY FOLLOWING) AS next_3m_price
  FROM m),
labelled AS (
  SELECT l.*, ln(next_3m_price / monthly_price) AS return_3m,
    CASE WHEN price_date < DATE '2026-03-01' THEN 'train' ELSE 'test' END AS split
  FROM lab l JOIN reg USING (card_id, variant)
  WHERE monthly_price > 0 AND next_3m_price > 0)
SELECT CAST(count(*) AS BIGINT) AS test_rows, avg(abs(monthly_price - next_3m_price)) AS mae,
  sqrt(avg((monthly_price - next_3m_price) * (monthly_price - next_3m_price))) AS rmse
FROM labelled WHERE split = 'test'
