-- Top and bottom ten series by return over their last three recorded rows.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3),
lagged AS (
  SELECT *, lag(p, 3) OVER (PARTITION BY card_id, variant ORDER BY price_date) AS price_3m_ago FROM m),
newest AS (
  SELECT *, (p - price_3m_ago) / price_3m_ago AS return_3m FROM lagged
  WHERE p IS NOT NULL AND price_3m_ago IS NOT NULL AND price_3m_ago <> 0
  QUALIFY row_number() OVER (PARTITION BY card_id, variant ORDER BY price_date DESC) = 1),
reg AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant,
         first(name ORDER BY tcgplayer_market_price DESC NULLS LAST) AS name,
         first(set_name ORDER BY tcgplayer_market_price DESC NULLS LAST) AS set_name
  FROM card_registry GROUP BY 1, 2),
picked AS (
  SELECT 'top' AS side, row_number() OVER (ORDER BY return_3m DESC, card_id, variant) AS rank, * FROM newest
  QUALIFY rank <= 10
  UNION ALL
  SELECT 'bottom' AS side, row_number() OVER (ORDER BY return_3m ASC, card_id, variant) AS rank, * FROM newest
  QUALIFY rank <= 10)
SELECT side, CAST(rank AS BIGINT) AS rank, p.card_id, p.variant, r.name, r.set_name, price_date,
       p AS monthly_price, price_3m_ago, return_3m
FROM picked p LEFT JOIN reg r ON p.card_id = r.card_id AND p.variant = r.variant
