-- Days since the set release and month of year of each monthly price.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3),
reg AS (
  SELECT * FROM (
    SELECT id AS card_id, coalesce(variant, 'normal') AS v, *,
      CAST(try_strptime(set_release_date, '%Y/%m/%d') AS DATE) AS release,
      row_number() OVER (PARTITION BY id, coalesce(variant, 'normal')
                         ORDER BY tcgplayer_market_price DESC NULLS LAST, name, number, rarity) AS rn
    FROM card_registry) WHERE rn = 1)
SELECT m.card_id, m.variant, m.price_date, CAST(datediff('day', r.release, m.price_date) AS BIGINT) AS days_since_release,
  CAST(month(m.price_date) AS BIGINT) AS month_of_year
FROM m LEFT JOIN reg r ON r.card_id = m.card_id AND r.v = m.variant
