-- Each monthly price over the mean price of its set on the same date.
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
    FROM card_registry) WHERE rn = 1),
ix AS (
  SELECT r.set_id, m.price_date, CAST(sum(CAST(m.p AS DECIMAL(12,2))) AS DOUBLE) / count(m.p) AS idx
  FROM m JOIN reg r ON r.card_id = m.card_id AND r.v = m.variant GROUP BY 1, 2)
SELECT m.card_id, m.variant, m.price_date, CASE WHEN ix.idx <> 0 THEN m.p / ix.idx END AS price_vs_set_index
FROM m LEFT JOIN reg r ON r.card_id = m.card_id AND r.v = m.variant
LEFT JOIN ix ON ix.set_id = r.set_id AND ix.price_date = m.price_date
