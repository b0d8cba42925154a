-- Per price date: days since the latest scored set release and the summed score of the last 90 days.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3),
rs AS (
  SELECT DISTINCT id AS card_id, coalesce(variant, 'normal') AS variant, set_id,
    CAST(try_strptime(set_release_date, '%Y/%m/%d') AS DATE) AS set_release_date
  FROM card_registry WHERE try_strptime(set_release_date, '%Y/%m/%d') IS NOT NULL),
firsts AS (
  SELECT rs.card_id, rs.variant, rs.set_id, rs.set_release_date, arg_min(m.p, m.price_date) AS fp
  FROM rs JOIN m ON m.card_id = rs.card_id AND m.variant = rs.variant AND m.price_date >= rs.set_release_date
  GROUP BY 1, 2, 3, 4),
sc AS (
  SELECT set_id, set_release_date, CAST(sum(CAST(fp AS DECIMAL(12,2))) AS DOUBLE) / count(fp) AS score
  FROM firsts GROUP BY 1, 2),
dates AS (SELECT DISTINCT price_date FROM m)
SELECT dates.price_date, CAST(min(datediff('day', sc.set_release_date, dates.price_date)) AS BIGINT) AS days_since_recent_set_release,
  coalesce(sum(CASE WHEN datediff('day', sc.set_release_date, dates.price_date) BETWEEN 0 AND 90 THEN sc.score END), 0.0)
    AS hype_weighted_release_90d
FROM dates JOIN sc ON sc.set_release_date <= dates.price_date GROUP BY 1
