-- Market totals over each series' newest monthly row.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3),
lagged AS (
  SELECT *,
    lag(p, 1) OVER w AS l1, lag(p, 3) OVER w AS l3, lag(p, 6) OVER w AS l6,
    lag(p, 12) OVER w AS l12, lag(p, 60) OVER w AS l60,
    row_number() OVER (PARTITION BY card_id, variant ORDER BY price_date DESC) AS rn
  FROM m WINDOW w AS (PARTITION BY card_id, variant ORDER BY price_date)),
t AS (
  SELECT count(*) AS total_cards, max(price_date) AS latest_date,
    CAST(round(sum(CAST(p AS DECIMAL(12,2))), 2) AS DOUBLE) AS market_cap,
    CAST(round(sum(CAST(l1 AS DECIMAL(12,2))), 2) AS DOUBLE) AS market_cap_1m,
    CAST(round(sum(CAST(l3 AS DECIMAL(12,2))), 2) AS DOUBLE) AS market_cap_3m,
    CAST(round(sum(CAST(l6 AS DECIMAL(12,2))), 2) AS DOUBLE) AS market_cap_6m,
    CAST(round(sum(CAST(l12 AS DECIMAL(12,2))), 2) AS DOUBLE) AS market_cap_12m,
    CAST(round(sum(CAST(l60 AS DECIMAL(12,2))), 2) AS DOUBLE) AS market_cap_5y
  FROM lagged WHERE rn = 1)
SELECT CAST(total_cards AS BIGINT) AS total_cards, latest_date, market_cap, market_cap_1m, market_cap_3m,
  market_cap_6m, market_cap_12m, market_cap_5y,
  CASE WHEN market_cap_1m <> 0 THEN (market_cap - market_cap_1m) / market_cap_1m END AS change_1m,
  CASE WHEN market_cap_3m <> 0 THEN (market_cap - market_cap_3m) / market_cap_3m END AS change_3m
FROM t
