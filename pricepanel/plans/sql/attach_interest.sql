-- Each monthly price with its calendar month's interest score.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3),
wk AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS trend_date,
    CASE WHEN (kw_trading_cards IS NOT NULL)::INT + (kw_card_prices IS NOT NULL)::INT + (kw_booster_box IS NOT NULL)::INT > 0
      THEN (0.0 + coalesce(kw_trading_cards, 0) + coalesce(kw_card_prices, 0) + coalesce(kw_booster_box, 0))
           / ((kw_trading_cards IS NOT NULL)::INT + (kw_card_prices IS NOT NULL)::INT + (kw_booster_box IS NOT NULL)::INT) END AS s
  FROM search_interest),
mi AS (
  SELECT CAST(g.trend_date AS DATE) AS trend_date, a.interest_score
  FROM (SELECT generate_series AS trend_date FROM generate_series(
          (SELECT CAST(min(trend_date) AS TIMESTAMP) FROM wk), (SELECT CAST(max(trend_date) AS TIMESTAMP) FROM wk), INTERVAL 1 MONTH)) g
  LEFT JOIN (SELECT trend_date, avg(s) AS interest_score FROM wk GROUP BY 1) a ON CAST(g.trend_date AS DATE) = a.trend_date)
SELECT m.card_id, m.variant, m.price_date, mi.interest_score
FROM m LEFT JOIN mi ON mi.trend_date = CAST(date_trunc('month', m.price_date) AS DATE)
