-- Calendar-window moving averages, volatility, range, oscillators and above-average flags.
WITH m AS (
  SELECT id AS card_id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS price_date,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3),
w AS (
  SELECT card_id, variant, price_date, p,
    CAST(sum(CAST(p AS DECIMAL(12,2))) OVER w3 AS DOUBLE) / count(p) OVER w3 AS ma3,
    CAST(sum(CAST(p AS DECIMAL(12,2))) OVER w6 AS DOUBLE) / count(p) OVER w6 AS ma6,
    CAST(sum(CAST(p AS DECIMAL(12,2))) OVER w12 AS DOUBLE) / count(p) OVER w12 AS ma12,
    count(p) OVER w3 AS n3, sum(CAST(p AS DECIMAL(12,2))) OVER w3 AS s3,
    sum(CAST(p AS DECIMAL(12,2)) * CAST(p AS DECIMAL(12,2))) OVER w3 AS q3,
    max(p) OVER w6 AS hi6, min(p) OVER w6 AS lo6, max(p) OVER w3 AS hi3, min(p) OVER w3 AS lo3,
    CAST(p AS DECIMAL(12,2)) * count(p) OVER w3 > sum(CAST(p AS DECIMAL(12,2))) OVER w3 AS above_ma_3m,
    CAST(p AS DECIMAL(12,2)) * count(p) OVER w6 > sum(CAST(p AS DECIMAL(12,2))) OVER w6 AS above_ma_6m,
    CAST(p AS DECIMAL(12,2)) * count(p) OVER w12 > sum(CAST(p AS DECIMAL(12,2))) OVER w12 AS above_ma_12m
  FROM m
  WINDOW w3 AS (PARTITION BY card_id, variant ORDER BY price_date RANGE BETWEEN INTERVAL 3 MONTH PRECEDING AND CURRENT ROW),
         w6 AS (PARTITION BY card_id, variant ORDER BY price_date RANGE BETWEEN INTERVAL 6 MONTH PRECEDING AND CURRENT ROW),
         w12 AS (PARTITION BY card_id, variant ORDER BY price_date RANGE BETWEEN INTERVAL 12 MONTH PRECEDING AND CURRENT ROW)),
s AS (
  SELECT *, CASE WHEN n3 >= 2 THEN sqrt(greatest(CAST(CAST(n3 AS DECIMAL(10,0)) * q3 - s3 * s3 AS DOUBLE), 0)
                                       / CAST(n3 * (n3 - 1) AS DOUBLE)) END AS sd3
  FROM w)
SELECT card_id, variant, price_date, ma3 AS price_ma_3m, ma6 AS price_ma_6m, ma12 AS price_ma_12m,
  sd3 AS price_stddev_3m, hi6 AS price_6m_high, lo6 AS price_6m_low,
  CASE WHEN hi6 <> lo6 THEN (p - lo6) / (hi6 - lo6) END AS stochastic_k_6m,
  CASE WHEN hi3 <> lo3 THEN (p - lo3) / (hi3 - lo3) END AS stochastic_k_3m,
  above_ma_3m, above_ma_6m, above_ma_12m,
  CASE WHEN ma3 <> 0 THEN (p - ma3) / ma3 END AS price_vs_ma_3m,
  CASE WHEN ma6 <> 0 THEN (p - ma6) / ma6 END AS price_vs_ma_6m,
  CASE WHEN ma12 <> 0 THEN (p - ma12) / ma12 END AS price_vs_ma_12m,
  CASE WHEN p <> 0 THEN sd3 / p END AS price_cv_3m
FROM s
