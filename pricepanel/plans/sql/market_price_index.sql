-- Monthly index of the series priced in a month and in the month before it.
WITH RECURSIVE m AS (
  SELECT id, coalesce(variant, 'normal') AS variant, CAST(date AS DATE) AS d,
         arg_max(price, struct_pack(s := scraped_at, p := price)) AS p
  FROM monthly_prices GROUP BY 1, 2, 3),
s AS (
  SELECT id, variant, CAST(date_trunc('month', d) AS DATE) AS month, arg_max(p, d) AS p FROM m WHERE p IS NOT NULL GROUP BY 1, 2, 3),
n AS (SELECT month, row_number() OVER (ORDER BY month) AS i FROM (SELECT DISTINCT month FROM s)),
c AS (
  SELECT n.i, n.month, count(b.p) AS matched_series,
         sum(CASE WHEN b.p IS NOT NULL THEN CAST(a.p AS DECIMAL(18, 2)) END) AS now, sum(CAST(b.p AS DECIMAL(18, 2))) AS before
  FROM n JOIN s a USING (month) LEFT JOIN n q ON q.i = n.i - 1
  LEFT JOIN s b ON b.id = a.id AND b.variant = a.variant AND b.month = q.month
  GROUP BY 1, 2),
x AS (
  SELECT i, 100.0::DOUBLE AS price_index FROM c WHERE i = 1
  UNION ALL
  SELECT c.i, x.price_index * coalesce(c.now::DOUBLE / nullif(c.before, 0)::DOUBLE, 1.0) FROM x JOIN c ON c.i = x.i + 1)
SELECT month, matched_series, (now - before)::DOUBLE / nullif(before, 0)::DOUBLE AS change, price_index
FROM c JOIN x USING (i)
