-- Number of catalog rows whose name contains "vor" in any case.
SELECT CAST(count(*) AS BIGINT) AS total FROM (
  SELECT id, coalesce(variant, 'normal') AS v, first(name ORDER BY tcgplayer_market_price DESC NULLS LAST) AS name
  FROM card_registry GROUP BY 1, 2)
WHERE name ILIKE '%vor%'
