-- Sets holding unpriced placeholder rows.
SELECT set_id, CAST(count(*) AS BIGINT) AS placeholder_rows FROM card_registry
WHERE tcgplayer_market_price IS NULL GROUP BY 1
