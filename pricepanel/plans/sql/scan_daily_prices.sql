-- Typed daily price rows; variant as stored.
SELECT id AS card_id, CAST(date AS DATE) AS price_date, market_price AS tcgplayer_market_price, variant
FROM daily_prices
