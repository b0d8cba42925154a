-- Registry sets with no stored daily price row on 2026-05-17.
SELECT DISTINCT set_id FROM card_registry r
WHERE NOT EXISTS (SELECT 1 FROM daily_prices d WHERE d.date = '2026-05-17' AND starts_with(d.id, r.set_id || '-'))
