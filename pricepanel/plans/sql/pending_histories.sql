-- Registered card and variant pairs without any stored monthly row (NULL variant matches NULL).
SELECT DISTINCT id AS card_id, variant FROM card_registry r
WHERE NOT EXISTS (SELECT 1 FROM monthly_prices m WHERE m.id = r.id AND m.variant IS NOT DISTINCT FROM r.variant)
