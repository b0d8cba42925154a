-- Rarities without a slot rate inside sets that have rates.
SELECT r.rarity, CAST(count(DISTINCT r.set_id) AS BIGINT) AS set_count
FROM card_registry r
WHERE r.rarity IS NOT NULL AND r.set_id IN (SELECT set_id FROM slot_rates)
  AND NOT EXISTS (SELECT 1 FROM slot_rates s WHERE s.set_id = r.set_id AND s.rarity = r.rarity)
GROUP BY 1
