-- Packs-per-slot rate of each registry row by exact set and rarity.
WITH rates AS (SELECT set_id, rarity, first(packs_per_slot) AS packs_per_slot FROM slot_rates GROUP BY 1, 2)
SELECT r.id, r.variant, r.set_id, r.rarity, rt.packs_per_slot
FROM card_registry r LEFT JOIN rates rt ON rt.set_id = r.set_id AND rt.rarity = r.rarity
