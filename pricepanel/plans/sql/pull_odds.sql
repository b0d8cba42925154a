-- Rows sharing each registry row's set and rarity, and the packs needed to pull that card.
WITH rates AS (SELECT set_id, rarity, first(packs_per_slot) AS packs_per_slot FROM slot_rates GROUP BY 1, 2),
counts AS (SELECT set_id, rarity, CAST(count(*) AS DOUBLE) AS n FROM card_registry WHERE rarity IS NOT NULL GROUP BY 1, 2)
SELECT r.id, r.variant, r.set_id, r.rarity, c.n AS cards_in_rarity_slot, c.n * rt.packs_per_slot AS packs_per_specific_card
FROM card_registry r
LEFT JOIN rates rt ON rt.set_id = r.set_id AND rt.rarity = r.rarity
LEFT JOIN counts c ON c.set_id = r.set_id AND c.rarity = r.rarity
