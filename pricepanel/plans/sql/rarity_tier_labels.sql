-- Display tier of each registry row by lower-cased rarity, common when unknown.
SELECT r.id, r.variant, r.rarity, coalesce(t.tier, 'common') AS tier
FROM card_registry r LEFT JOIN rarity_tiers t ON lower(r.rarity) = t.rarity
