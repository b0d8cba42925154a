-- Listed sets the registry does not hold yet.
SELECT id AS set_id, name, series FROM card_sets
WHERE id NOT IN (SELECT set_id FROM card_registry WHERE set_id IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY position) = 1
