-- Sorted distinct variants of each registered card.
SELECT id AS card_id, list_sort(list(DISTINCT coalesce(variant, 'normal'))) AS variants
FROM card_registry GROUP BY 1
