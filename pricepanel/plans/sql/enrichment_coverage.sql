-- Registry rows in total, flagged specialty, and with a slot rate.
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE is_specialty_set = 1) AS BIGINT) AS specialty_rows,
  CAST(count(packs_per_slot) AS BIGINT) AS rate_rows
FROM card_registry
