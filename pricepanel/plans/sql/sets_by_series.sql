-- Registry sets whose name contains "tide", grouped by series in name order.
WITH s AS (
  SELECT set_id, max(set_name) AS name, max(set_series) AS series FROM card_registry GROUP BY 1)
SELECT series, list(struct_pack(set_id := set_id, name := name) ORDER BY name, set_id) AS sets,
  CAST(count(*) AS BIGINT) AS set_count
FROM s WHERE contains(lower(name), 'tide') GROUP BY series
