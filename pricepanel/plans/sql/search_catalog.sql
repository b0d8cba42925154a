-- Each logged query's page of documents whose words all start with the query's words.
WITH docs AS (
  SELECT id || '_' || coalesce(variant, 'normal') AS object_id,
    lower(concat_ws(' ', name, set_name, coalesce(variant, 'normal'), rarity)) AS txt
  FROM card_registry
  QUALIFY row_number() OVER (PARTITION BY id, coalesce(variant, 'normal')
    ORDER BY tcgplayer_market_price DESC NULLS LAST, variant DESC NULLS LAST, name DESC NULLS LAST,
             number DESC NULLS LAST, rarity DESC NULLS LAST, set_id DESC NULLS LAST, set_name DESC NULLS LAST) = 1),
dw AS (SELECT DISTINCT object_id, w FROM (SELECT object_id, unnest(string_split_regex(txt, '\s+')) AS w FROM docs) WHERE w <> ''),
q AS (
  SELECT query_id, page, list_filter(string_split_regex(lower(query), '\s+'), lambda x: x <> '') AS qw FROM search_queries),
qx AS (
  SELECT query_id, page, len(qw) AS n, unnest(qw) AS word, unnest(range(1, len(qw) + 1)) AS pos FROM q WHERE len(qw) > 0),
m AS (
  SELECT qx.query_id, qx.page, qx.n, qx.pos, d.object_id, max(CASE WHEN d.w = qx.word THEN 1 ELSE 0 END) AS exact
  FROM qx JOIN dw d ON starts_with(d.w, qx.word) GROUP BY 1, 2, 3, 4, 5),
per AS (
  SELECT query_id, page, object_id, sum(exact) AS exact_hits FROM m
  GROUP BY 1, 2, 3 HAVING count(*) = any_value(n)),
r AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY exact_hits DESC, object_id) AS rank FROM per)
SELECT query_id, CAST(rank AS BIGINT) AS rank, object_id, CAST(exact_hits AS BIGINT) AS exact_hits
FROM r WHERE rank > page * 10 AND rank <= page * 10 + 10
