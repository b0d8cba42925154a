-- Primary and fallback chart-page URLs of every registered card and variant.
WITH reg AS (
  SELECT id AS card_id, variant, name, number, set_id, set_name FROM card_registry
  QUALIFY row_number() OVER (PARTITION BY id, variant ORDER BY tcgplayer_market_price DESC NULLS LAST, name DESC,
                             number DESC, set_id DESC, set_name DESC) = 1),
vs AS (SELECT * FROM (VALUES ('normal', ''), ('unlimited', ''), ('unlimitedHolofoil', ''), ('holofoil', 'holo'),
  ('reverseHolofoil', 'reverse-holo'), ('1stEdition', '1st-edition'), ('1stEditionHolo', '1st-edition'),
  ('1stEditionHolofoil', '1st-edition')) t(v, s)),
parts AS (
  SELECT r.card_id, r.variant,
    'https://charts.example.test/game/cards-' || coalesce(ru.slug, replace(lower(replace(regexp_replace(regexp_replace(regexp_replace(replace(regexp_replace(strip_accents(r.set_name), '[^\x00-\x7F]', '', 'g'), '''', '%27'), '-+', '-', 'g'), '^-+', '', 'g'), '-+$', '', 'g'), '.', '')), ' ', '-')) || '/'
      || replace(lower(replace(regexp_replace(regexp_replace(regexp_replace(replace(regexp_replace(strip_accents(CASE WHEN ru.name_strip IS NULL THEN r.name ELSE regexp_replace(r.name, ru.name_strip, '') END), '[^\x00-\x7F]', '', 'g'), '''', '%27'), '-+', '-', 'g'), '^-+', '', 'g'), '-+$', '', 'g'), '.', '')), ' ', '-') AS base,
    replace(lower(replace(regexp_replace(regexp_replace(regexp_replace(replace(regexp_replace(strip_accents(r.number), '[^\x00-\x7F]', '', 'g'), '''', '%27'), '-+', '-', 'g'), '^-+', '', 'g'), '-+$', '', 'g'), '.', '')), ' ', '-') AS num, coalesce(vs.s, '') AS vslug
  FROM reg r LEFT JOIN set_rules ru ON ru.set_id = r.set_id LEFT JOIN vs ON vs.v = r.variant),
frontier AS (
  SELECT card_id, variant,
    CASE WHEN vslug <> '' THEN base || '-' || vslug || '-' || num ELSE base || '-' || num END AS primary_url,
    CASE WHEN vslug <> '' THEN base || '-' || num END AS fallback_url
  FROM parts)
SELECT card_id, variant, primary_url, fallback_url FROM frontier
