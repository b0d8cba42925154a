"""Card registry maintenance: flattening feed cards, enrichment, set details and refreshes.

The registry holds one row per tracked card and variant priced above a floor
at load time, plus unpriced placeholder rows (NULL variant and price) for cards
listed without prices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.sources.feed import card_columns, first_listed_sets, latest_payload_per_card, parse_feed
from pricepanel.sources.schemas import CARD_REGISTRY

MIN_PRICE = 5.0

VARIANT_COLUMNS = ["id", "name", "number", "rarity", "set_id", "set_name", "set_release_date", "image_small",
                   "image_large", "tcgplayer_url", "variant", "tcgplayer_market_price"]
PLACEHOLDER_COLUMNS = ["id", "name", "number", "rarity", "set_id", "set_name", "set_series", "set_release_date",
                       "set_image_symbol", "set_image_logo", "tcgplayer_url", "variant", "tcgplayer_market_price"]
RISEN_COLUMNS = ["id", "name", "number", "rarity", "set_id", "set_name", "set_series", "set_release_date", "image_small",
                 "image_large", "tcgplayer_url", "variant", "tcgplayer_market_price", "is_specialty_set", "packs_per_slot"]
BOOTSTRAP_COLUMNS = VARIANT_COLUMNS + ["is_specialty_set", "packs_per_slot", "cards_in_rarity_slot",
                                       "packs_per_specific_card"]


def _exploded(cards: DataFrame) -> DataFrame:
    """Latest cards with one row per price entry (``variant``, ``market``); entry-less cards keep one NULL row."""
    c = F.col("card")
    return cards.select("card", F.explode_outer(c["tcgplayer"]["prices"]).alias("variant", "px"))


def latest_cards(feed: DataFrame, run_date=None) -> DataFrame:
    """The latest usable payload per card id (of ``run_date`` when given), parsed."""
    return latest_payload_per_card(parse_feed(feed), run_date)


def variants_above_floor(cards: DataFrame, min_price: float = MIN_PRICE, require_url: bool = False) -> DataFrame:
    """One row per card of ``cards`` and variant whose market price is strictly above ``min_price``."""
    rows = _exploded(cards).filter(F.col("px.market") > F.lit(float(min_price)))
    if require_url:
        rows = rows.filter(F.col("card.tcgplayer.url").isNotNull())
    return rows.select(*card_columns(), "variant", F.col("px.market").alias("tcgplayer_market_price"))


def variants_with_placeholders(cards: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Variants above the floor plus one unpriced placeholder for a card listed with a URL and no prices.

    No URL: no row.  Prices present but none above the floor: no row.
    """
    rows = _exploded(cards.filter(F.col("card.tcgplayer.url").isNotNull()))
    rows = rows.filter(F.col("variant").isNull() | (F.col("px.market") > F.lit(float(min_price))))
    return rows.select(*card_columns(), "variant", F.col("px.market").alias("tcgplayer_market_price"))


def explode_registry_variants(feed: DataFrame, run_date=None, min_price: float = MIN_PRICE,
                              require_url: bool = False) -> DataFrame:
    """One row per card and variant whose market price is strictly above ``min_price``.

    Cards come from the usable payloads (of ``run_date`` when given), the
    latest per card id.  With ``require_url`` cards without a marketplace URL
    give nothing.
    """
    return variants_above_floor(latest_cards(feed, run_date), min_price, require_url).select(*VARIANT_COLUMNS)


def explode_with_placeholders(feed: DataFrame, run_date=None, min_price: float = MIN_PRICE) -> DataFrame:
    """Like the floor filter, plus one unpriced placeholder row for a card listed with a URL and no prices."""
    return variants_with_placeholders(latest_cards(feed, run_date), min_price).select(*PLACEHOLDER_COLUMNS)


def _specialty_lookup(rules: DataFrame) -> DataFrame:
    return rules.filter(F.col("is_specialty")).select(F.col("set_id").alias("_spec_set")).distinct()


def _rate_lookup(rates: DataFrame) -> DataFrame:
    # copies of one (set, rarity) carry the same rate; one row each
    return (rates.groupBy(F.col("set_id").alias("_rate_set"), F.col("rarity").alias("_rate_rarity"))
                      .agg(F.first("packs_per_slot").alias("_rate")))


def flag_specialty_sets(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``is_specialty_set``: 1 when the set has a rule marking it specialty, else 0."""
    spec = _specialty_lookup(rules)
    joined = rows.join(spec, rows.set_id == spec._spec_set, "left")
    return joined.withColumn("is_specialty_set", F.col("_spec_set").isNotNull().cast("long")).drop("_spec_set")


def lookup_slot_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Add ``packs_per_slot`` by exact set id and rarity; NULL when unmapped or rarity is NULL."""
    lookup = _rate_lookup(rates)
    joined = rows.join(lookup, (rows.set_id == lookup._rate_set) & (rows.rarity == lookup._rate_rarity), "left")
    return joined.withColumn("packs_per_slot", F.col("_rate")).drop("_rate_set", "_rate_rarity", "_rate")


def pull_odds(rows: DataFrame) -> DataFrame:
    """Add ``cards_in_rarity_slot`` (rows sharing set and rarity) and ``packs_per_specific_card``.

    Counts come from a partial aggregate joined back by (set, rarity), so a
    large set is counted map-side instead of in one window task.  Needs
    ``packs_per_slot``.
    """
    counts = (rows.filter(F.col("rarity").isNotNull())
              .groupBy(F.col("set_id").alias("_slot_set"), F.col("rarity").alias("_slot_rarity"))
              .agg(F.count(F.lit(1)).cast("double").alias("cards_in_rarity_slot")))
    joined = rows.join(counts, (rows.set_id == counts._slot_set) & (rows.rarity == counts._slot_rarity), "left")
    return (joined.drop("_slot_set", "_slot_rarity")
            .withColumn("packs_per_specific_card", F.col("cards_in_rarity_slot") * F.col("packs_per_slot")))


def enrich(rows: DataFrame, rules: DataFrame, rates: DataFrame) -> DataFrame:
    """Specialty flag, slot rate and pull odds for a batch of registry rows (counts cover this batch)."""
    return pull_odds(lookup_slot_rates(flag_specialty_sets(rows, rules), rates))


def bootstrap_registry(feed: DataFrame, rules: DataFrame, rates: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """A registry from scratch: the latest usable payload per card, variants above the floor, enriched."""
    rows = explode_registry_variants(feed, None, min_price, require_url=True)
    return enrich(rows, rules, rates).select(*BOOTSTRAP_COLUMNS)


def backfill_set_details(registry: DataFrame, card_sets: DataFrame) -> DataFrame:
    """Overwrite set series, symbol and logo from the set list (first listed row per set wins).

    Sets absent from the list get NULLs.  All other columns are kept and
    repeated rows stay repeated.  Spark joins the set list by its
    measured size.
    """
    sets = (first_listed_sets(card_sets).select(
        F.col("set_id").alias("_set"), F.col("series").alias("_series"),
        F.col("image_symbol").alias("_symbol"), F.col("image_logo").alias("_logo")))
    joined = registry.join(sets, registry.set_id == sets._set, "left")
    return joined.select(*[
        F.col("_series").alias(c) if c == "set_series" else
        F.col("_symbol").alias(c) if c == "set_image_symbol" else
        F.col("_logo").alias(c) if c == "set_image_logo" else F.col(c)
        for c in registry.columns])


def new_sets(card_sets: DataFrame, registry: DataFrame) -> DataFrame:
    """Sets listed in the set feed that the registry does not hold yet."""
    listed = first_listed_sets(card_sets).select("set_id", "name", "series")
    held = registry.select("set_id").distinct()
    return listed.join(held, "set_id", "left_anti")


def pending_price_sets(registry: DataFrame) -> DataFrame:
    """Sets holding unpriced placeholder rows, with their number."""
    return (registry.filter(F.col("tcgplayer_market_price").isNull()).groupBy("set_id")
            .agg(F.count(F.lit(1)).alias("placeholder_rows")))


def enrichment_coverage(registry: DataFrame) -> DataFrame:
    """Total rows, rows flagged specialty and rows with a slot rate."""
    return registry.agg(F.count(F.lit(1)).alias("total_rows"),
                        F.count(F.when(F.col("is_specialty_set") == 1, 1)).alias("specialty_rows"),
                        F.count("packs_per_slot").alias("rate_rows"))


def unmapped_rarities(registry: DataFrame, rates: DataFrame) -> DataFrame:
    """Rarities without a rate inside sets that have rates, with the number of such sets."""
    rated_sets = rates.select("set_id").distinct()
    pairs = rates.select("set_id", "rarity").distinct()
    rows = (registry.filter(F.col("rarity").isNotNull()).select("set_id", "rarity")
            .join(rated_sets, "set_id", "left_semi").join(pairs, ["set_id", "rarity"], "left_anti"))
    return rows.groupBy("rarity").agg(F.count_distinct("set_id").alias("set_count"))


def align_registry(rows: DataFrame) -> DataFrame:
    """Registry columns in stored order, NULL-filling missing ones with their declared types."""
    return rows.select(*[F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in CARD_REGISTRY.fields])


def append_registry(registry: DataFrame, new_rows: DataFrame, rules: DataFrame, rates: DataFrame) -> DataFrame:
    """Enrich only ``new_rows`` and append them by name, NULL-filling columns either side lacks."""
    enriched = enrich(new_rows.drop("is_specialty_set", "packs_per_slot", "cards_in_rarity_slot",
                                    "packs_per_specific_card"), rules, rates)
    return registry.unionByName(enriched, allowMissingColumns=True)


def replace_placeholders(registry: DataFrame, priced: DataFrame, rules: DataFrame, rates: DataFrame) -> DataFrame:
    """For sets with placeholders that now have priced rows: drop their placeholders, add the priced rows.

    ``priced`` holds floor-filtered feed rows (one per card and variant).  A
    new row replaces a registered row with the same key, so keys stay unique.
    """
    pending = pending_price_sets(registry).select("set_id")
    arriving = priced.join(pending, "set_id", "left_semi")
    ready = arriving.select("set_id").distinct()
    enriched = align_registry(enrich(arriving, rules, rates))
    in_ready = registry.join(ready.withColumn("_ready", F.lit(True)), "set_id", "left")
    kept = in_ready.filter(~(F.coalesce(F.col("_ready"), F.lit(False))
                             & F.col("tcgplayer_market_price").isNull())).drop("_ready")
    kept = kept.join(enriched.select("id", "variant"), ["id", "variant"], "left_anti")
    return align_registry(kept).unionByName(enriched)


def risen_variants(registry: DataFrame, cards: DataFrame, rules: DataFrame, rates: DataFrame,
                   min_price: float = MIN_PRICE) -> DataFrame:
    """Variants above the floor that the registry lacks, of cards in sets it holds.

    Cards with an unpriced placeholder are left to the registry refresh.
    """
    waiting = registry.filter(F.col("tcgplayer_market_price").isNull()).select("id")
    known = registry.select("id", F.coalesce("variant", F.lit("normal")).alias("variant"))
    rows = (variants_above_floor(cards, min_price, require_url=True)
            .join(registry.select("set_id").distinct(), "set_id", "left_semi")
            .join(waiting, "id", "left_anti").join(known, ["id", "variant"], "left_anti"))
    return lookup_slot_rates(flag_specialty_sets(rows, rules), rates)


def refresh_registry(registry: DataFrame, cards: DataFrame, card_sets: DataFrame, rules: DataFrame,
                     rates: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """The daily registry update from ``cards``, the run's latest payload per card (``latest_cards``).

    1. Replace placeholders of sets now priced in the feed.
    2. Add sets new to the feed (cards above the floor, placeholders for
       unpriced cards), enriched as their own batch.
    3. Overwrite set series and images from the set list.

    Both steps read ``cards``; callers materialize it once (a checkpoint), so
    the feed -- the largest input -- is parsed and reduced to one row per
    card a single time.
    """
    priced = variants_above_floor(cards, min_price, require_url=True)
    step1 = replace_placeholders(align_registry(registry), priced, rules, rates)
    fresh = new_sets(card_sets, step1).select("set_id")
    arrivals = variants_with_placeholders(cards, min_price).join(fresh, "set_id", "left_semi")
    step2 = align_registry(append_registry(step1, arrivals, rules, rates))
    return backfill_set_details(step2, card_sets)
