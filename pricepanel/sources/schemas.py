"""Declared schemas of every stored table and landed payload.

Tables are read with these schemas rather than inferred ones, so a column that
an older file lacks reads as NULL and a type drift fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


IMAGES_SET = _struct(("symbol", S), ("logo", S))

CARD_SETS = _struct(("position", I), ("id", S), ("name", S), ("series", S), ("printedTotal", I),
                    ("releaseDate", S), ("images", IMAGES_SET), ("updatedAt", S))

SET_RULES = _struct(("set_id", S), ("slug", S), ("is_specialty", B), ("name_strip", S))

SLOT_RATES = _struct(("set_id", S), ("rarity", S), ("packs_per_slot", D))

RARITY_TIERS = _struct(("rarity", S), ("tier", S))

CARD_REGISTRY = _struct(
    ("id", S), ("name", S), ("number", S), ("rarity", S), ("set_id", S), ("set_name", S),
    ("set_release_date", S), ("image_small", S), ("image_large", S), ("tcgplayer_url", S),
    ("variant", S), ("tcgplayer_market_price", D), ("is_specialty_set", L),
    ("packs_per_slot", D), ("cards_in_rarity_slot", D), ("packs_per_specific_card", D),
    ("set_series", S), ("set_image_symbol", S), ("set_image_logo", S))

REGISTRY_COLUMNS = [f.name for f in CARD_REGISTRY.fields]

CARD_FEED = _struct(("run_date", T.DateType()), ("fetched_at", T.TimestampType()), ("query_set", S),
                    ("page", I), ("status", I), ("position", I), ("payload", S))

MONTHLY_PRICES = _struct(("id", S), ("variant", S), ("date", S), ("price", D), ("scraped_at", S))

DAILY_PRICES = _struct(("id", S), ("variant", S), ("market_price", D), ("date", S))

PRICE_PAGES = _struct(("url", S), ("status", I), ("html", S), ("fetched_at", T.TimestampType()))

FORECAST_REQUESTS = _struct(("request_id", L), ("card_id", S), ("variant", S), ("price_date", T.DateType()),
                            ("requested_at", T.TimestampType()))

SEARCH_QUERIES = _struct(("query_id", L), ("query", S), ("page", I), ("searched_at", T.TimestampType()))

MONTHLY_INTEREST = _struct(("trend_date", T.DateType()), ("interest_score", D))

# Tables with a column per searched keyword, read with whatever columns they hold.
OPEN_TABLES = ["search_interest"]

TABLES: dict[str, T.StructType] = {
    "card_sets": CARD_SETS,
    "set_rules": SET_RULES,
    "slot_rates": SLOT_RATES,
    "rarity_tiers": RARITY_TIERS,
    "card_registry": CARD_REGISTRY,
    "card_feed": CARD_FEED,
    "monthly_prices": MONTHLY_PRICES,
    "daily_prices": DAILY_PRICES,
    "price_pages": PRICE_PAGES,
    "forecast_requests": FORECAST_REQUESTS,
    "search_queries": SEARCH_QUERIES,
}

# One card object of a marketplace card response.  Prices are a map from the
# variant name to that variant's price levels.
PRICE_LEVELS = _struct(("low", D), ("mid", D), ("high", D), ("market", D), ("directLow", D))

CARD_PAYLOAD = _struct(
    ("id", S), ("name", S), ("supertype", S), ("hp", S), ("number", S), ("rarity", S),
    ("set", _struct(("id", S), ("name", S), ("series", S), ("printedTotal", L), ("releaseDate", S),
                    ("images", IMAGES_SET))),
    ("images", _struct(("small", S), ("large", S))),
    ("tcgplayer", _struct(("url", S), ("updatedAt", S), ("prices", T.MapType(S, PRICE_LEVELS)))),
)
