"""Parsing of landed marketplace responses (the card feed and the set list).

A feed row is *usable* when its HTTP status is 200 and its payload text parses
as one JSON object; such payloads are parsed once with the declared card
schema.  Failed responses, error bodies and truncated payloads give no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.sources.schemas import CARD_PAYLOAD

FEED_COLUMNS = ["run_date", "fetched_at", "query_set", "page", "position"]


def usable_condition():
    return (F.col("status") == 200) & F.json_object_keys(F.col("payload")).isNotNull()


def parse_feed(feed: DataFrame) -> DataFrame:
    """Usable feed rows with the parsed card as ``card`` (declared schema)."""
    return (feed.filter(usable_condition())
            .select(*FEED_COLUMNS, F.from_json("payload", CARD_PAYLOAD).alias("card")))


def latest_payload_per_card(parsed: DataFrame, run_date=None) -> DataFrame:
    """One parsed card per card id: latest run date, then latest landing, then highest page and position.

    With ``run_date`` only that run's payloads count.  A partial aggregate, so
    responses landed twice collapse before the shuffle.
    """
    if run_date is not None:
        parsed = parsed.filter(F.col("run_date") == F.lit(run_date).cast("date"))
    order = F.struct("run_date", "fetched_at", "page", "position", "query_set")
    return (parsed.groupBy(F.col("card.id").alias("card_id"))
            .agg(F.max(order).alias("best"), F.max_by("card", order).alias("card"))
            .select("card_id", *[F.col(f"best.{c}").alias(c) for c in FEED_COLUMNS], "card"))


def card_columns() -> list:
    """Every registry column that a parsed card holds (all but variant and price)."""
    c = F.col("card")
    return [
        c["id"].alias("id"), c["name"].alias("name"), c["number"].alias("number"), c["rarity"].alias("rarity"),
        c["set"]["id"].alias("set_id"), c["set"]["name"].alias("set_name"),
        c["set"]["releaseDate"].alias("set_release_date"),
        c["images"]["small"].alias("image_small"), c["images"]["large"].alias("image_large"),
        c["tcgplayer"]["url"].alias("tcgplayer_url"),
        c["set"]["series"].alias("set_series"), c["set"]["images"]["symbol"].alias("set_image_symbol"),
        c["set"]["images"]["logo"].alias("set_image_logo"),
    ]


PAYLOAD_COLUMNS = ["run_date", "fetched_at", "query_set", "card_id", "name", "number", "rarity", "set_id", "set_name",
                   "set_series", "set_release_date", "tcgplayer_url", "variant", "market", "low", "mid", "high"]


def read_all_payloads(feed: DataFrame) -> DataFrame:
    """``PAYLOAD_COLUMNS`` with ``status`` and ``usable``: one row per price entry of a usable feed row.

    Cards without prices and unusable feed rows give one row without a price.
    """
    usable = F.coalesce(usable_condition(), F.lit(False))
    c = F.col("card")
    parsed = feed.select("run_date", "fetched_at", "query_set", "status", usable.alias("usable"),
                         F.when(usable, F.from_json("payload", CARD_PAYLOAD)).alias("card"))
    exploded = parsed.select("*", F.explode_outer(c["tcgplayer"]["prices"]).alias("variant", "px"))
    return exploded.select(
        "run_date", "fetched_at", "query_set", c["id"].alias("card_id"), c["name"].alias("name"),
        c["number"].alias("number"), c["rarity"].alias("rarity"), c["set"]["id"].alias("set_id"),
        c["set"]["name"].alias("set_name"), c["set"]["series"].alias("set_series"),
        c["set"]["releaseDate"].alias("set_release_date"), c["tcgplayer"]["url"].alias("tcgplayer_url"),
        "variant", F.col("px.market").alias("market"), F.col("px.low").alias("low"),
        F.col("px.mid").alias("mid"), F.col("px.high").alias("high"), "status", "usable")


def first_listed_sets(card_sets: DataFrame) -> DataFrame:
    """One row per set id from its smallest-position listing.

    Output ``set_id, name, series, release_date, image_symbol, image_logo``.
    """
    best = F.min(F.struct("position", "name", "series", "releaseDate", "images")).alias("first")
    return (card_sets.groupBy(F.col("id").alias("set_id")).agg(best)
            .select("set_id", F.col("first.name").alias("name"), F.col("first.series").alias("series"),
                    F.try_to_date(F.col("first.releaseDate"), "yyyy/MM/dd").alias("release_date"),
                    F.col("first.images.symbol").alias("image_symbol"),
                    F.col("first.images.logo").alias("image_logo")))
