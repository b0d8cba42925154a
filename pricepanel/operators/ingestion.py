"""Daily price ingestion from the landed card feed.

The daily append is idempotent: a set is *due* on a run date until any stored
daily row of that date belongs to it, and only due sets are read from the
feed, so running the same date twice appends nothing the second time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.columns import time_then_price
from pricepanel.sources.feed import latest_payload_per_card, parse_feed


def explode_daily_prices(feed: DataFrame, run_date) -> DataFrame:
    """Daily price rows of one run date: every variant with a market price neither NULL nor 0; no floor."""
    cards = latest_payload_per_card(parse_feed(feed), run_date)
    rows = cards.select("card", F.explode(F.col("card.tcgplayer.prices")).alias("variant", "px"))
    return (rows.filter(F.col("px.market").isNotNull() & (F.col("px.market") != 0))
            .select(F.col("card.id").alias("id"), "variant", F.col("px.market").alias("market_price"),
                    F.date_format(F.lit(run_date).cast("date"), "yyyy-MM-dd").alias("date")))


def id_set_prefixes(ids: DataFrame) -> DataFrame:
    """Every prefix of ``id`` that is followed by '-' in it, as ``set_id`` (distinct).

    Turns "which set ids does this card id start with, then '-'?" into an
    equi-join key, so due-set checks need no prefix scan over all pairs.
    """
    parts = F.split(F.col("id"), "-")
    prefixes = F.transform(F.sequence(F.lit(1), F.size(parts) - 1),
                           lambda i: F.array_join(F.slice(parts, F.lit(1), i), "-"))
    return (ids.filter(F.size(parts) > 1).select(F.explode(prefixes).alias("set_id")).distinct())


def sets_due(registry: DataFrame, stored_daily: DataFrame, run_date) -> DataFrame:
    """Distinct registry sets with no stored daily row on ``run_date`` whose id starts with ``set_id-``."""
    day = F.date_format(F.lit(run_date).cast("date"), "yyyy-MM-dd")
    done = id_set_prefixes(stored_daily.filter(F.col("date") == day).select("id"))
    return registry.select("set_id").distinct().join(done, "set_id", "left_anti")


def tracked_cards_only(feed: DataFrame, registry: DataFrame) -> DataFrame:
    """Usable feed rows whose card id is a registry id (any variant); repeated rows stay."""
    ids = registry.select(F.col("id").alias("card_id")).distinct()
    rows = parse_feed(feed).select("run_date", "fetched_at", "query_set", "page", "position",
                                   F.col("card.id").alias("card_id"))
    return rows.join(ids, "card_id", "left_semi").select("run_date", "fetched_at", "query_set", "page",
                                                         "position", "card_id")


def missing_daily_prices(feed: DataFrame, registry: DataFrame, stored_daily: DataFrame) -> DataFrame:
    """Every tracked price of the whole feed that no stored row of its card, variant and day holds.

    Late landings and sets stored in part count as well.  Repeats keep the
    payload fetched latest, then the higher market price.
    """
    ids = registry.select(F.col("id").alias("_id")).distinct()
    tracked = parse_feed(feed).join(ids, F.col("card.id") == F.col("_id"), "left_semi")
    rows = tracked.select("fetched_at", F.col("card.id").alias("id"), F.date_format("run_date", "yyyy-MM-dd").alias("date"),
                          F.explode("card.tcgplayer.prices").alias("variant", "px"))
    rows = rows.select("id", "variant", "date", "fetched_at", F.col("px.market").alias("market")).filter("market != 0")
    latest = rows.groupBy("id", "variant", "date").agg(
        F.max_by("market", time_then_price("fetched_at", "market")).alias("market_price"))
    return (latest.join(stored_daily, ["id", "variant", "date"], "left_anti")
            .select("id", "variant", "market_price", "date"))


def daily_rows_to_append(feed: DataFrame, registry: DataFrame, stored_daily: DataFrame, run_date) -> DataFrame:
    """The rows one run date adds: due sets only, tracked cards only, one row per card and variant.

    Repeats of a card and variant keep the payload fetched latest, then the
    higher market price.
    """
    due = sets_due(registry, stored_daily, run_date).select(F.col("set_id").alias("query_set"))
    parsed = parse_feed(feed.filter(F.col("run_date") == F.lit(run_date).cast("date")))
    parsed = parsed.join(due, "query_set", "left_semi")
    ids = registry.select(F.col("id").alias("_id")).distinct()
    tracked = parsed.join(ids, F.col("card.id") == F.col("_id"), "left_semi")
    rows = tracked.select("fetched_at", F.col("card.id").alias("id"),
                          F.explode(F.col("card.tcgplayer.prices")).alias("variant", "px"))
    rows = rows.filter(F.col("px.market").isNotNull() & (F.col("px.market") != 0))
    rows = rows.select("id", "variant", "fetched_at", F.col("px.market").alias("market"))
    return (rows.groupBy("id", "variant")
            .agg(F.max_by("market", time_then_price("fetched_at", "market")).alias("market_price"))
            .select("id", "variant", "market_price",
                    F.date_format(F.lit(run_date).cast("date"), "yyyy-MM-dd").alias("date")))
