"""Registry and ingestion jobs over the stored tables of one folder.

Jobs that change a table write a new version of it (or append to their own
copy) under the session's table store; the input folder is only read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel import session
from pricepanel.operators import ingestion as ing
from pricepanel.operators import registry as reg
from pricepanel.sources import feed as fd
from pricepanel.sources import schemas, sinks
from pricepanel.sources.tables import Tables

log = logging.getLogger(__name__)

FEED_RUN_DATE = "2026-05-31"
INGEST_RUN_DATE = "2026-05-20"
DUE_RUN_DATE = "2026-05-17"


def read_card_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed payload rows, parsed and stored once; the ``unusable_feed_rows`` table counts the other feed rows by status."""
    store = session.table_store(spark)
    path = sinks.write_snapshot(fd.read_all_payloads(Tables(spark, tables_dir).card_feed), f"{store}/card_payloads")
    rows = spark.read.parquet(path)
    unusable = rows.filter(~F.col("usable")).groupBy("status").agg(F.count(F.lit(1)).alias("rows"))
    counts = spark.read.parquet(sinks.write_snapshot(unusable, f"{store}/unusable_feed_rows")).collect()  # one per HTTP status
    log.info("unusable feed rows by status: %s", {r["status"]: r["rows"] for r in counts})
    return rows.filter("usable").select(*fd.PAYLOAD_COLUMNS)


def read_set_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.first_listed_sets(Tables(spark, tables_dir).card_sets)


def explode_registry_variants(spark: SparkSession, tables_dir: str, run_date=FEED_RUN_DATE,
                              min_price=reg.MIN_PRICE) -> DataFrame:
    return reg.explode_registry_variants(Tables(spark, tables_dir).card_feed, run_date, min_price)


def explode_with_placeholders(spark: SparkSession, tables_dir: str, run_date=FEED_RUN_DATE,
                              min_price=reg.MIN_PRICE) -> DataFrame:
    return reg.explode_with_placeholders(Tables(spark, tables_dir).card_feed, run_date, min_price)


def explode_daily_prices(spark: SparkSession, tables_dir: str, run_date=FEED_RUN_DATE) -> DataFrame:
    return ing.explode_daily_prices(Tables(spark, tables_dir).card_feed, run_date)


def registry_root(spark: SparkSession) -> str:
    return f"{session.table_store(spark)}/card_registry"


def store_registry(spark: SparkSession, registry: DataFrame, root: str | None = None) -> DataFrame:
    """Write the registry as a new table version and return the stored version."""
    path = sinks.write_snapshot(reg.align_registry(registry), root or registry_root(spark))
    return spark.read.schema(schemas.CARD_REGISTRY).parquet(path)


def bootstrap_registry(spark: SparkSession, tables_dir: str, min_price=reg.MIN_PRICE) -> DataFrame:
    """Build the registry from the whole feed and store it as the registry's newest version; return it."""
    t = Tables(spark, tables_dir)
    built = reg.bootstrap_registry(t.card_feed, t.set_rules, t.slot_rates, min_price)
    return store_registry(spark, built).select(*reg.BOOTSTRAP_COLUMNS)


def backfill_set_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    stored = store_registry(spark, reg.backfill_set_details(t.card_registry, t.card_sets))
    return stored.select("id", "variant", "set_id", "set_series", "set_image_symbol", "set_image_logo")


def flag_specialty_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.flag_specialty_sets(t.card_registry.select("id", "variant", "set_id"), t.set_rules)


def lookup_slot_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.lookup_slot_rates(t.card_registry.select("id", "variant", "set_id", "rarity"), t.slot_rates)


def pull_odds(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = reg.lookup_slot_rates(t.card_registry.select("id", "variant", "set_id", "rarity"), t.slot_rates)
    return reg.pull_odds(rows).select("id", "variant", "set_id", "rarity", "cards_in_rarity_slot",
                                      "packs_per_specific_card")


def new_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.new_sets(t.card_sets, t.card_registry)


def pending_price_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.pending_price_sets(Tables(spark, tables_dir).card_registry)


def enrichment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reg.enrichment_coverage(Tables(spark, tables_dir).card_registry)


def unmapped_rarities(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reg.unmapped_rarities(t.card_registry, t.slot_rates)


def run_cards(spark: SparkSession, feed: DataFrame, run_date) -> DataFrame:
    """The run's latest payload per card, checkpointed: the registry refresh reads it in several places."""
    session.checkpoint_dir(spark)
    return reg.latest_cards(feed, run_date).checkpoint(eager=True)


def replace_placeholders(spark: SparkSession, tables_dir: str, run_date=FEED_RUN_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    priced = reg.variants_above_floor(run_cards(spark, t.card_feed, run_date), reg.MIN_PRICE, require_url=True)
    return reg.replace_placeholders(t.card_registry, priced, t.set_rules, t.slot_rates)


def append_registry(spark: SparkSession, tables_dir: str, run_date=FEED_RUN_DATE) -> DataFrame:
    """Append the feed's rows of sets new to the registry (with placeholders), enriched as one batch."""
    t = Tables(spark, tables_dir)
    fresh = reg.new_sets(t.card_sets, t.card_registry).select("set_id")
    cards = run_cards(spark, t.card_feed, run_date)
    arrivals = reg.variants_with_placeholders(cards).join(fresh, "set_id", "left_semi")
    return reg.append_registry(t.card_registry, arrivals, t.set_rules, t.slot_rates)


def refresh_registry(spark: SparkSession, tables_dir: str, run_date=FEED_RUN_DATE) -> DataFrame:
    """The daily registry update, stored as a new registry version."""
    t = Tables(spark, tables_dir)
    refreshed = reg.refresh_registry(t.card_registry, run_cards(spark, t.card_feed, run_date), t.card_sets,
                                     t.set_rules, t.slot_rates)
    return store_registry(spark, refreshed)


def tracked_cards_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ing.tracked_cards_only(t.card_feed, t.card_registry)


def sets_due_today(spark: SparkSession, tables_dir: str, run_date=DUE_RUN_DATE) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ing.sets_due(t.card_registry, t.daily_prices, run_date)


def stored_daily_prices(spark: SparkSession, tables_dir: str, appended_root: str) -> DataFrame:
    """The given daily prices plus every row appended under ``appended_root``."""
    base = Tables(spark, tables_dir).daily_prices
    if not sinks.path_exists(spark, appended_root):
        return base
    appended = spark.read.schema(schemas.DAILY_PRICES).option("basePath", appended_root).parquet(appended_root)
    return base.unionByName(appended.select(*base.columns))


def ingest_daily_prices_into(spark: SparkSession, tables_dir: str, appended_root: str,
                             run_date=INGEST_RUN_DATE) -> DataFrame:
    """Append one run date's prices under ``appended_root`` (partitioned by date); return what was added.

    The rows are materialized (checkpointed) before they are written, so the
    due-set check and the append see the same input even when the target is
    also read.
    """
    t = Tables(spark, tables_dir)
    session.checkpoint_dir(spark)
    rows = ing.daily_rows_to_append(t.card_feed, t.card_registry,
                                    stored_daily_prices(spark, tables_dir, appended_root), run_date)
    rows = rows.checkpoint(eager=True)
    if not rows.isEmpty():
        sinks.append_partitioned(rows, appended_root, "date")
    return rows


def catch_up_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every tracked price of the landed feed that the daily prices lack; return all rows so added."""
    t = Tables(spark, tables_dir)
    session.checkpoint_dir(spark)
    path = session.input_folder(spark, "daily_price_repairs", tables_dir)
    stored = t.daily_prices.unionByName(sinks.read_appended(spark, path, schemas.DAILY_PRICES))
    return sinks.append_new(spark, ing.missing_daily_prices(t.card_feed, t.card_registry, stored), path)


def register_risen_variants(spark: SparkSession, tables_dir: str, min_price=reg.MIN_PRICE) -> DataFrame:
    """Register variants of tracked sets that have risen above the floor; return all rows so added.

    The registry with these rows is stored as its newest version.
    """
    t = Tables(spark, tables_dir)
    session.checkpoint_dir(spark)
    path = session.input_folder(spark, "risen_variants", tables_dir)
    held = sinks.read_appended(spark, path, schemas.CARD_REGISTRY)
    registry = t.card_registry.unionByName(held)
    risen = reg.risen_variants(registry, reg.latest_cards(t.card_feed), t.set_rules, t.slot_rates, min_price)
    added = sinks.append_new(spark, reg.align_registry(risen), path)
    store_registry(spark, t.card_registry.unionByName(added))
    return added.select(*reg.RISEN_COLUMNS)


def ingest_daily_prices(spark: SparkSession, tables_dir: str, run_date=INGEST_RUN_DATE) -> DataFrame:
    """Append one run date's prices to the input folder's appended prices; return the rows held for that date.

    A repeated call appends nothing and returns the same rows.
    """
    root = session.input_folder(spark, "daily_prices", tables_dir)
    added = ingest_daily_prices_into(spark, tables_dir, root, run_date)
    if not sinks.path_exists(spark, root):
        return added
    held = spark.read.schema(schemas.DAILY_PRICES).parquet(root)
    return held.filter(F.col("date") == str(run_date)).select(*added.columns)
