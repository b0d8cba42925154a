"""Catalog and market questions answered over the stored tables of one folder.

Each function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators import catalog as cat
from pricepanel.operators import market as mkt
from pricepanel.sources.prices import clean_monthly, daily_to_monthly as daily_means
from pricepanel.sources.registry import registry_by_key
from pricepanel.sources.tables import Tables


def _catalog(t: Tables) -> DataFrame:
    return cat.catalog_with_latest(t.card_registry, t.monthly_prices, t.daily_prices)


def catalog_with_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _catalog(Tables(spark, tables_dir)).select(*cat.CATALOG_COLUMNS)


def filter_catalog(spark: SparkSession, tables_dir: str, name="vor", set_id=None, variant=None,
                   rarity=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    rows = cat.catalog_with_latest(t.card_registry, t.monthly_prices, t.daily_prices,
                                   keep=lambda keyed: cat.filter_catalog(keyed, name, set_id, variant, rarity))
    return rows.select(*cat.CATALOG_COLUMNS)


def catalog_price_band(spark: SparkSession, tables_dir: str, min_price=10.0, max_price=100.0) -> DataFrame:
    rows = cat.filter_price_band(_catalog(Tables(spark, tables_dir)), min_price, max_price)
    return rows.select(*cat.CATALOG_COLUMNS)


def catalog_count(spark: SparkSession, tables_dir: str, name="vor", set_id=None, variant=None,
                  rarity=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    keyed = registry_by_key(t.card_registry)
    return cat.catalog_count(cat.filter_catalog(keyed, name, set_id, variant, rarity))


def paginate_catalog(spark: SparkSession, tables_dir: str, page=1, page_size=20) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.paginate_catalog(t.card_registry, t.monthly_prices, t.daily_prices, page, page_size)


def set_pack_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.set_pack_values(_catalog(t), t.slot_rates)


def card_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.card_metadata(t.card_registry, t.forecast_requests)


def card_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.card_variants(Tables(spark, tables_dir).card_registry)


def preferred_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.preferred_variant(Tables(spark, tables_dir).card_registry)


def list_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.list_sets(Tables(spark, tables_dir).card_registry)


def sets_by_series(spark: SparkSession, tables_dir: str, query="tide") -> DataFrame:
    return cat.sets_by_series(Tables(spark, tables_dir).card_registry, query)


def rarity_tier_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return cat.rarity_tier_labels(t.card_registry, t.rarity_tiers)


def most_recorded_series(monthly_raw: DataFrame) -> tuple[str, str]:
    """The series with the most stored monthly rows (ties by id, variant): a default chart to show."""
    row = (clean_monthly(monthly_raw).groupBy("card_id", "variant").count()
           .orderBy(F.desc("count"), "card_id", "variant").first())
    return row["card_id"], row["variant"]


def price_history(spark: SparkSession, tables_dir: str, card_id=None, variant=None, from_date=None,
                  to_date=None) -> DataFrame:
    """Chart data of one series; without a series given, the most recorded one."""
    t = Tables(spark, tables_dir)
    if card_id is None:
        card_id, variant = most_recorded_series(t.monthly_prices)
    return cat.price_history(t.monthly_prices, t.daily_prices, card_id, variant or "normal",
                             from_date, to_date)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mkt.latest_snapshot(clean_monthly(t.monthly_prices), daily_means(t.daily_prices))


def market_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.market_aggregates(clean_monthly(Tables(spark, tables_dir).monthly_prices))


def actual_movers(spark: SparkSession, tables_dir: str, k=10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mkt.actual_movers(clean_monthly(t.monthly_prices), registry_by_key(t.card_registry), k)


def market_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.market_price_index(clean_monthly(Tables(spark, tables_dir).monthly_prices))


def last_known_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.last_known_price(clean_monthly(Tables(spark, tables_dir).monthly_prices))


def price_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mkt.price_key_conflicts(Tables(spark, tables_dir).monthly_prices)


def daily_to_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_means(Tables(spark, tables_dir).daily_prices)


def export_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents of the registry, written as JSON lines (NULL fields kept) and returned."""
    from pricepanel import session
    from pricepanel.operators.search import search_documents
    from pricepanel.sources import sinks

    docs = search_documents(Tables(spark, tables_dir).card_registry)
    path = session.new_run_folder(spark, "search_documents")
    sinks.write_json_lines(docs, path)
    return spark.read.schema(docs.schema).json(path)


def search_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pricepanel.operators.search import search_catalog as run_search, search_documents

    t = Tables(spark, tables_dir)
    return run_search(search_documents(t.card_registry), t.search_queries)


def features_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mkt.features_as_of(clean_monthly(t.monthly_prices), t.forecast_requests)
