"""Feature-mart jobs over the stored tables of one folder.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame; the
building jobs also store their table as a new version in the table store.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession

from pricepanel import session
from pricepanel.operators import indicators as ind
from pricepanel.operators import mart as mt
from pricepanel.sources import schemas, sinks
from pricepanel.sources.prices import clean_monthly, daily_to_monthly
from pricepanel.sources.registry import registry_by_key, scan_registry as scan_registry_rows
from pricepanel.sources.prices import scan_daily_prices as scan_daily_rows
from pricepanel.sources.prices import scan_monthly_prices as scan_monthly_rows
from pricepanel.sources.tables import Tables, table_path

# Tables the mart is computed from.
MART_INPUTS = ["monthly_prices", "card_registry", "daily_prices", "search_interest"]
# Part of every stored mart's key; change it whenever the mart's definition changes.
MART_VERSION = "mart-v1"


def scan_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_registry_rows(Tables(spark, tables_dir).card_registry)


def scan_monthly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_monthly_rows(Tables(spark, tables_dir).monthly_prices)


def scan_daily_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_daily_rows(Tables(spark, tables_dir).daily_prices)


def moving_average_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.moving_average_features(clean_monthly(Tables(spark, tables_dir).monthly_prices))


def lag_return_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.lag_return_features(clean_monthly(Tables(spark, tables_dir).monthly_prices))


def forward_price_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ind.forward_price_labels(clean_monthly(Tables(spark, tables_dir).monthly_prices))


def calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mt.calendar_features(clean_monthly(t.monthly_prices), registry_by_key(t.card_registry, ["set_release_date"]))


def price_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mt.price_panel(clean_monthly(t.monthly_prices), registry_by_key(t.card_registry, mt.REGISTRY_FIELDS),
                          daily_to_monthly(t.daily_prices))


def set_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mt.set_price_index(clean_monthly(t.monthly_prices), registry_by_key(t.card_registry, ["set_id"]))


def price_vs_set_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mt.price_vs_set_index(clean_monthly(t.monthly_prices), registry_by_key(t.card_registry, ["set_id"]))


def set_hype_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mt.set_hype_scores(clean_monthly(t.monthly_prices), t.card_registry)


def release_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    monthly = clean_monthly(t.monthly_prices)
    return mt.release_features(monthly, mt.set_hype_scores(monthly, t.card_registry))


def monthly_interest_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly interest computed from the weekly table, without storing it."""
    weekly = Tables(spark, tables_dir).search_interest
    if weekly.isEmpty():
        raise ValueError("search interest input is empty")
    return mt.monthly_interest(weekly)


def monthly_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the stored monthly interest table as a whole (a new version) and return it."""
    path = sinks.write_snapshot(monthly_interest_frame(spark, tables_dir),
                                f"{session.table_store(spark)}/monthly_interest")
    return spark.read.schema(schemas.MONTHLY_INTEREST).parquet(path)


def attach_interest(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return mt.attach_interest(clean_monthly(t.monthly_prices), monthly_interest_frame(spark, tables_dir))


def cleaned_monthly_checkpoint(spark: SparkSession, monthly_raw: DataFrame) -> DataFrame:
    """Cleaned monthly prices written once to the checkpoint folder.

    The mart reads them four times (panel, set index, set scores, release
    dates); one checkpoint replaces four scans and de-duplications of the raw
    table and cuts the lineage of every job that builds the mart.
    """
    session.checkpoint_dir(spark)
    return clean_monthly(monthly_raw).checkpoint(eager=True)


def feature_mart_frame(spark: SparkSession, tables_dir: str, materialize: bool = True) -> DataFrame:
    """The 50-column mart as a DataFrame (not stored).

    With ``materialize`` the cleaned monthly prices are checkpointed first:
    the set index, set scores and release dates all read them, and a
    checkpoint replaces three scans and de-duplication shuffles of the raw
    table by one, cutting the lineage as well.
    """
    t = Tables(spark, tables_dir)
    monthly = cleaned_monthly_checkpoint(spark, t.monthly_prices) if materialize else clean_monthly(t.monthly_prices)
    return mt.build_feature_mart(monthly, registry_by_key(t.card_registry, mt.REGISTRY_FIELDS),
                                 t.card_registry, daily_to_monthly(t.daily_prices),
                                 monthly_interest_frame(spark, tables_dir))


def store_feature_mart(spark: SparkSession, tables_dir: str) -> str:
    """Build the mart and store it as a new version; return the version path."""
    return sinks.write_snapshot(feature_mart_frame(spark, tables_dir), f"{session.table_store(spark)}/feature_mart")


def build_feature_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and store the mart, then return the stored table."""
    return spark.read.parquet(store_feature_mart(spark, tables_dir))


def input_listing(spark: SparkSession, tables_dir: str, names: list[str]) -> list[tuple]:
    """Sorted ``(path, size, modification time)`` of every file of the named tables."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append((str(st.getPath()), st.getLen(), st.getModificationTime()))
    return sorted(parts)


def mart_fingerprint(spark: SparkSession, tables_dir: str) -> str:
    """Key of the mart of the current inputs: their files, the mart version and its columns."""
    blob = json.dumps([input_listing(spark, tables_dir, MART_INPUTS), MART_VERSION, mt.MART_COLUMNS])
    return hashlib.sha256(blob.encode()).hexdigest()[:24]


def stored_mart_root(spark: SparkSession, tables_dir: str) -> str:
    """Where the versions of the current inputs' mart are stored."""
    return f"{session.table_store(spark)}/feature_mart_by_input/{mart_fingerprint(spark, tables_dir)}"


def stored_feature_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart of the current inputs, built and stored once per input version, then read.

    Serving and model jobs read this instead of recomputing the 50 columns
    from the raw tables; a read keeps only the columns a job uses.  Copies
    are keyed by ``mart_fingerprint``; the newest complete one is read, so a
    build interrupted half-way is never seen.
    """
    root = stored_mart_root(spark, tables_dir)
    path = sinks.latest_version_path(spark, root) or sinks.write_snapshot(feature_mart_frame(spark, tables_dir), root)
    return spark.read.parquet(path)
