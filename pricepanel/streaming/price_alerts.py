"""Alerts on price jumps, kept up to date by the daily price stream.

After each micro-batch the series it brought prices for are judged anew over all
their stored prices, because a price that lands late can change what the next
one is compared with.  A batch writes one row per such series, with all of the
series' alerts, into its own partition; readers take each series' newest row.
A replayed batch writes its partition again, so no alert is lost or doubled.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.sources import sinks
from pricepanel.streaming.daily_prices import earliest_per_key, read_batches

SERIES = ["id", "variant"]
THRESHOLD = Decimal("0.1")
# Prices are compared as decimals: a change of exactly the threshold counts.
EXACT = "decimal(20,6)"
ALERT = "date date, market_price double, previous_date date, previous_price double"
ALERTS_SCHEMA = f"id string, variant string, alerts array<struct<{ALERT.replace(' ', ':').replace(',:', ',')}>>, batch_id long"


def price_jumps(prices: DataFrame, threshold: Decimal = THRESHOLD) -> DataFrame:
    """Prices that differ from the series' preceding one by at least ``threshold`` times it.

    ``prices`` has one row per ``(id, variant, date)``.  A series' first price,
    and one that follows a price of 0 or less, is never a jump.
    """
    by_date = Window.partitionBy(*SERIES).orderBy("date")
    rows = prices.select(*SERIES, "date", "market_price", F.lag("date").over(by_date).alias("previous_date"),
                         F.lag("market_price").over(by_date).alias("previous_price"))
    now, then = F.col("market_price").cast(EXACT), F.col("previous_price").cast(EXACT)
    return rows.filter((then > 0) & (F.abs(now - then) >= then * F.lit(threshold)))


def store_alerts(spark: SparkSession, batch_id: int, prices_path: str, alerts_path: str) -> None:
    """Write the current alerts of every series that the batch brought prices for."""
    stored = read_batches(spark, prices_path).filter(F.col("batch_id") <= batch_id)
    touched = stored.filter(F.col("batch_id") == batch_id).select(*SERIES).distinct()
    jumps = price_jumps(earliest_per_key(stored.join(touched, SERIES, "left_semi")))
    # a series has at most one alert a day
    alerts = jumps.groupBy(*SERIES).agg(F.collect_list(
        F.struct("date", "market_price", "previous_date", "previous_price")).alias("alerts"))
    (touched.join(alerts, SERIES, "left").withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(alerts_path))


def read_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """``id, variant, date, market_price, previous_date, previous_price, change`` of all alerts that now hold."""
    if sinks.path_exists(spark, alerts_path):
        stored = spark.read.schema(ALERTS_SCHEMA).parquet(alerts_path)
    else:
        stored = spark.createDataFrame([], ALERTS_SCHEMA)
    newest = stored.groupBy(*SERIES).agg(F.max_by(F.struct("alerts"), "batch_id")["alerts"].alias("alerts"))
    return newest.select(*SERIES, F.inline("alerts")).withColumn(
        "change", (F.col("market_price") - F.col("previous_price")) / F.col("previous_price"))
