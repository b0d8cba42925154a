"""Typed scans of the stored price tables and the cleaned monthly series.

A *series* is one ``(card_id, variant)``; the cleaned monthly table holds one
price per series and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.columns import CENTS, dash_date, default_variant, time_then_price

SERIES = ["card_id", "variant"]


def scan_monthly_prices(monthly_raw: DataFrame) -> DataFrame:
    """Stored monthly prices as typed rows; repeats kept, NULL variant read as 'normal'."""
    return monthly_raw.select(
        F.col("id").alias("card_id"),
        dash_date("date").alias("price_date"),
        F.col("price").alias("nm_price"),
        default_variant("variant").alias("variant"),
        F.col("scraped_at"),
    )


def scan_daily_prices(daily_raw: DataFrame) -> DataFrame:
    """Stored daily marketplace prices as typed rows; variant kept as stored."""
    return daily_raw.select(
        F.col("id").alias("card_id"),
        dash_date("date").alias("price_date"),
        F.col("market_price").alias("tcgplayer_market_price"),
        F.col("variant"),
    )


def scrape_order(scraped_at: str = "scraped_at", price: str = "nm_price") -> F.Column:
    """Scrape time (parsed from text; unparsable counts as the oldest), then price, as one number."""
    return time_then_price(F.try_to_timestamp(F.col(scraped_at)), F.col(price))


def clean_monthly(monthly_raw: DataFrame) -> DataFrame:
    """One price per series and month: the latest scrape wins, then the higher price.

    Output ``card_id, variant, price_date, p``.  The de-duplication is a hash
    aggregate over a numeric ordering, so exact copies collapse in the
    map-side partial aggregate before any shuffle.
    """
    scanned = scan_monthly_prices(monthly_raw)
    return (scanned.groupBy("card_id", "variant", "price_date")
            .agg(F.max_by("nm_price", scrape_order()).alias("p")))


def daily_to_monthly(daily_raw: DataFrame) -> DataFrame:
    """Mean daily marketplace price per series and calendar month.

    Rows identical in every column count once; the variant is matched as
    stored, a NULL variant forming its own group.  Output ``card_id, variant,
    price_month, daily_price, day_count``.

    One shuffle: each group gathers its distinct ``(date, price)`` pairs --
    at most the days of one month times the prices seen on a day -- and the
    set is built map-side, so exact repeats collapse before the exchange.
    The mean is an exact decimal sum over the pairs.
    """
    grouped = (daily_raw.groupBy(F.col("id").alias("card_id"), "variant",
                                 F.trunc(dash_date("date"), "month").alias("price_month"))
               .agg(F.collect_set(F.struct("date", "market_price")).alias("rows")))
    prices = F.filter("rows", lambda r: r["market_price"].isNotNull())
    total = F.aggregate(prices, F.lit(0).cast("decimal(38,2)"),
                        lambda acc, r: acc + r["market_price"].cast(CENTS))
    days = F.array_distinct(F.transform(F.filter("rows", lambda r: dash_date(r["date"]).isNotNull()),
                                        lambda r: dash_date(r["date"])))
    return grouped.select(
        "card_id", "variant", "price_month",
        F.when(F.size(prices) > 0, total.cast("double") / F.size(prices).cast("double")).alias("daily_price"),
        F.size(days).cast("long").alias("day_count"))
