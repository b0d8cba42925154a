"""Typed views of the stored card registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.functions.columns import default_variant, slash_date
from pricepanel.sources.schemas import REGISTRY_COLUMNS


def scan_registry(registry_raw: DataFrame) -> DataFrame:
    """One typed catalog row per registry row, repeats kept.

    ``id`` becomes ``card_id``, the ``yyyy/MM/dd`` release date is parsed (NULL
    when unreadable) and a NULL variant reads as 'normal'.
    """
    return registry_raw.select(
        F.col("id").alias("card_id"), "name", "number", "rarity", "set_id", "set_name",
        slash_date("set_release_date").alias("set_release_date"),
        "image_small", "image_large", "tcgplayer_url",
        default_variant("variant").alias("variant"),
        "tcgplayer_market_price", "is_specialty_set", "packs_per_specific_card",
    )


def registry_by_key(registry_raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One registry row per ``(card_id, variant)`` with the variant defaulted.

    Among repeated keys the row with the highest market price wins (NULL
    lowest); the remaining columns break ties so the choice is repeatable.
    Output: ``card_id, variant, tcgplayer_market_price, stored_variant`` and the
    other registry columns (only those in ``keep`` when given, so the scan
    reads no more).  A partial aggregate: repeated rows collapse before the
    shuffle.
    """
    others = [c for c in REGISTRY_COLUMNS if c not in ("id", "variant", "tcgplayer_market_price")
              and (keep is None or c in keep)]
    keyed = registry_raw.select(
        F.col("id").alias("card_id"), default_variant("variant").alias("variant"),
        F.col("variant").alias("stored_variant"), "tcgplayer_market_price", *others)
    fields = ["tcgplayer_market_price", "stored_variant", *others]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("best")
    return (keyed.groupBy("card_id", "variant").agg(best)
            .select("card_id", "variant", *[F.col(f"best.{c}").alias(c) for c in fields]))


def registry_series(registry_raw: DataFrame) -> DataFrame:
    """Distinct registered series ``(card_id, variant)``, variant defaulted."""
    return registry_raw.select(F.col("id").alias("card_id"),
                               default_variant("variant").alias("variant")).distinct()
