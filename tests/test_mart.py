"""The stored feature table agrees, column by column, with the component jobs it is built from."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from pricepanel.operators import indicators as ind
from pricepanel.operators.mart import MART_COLUMNS
from pricepanel.plans import mart

KEY = ["card_id", "variant", "price_date"]


def test_mart_has_fifty_columns_and_one_row_per_clean_price(spark, sf001):
    m = mart.feature_mart_frame(spark, sf001)
    assert m.columns == MART_COLUMNS and len(MART_COLUMNS) == 50
    assert m.count() == m.select(*KEY).distinct().count() == mart.price_panel(spark, sf001).count()


def test_mart_columns_equal_component_jobs(spark, sf001):
    m = mart.feature_mart_frame(spark, sf001).alias("m")
    parts = {
        "price_panel": mart.price_panel(spark, sf001),
        "moving_average_features": mart.moving_average_features(spark, sf001),
        "lag_return_features": mart.lag_return_features(spark, sf001),
        "forward_price_labels": mart.forward_price_labels(spark, sf001),
        "calendar_features": mart.calendar_features(spark, sf001),
        "attach_interest": mart.attach_interest(spark, sf001),
        "price_vs_set_index": mart.price_vs_set_index(spark, sf001),
    }
    for name, part in parts.items():
        cols = [c for c in part.columns if c not in KEY and c in MART_COLUMNS]
        joined = m.join(part.alias("p"), KEY, "full_outer")
        diff = joined.filter(" OR ".join(f"NOT (m.{c} <=> p.{c})" for c in cols))
        assert diff.count() == 0, (name, diff.limit(3).collect())
    release = mart.release_features(spark, sf001).alias("r")
    joined = m.join(release, "price_date", "left")
    bad = joined.filter(~(F.col("m.days_since_recent_set_release").eqNullSafe(F.col("r.days_since_recent_set_release")))
                        | ~(F.col("m.hype_weighted_release_90d").eqNullSafe(F.col("r.hype_weighted_release_90d"))))
    assert bad.count() == 0


def test_stored_mart_is_built_once_per_input_version_and_equals_a_fresh_build(spark, sf001):
    from pricepanel import session
    from pricepanel.sources import sinks

    first = mart.stored_feature_mart(spark, sf001)
    root = f"{session.table_store(spark)}/feature_mart_by_input/{mart.mart_fingerprint(spark, sf001)}"
    stored = sinks.versions(spark, root)
    second = mart.stored_feature_mart(spark, sf001)
    assert stored and sinks.versions(spark, root) == stored and second.columns == MART_COLUMNS
    fresh = mart.feature_mart_frame(spark, sf001)
    assert first.exceptAll(fresh).count() == 0 and fresh.exceptAll(first).count() == 0


def test_averages_are_exact_and_add_up_whole_cents(spark):
    # prices made up for the test; as doubles, 0.1 + 0.7 + 0.1 is not 0.9
    prices = spark.createDataFrame([("a", "normal", f"2024-0{month}-01", p) for month, p in enumerate([0.1, 0.7, 0.1], 1)],
                                   "card_id string, variant string, day string, p double").withColumn("price_date", F.to_date("day"))
    last = prices.withColumns(ind.moving_average_columns()).orderBy(F.desc("price_date")).first()
    assert last["price_ma_3m"] == 0.9 / 3 and last["above_ma_3m"] is False
    assert last["price_stddev_3m"] == math.sqrt(0.12)
    # integers add up faster than decimals
    assert prices.select(F.expr(ind._sum_cents(ind.month_frame(3)))).dtypes[0][1] == "bigint"
