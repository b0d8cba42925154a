"""Feature drift, forecast ranges, mart changes and price alerts, recomputed in plain Python."""

from __future__ import annotations

import datetime as dt
import math
import tempfile
from collections import Counter

import pytest

from pricepanel.operators import forecast as fc
from pricepanel.plans import forecast
from pricepanel.plans.mart import  stored_feature_mart
from pricepanel.sources.prices import daily_to_monthly
from pricepanel.streaming import daily_prices, price_alerts

KEY = ("card_id", "variant", "price_date")


def newest_rows(rows):
    newest = {}
    for r in sorted(rows, key=lambda r: r.price_date):
        newest[r.card_id, r.variant] = r
    return newest


def distance(feature, train, current):
    """Distance between two lists of values without missing ones; None if either is empty."""
    if not train or not current:
        return None
    a, b = Counter(train), Counter(current)
    gaps = [a[v] / len(train) - b[v] / len(current) for v in sorted({*a, *b})]
    if feature in fc.CATEGORICAL:
        return sum(map(abs, gaps)) / 2
    total, largest = 0.0, 0.0
    for gap in gaps:
        total += gap
        largest = max(largest, abs(total))
    return largest


def test_alerts_survive_replays_and_late_prices(spark):
    """Prices made up for the test: a later batch brings a day between two others, and one batch runs twice."""
    root = tempfile.mkdtemp(prefix="alerts-", dir="/tmp")
    batches = [[("a", 1, 10.0), ("a", 3, 11.0), ("b", 1, 1.10), ("b", 2, 0.99), ("c", 1, 5.0)], [("a", 2, 10.5), ("c", 2, 5.49)]]
    for batch_id in (0, 1, 1):
        rows = spark.createDataFrame([(i, "normal", price, dt.date(2026, 5, day), dt.datetime(2026, 5, day), False)
                                      for i, day, price in batches[batch_id]], f"{daily_prices.OUTPUT_SCHEMA}, late boolean")
        daily_prices.store_batch(rows, batch_id, f"{root}/prices", f"{root}/late")
        price_alerts.store_alerts(spark, batch_id, f"{root}/prices", f"{root}/alerts")
        found = sorted((r.id, r.date.day, r.previous_date.day) for r in price_alerts.read_alerts(spark, f"{root}/alerts").collect())
        assert found == ([("a", 3, 1), ("b", 2, 1)] if batch_id == 0 else [("b", 2, 1)])
