"""Physical plan checks: no pair-building joins, Python only where needed, one series shuffle."""

from __future__ import annotations

import re

import pytest

from jobs import job


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["catalog_with_latest", "moving_average_features", "search_catalog",
                                  "bootstrap_registry", "features_as_of"])
def test_no_python_evaluation(spark, sf001, name):
    plan = plan_of(job(name)(spark, sf001))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_indicators_share_one_series_exchange(spark, sf001):
    plan = plan_of(job("moving_average_features")(spark, sf001))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    series = [e for e in exchanges if re.fullmatch(r"card_id#\d+, variant#\d+, \d+", e)]
    assert len(series) == 1, exchanges
    assert len(re.findall(r"\bWindow \[", plan)) >= 1


def test_single_series_lookup_pushes_filter_to_scan(spark, sf001):
    plan = plan_of(job("price_history")(spark, sf001, card_id="et1-1", variant="normal"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(id,et1-1\)", plan)


def test_mart_is_never_shuffled_on_price_date_alone(spark, sf001):
    from pricepanel.plans import mart

    df = mart.feature_mart_frame(spark, sf001, materialize=False)
    df.write.format("noop").mode("overwrite").save()
    plan = plan_of(df)
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert not [e for e in exchanges if re.fullmatch(r"price_date#\d+, \d+", e)], exchanges
    assert "SortMergeJoin" not in plan.split("Window")[0]


def test_registry_refresh_parses_the_feed_once(spark, sf001):
    from pricepanel.operators import registry as reg
    from pricepanel.plans.registry import FEED_RUN_DATE, run_cards
    from pricepanel.sources.tables import Tables

    t = Tables(spark, sf001)
    cards = run_cards(spark, t.card_feed, FEED_RUN_DATE)
    df = reg.refresh_registry(t.card_registry, cards, t.card_sets, t.set_rules, t.slot_rates)
    plan = plan_of(df)
    assert "FileScan" in plan and "card_feed.parquet" not in plan and "from_json" not in plan


def test_session_sizes_scan_splits_and_shuffle_output(spark):
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") in ("256m", str(256 * 1024 * 1024))
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") in ("128m", str(128 * 1024 * 1024))
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
