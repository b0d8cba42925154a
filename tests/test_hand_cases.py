"""Hand-worked cases on small tables built in the test."""

from __future__ import annotations

import datetime as dt
import json
import math

import pytest
from pricepanel.operators import forecast as fc
from pricepanel.operators import indicators as ind
from pricepanel.operators import ingestion as ing
from pricepanel.operators import mart as mt
from pricepanel.operators import registry as reg
from pricepanel.sources import schemas
from pricepanel.sources.prices import clean_monthly

D = dt.date
SCRAPED = "2026-01-01T00:00:00.000000+00:00"


def monthly(spark, rows, card="c1", variant="normal"):
    data = [(card, variant, d, p, SCRAPED) for d, p in rows]
    return clean_monthly(spark.createDataFrame(data, schemas.MONTHLY_PRICES))


GAPPED = [("2024-01-01", 10.0), ("2024-02-01", 20.0), ("2024-03-01", 30.0), ("2024-04-01", 40.0),
          ("2024-07-01", 20.0), ("2024-08-01", 50.0)]


def by_date(df, *cols):
    return {r["price_date"].isoformat(): tuple(r[c] for c in cols) for r in df.collect()}


def approx(a, b, tol=1e-4):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= tol


def test_gapped_series_windows_lags_and_labels(spark):
    m = monthly(spark, GAPPED)
    ma = by_date(ind.moving_average_features(m), "price_ma_3m", "price_stddev_3m", "stochastic_k_3m")
    expected = {"2024-01-01": (10, None, None), "2024-02-01": (15, 7.0711, 1), "2024-03-01": (20, 10, 1),
                "2024-04-01": (25, 12.9099, 1), "2024-07-01": (30, 14.1421, 0), "2024-08-01": (35, 21.2132, 1)}
    for day, want in expected.items():
        assert all(approx(g, w) for g, w in zip(ma[day], want)), (day, ma[day], want)
    lag = by_date(ind.lag_return_features(m), "price_3m_ago", "price_ath_ratio")
    assert [lag[d] for d in sorted(lag)] == [(None, 1.0), (None, 1.0), (None, 1.0), (10.0, 1.0), (20.0, 0.5),
                                             (30.0, 1.0)]
    fwd = by_date(ind.forward_price_labels(m), "next_1m_price", "next_3m_price", "next_6m_price")
    assert [fwd[d] for d in sorted(fwd)] == [(20, 40, 20), (30, 40, 50), (40, 40, 50), (None, 20, 50),
                                             (50, 50, 50), (None, None, None)]


def test_flat_prices_set_no_flags_and_no_oscillator(spark):
    m = monthly(spark, [(f"2024-0{i}-01", 0.10) for i in range(1, 8)])
    rows = ind.moving_average_features(m).collect()
    assert all(not r["above_ma_3m"] and not r["above_ma_6m"] and not r["above_ma_12m"] for r in rows)
    assert all(r["stochastic_k_3m"] is None and r["stochastic_k_6m"] is None for r in rows)


def test_release_window_ages(spark):
    hype = spark.createDataFrame([("s1", D(2024, 1, 10), 20.0, 1)],
                                 "set_id string, set_release_date date, set_hype_score double, series_count long")
    dates = [D(2024, 1, 9), D(2024, 1, 10), D(2024, 4, 9), D(2024, 4, 10)]  # ages -1, 0, 90, 91
    m = spark.createDataFrame([("c", "normal", d, 1.0) for d in dates], "card_id string, variant string, "
                              "price_date date, p double")
    got = {r["price_date"]: r["hype_weighted_release_90d"] for r in mt.release_features(m, hype).collect()}
    assert got == {D(2024, 1, 10): 20.0, D(2024, 4, 9): 20.0, D(2024, 4, 10): 0.0}


def test_monthly_interest_means_and_gaps(spark):
    weekly = spark.createDataFrame(
        [(dt.datetime(2024, 1, 7), 40.0, 60.0, False), (dt.datetime(2024, 1, 14), None, 70.0, False),
         (dt.datetime(2024, 3, 3), 10.0, 30.0, True)],
        "date timestamp_ntz, kw_a double, kw_b double, isPartial boolean")
    got = {r["trend_date"]: r["interest_score"] for r in mt.monthly_interest(weekly).collect()}
    assert got == {D(2024, 1, 1): 60.0, D(2024, 2, 1): None, D(2024, 3, 1): 20.0}


def feed_row(card: dict, status=200, run_date=D(2026, 5, 31)):
    return (run_date, dt.datetime(2026, 5, 31, 1, 0), card.get("set", {}).get("id"), 1, status, 0, json.dumps(card))


def card(cid, prices=None, url="https://market.example.test/p/1", rarity="Rare", set_id="s1"):
    c = {"id": cid, "name": f"Card {cid}", "number": cid.split("-")[-1], "rarity": rarity,
         "set": {"id": set_id, "name": "Set", "series": "S", "releaseDate": "2024/01/15"},
         "images": {"small": "s", "large": "l"}}
    if url is not None:
        c["tcgplayer"] = {"url": url, "prices": prices if prices is not None else {}}
    return c


def test_floor_filters_of_registry_and_daily_rows(spark):
    prices = {"a": {"market": 5.00}, "b": {"market": 5.01}, "c": {"market": 0.0}, "d": {"market": None}}
    feed = spark.createDataFrame([feed_row(card("s1-1", prices))], schemas.CARD_FEED)
    registered = {r["variant"] for r in reg.explode_registry_variants(feed, "2026-05-31").collect()}
    daily = {r["variant"] for r in ing.explode_daily_prices(feed, "2026-05-31").collect()}
    assert registered == {"b"} and daily == {"a", "b"}


def test_placeholders(spark):
    # made-up feed payloads for the test
    feed = spark.createDataFrame([feed_row(card("s1-1", url=None)), feed_row(card("s1-2", prices={})),
                                  feed_row(card("s1-3", prices={"normal": {"market": 2.0}}))], schemas.CARD_FEED)
    rows = reg.explode_with_placeholders(feed, "2026-05-31").collect()
    assert [(r["id"], r["variant"], r["tcgplayer_market_price"]) for r in rows] == [("s1-2", None, None)]


def test_pull_odds_counts_variants(spark):
    rows = spark.createDataFrame([("s1-1", "normal", "s1", "Rare"), ("s1-1", "holofoil", "s1", "Rare"),
                                  ("s1-2", "normal", "s1", "Rare")], "id string, variant string, set_id string, "
                                 "rarity string")
    rates = spark.createDataFrame([("s1", "Rare", 10.0)], schemas.SLOT_RATES)
    got = reg.pull_odds(reg.lookup_slot_rates(rows, rates)).collect()
    assert {(r["cards_in_rarity_slot"], r["packs_per_specific_card"]) for r in got} == {(3.0, 30.0)}


def test_due_sets_use_exact_prefixes(spark):
    registry = spark.createDataFrame([("s1",), ("s10",)], "set_id string")
    daily = spark.createDataFrame([("s10-1", "normal", 1.0, "2026-05-17")], schemas.DAILY_PRICES)
    assert {r["set_id"] for r in ing.sets_due(registry, daily, "2026-05-17").collect()} == {"s1"}


def test_dollar_error_arithmetic(spark):
    # price 10 with predicted log returns 0 and ln 2; actual prices 13 and 16
    rows = spark.createDataFrame([(10.0 * math.exp(0.0) - 13.0,), (10.0 * math.exp(math.log(2.0)) - 16.0,)],
                                 "error double")
    got = fc.dollar_errors(rows).first()
    assert got["test_rows"] == 2 and approx(got["mae"], 3.5) and approx(got["rmse"], 3.5355)


@pytest.mark.parametrize("parts", [1, 3])
def test_results_do_not_depend_on_partitioning(spark, parts):
    raw = spark.createDataFrame([("c1", "normal", d, p, SCRAPED) for d, p in GAPPED] * 2,
                                schemas.MONTHLY_PRICES).repartition(parts)
    got = sorted(ind.moving_average_features(clean_monthly(raw)).collect())
    want = sorted(ind.moving_average_features(monthly(spark, GAPPED)).collect())
    assert got == want


def brute_force_search(docs, queries, page_size=10):
    """Search by the definition: every query word a prefix of a document word; rank by exact hits, then id."""
    out = []
    for qid, text, page in queries:
        qwords = text.lower().split()
        if not qwords:
            continue
        found = []
        for object_id, name, set_name, variant, rarity in docs:
            dwords = " ".join(x for x in (name, set_name, variant, rarity) if x is not None).lower().split()
            if all(any(d.startswith(w) for d in dwords) for w in qwords):
                found.append((-sum(w in dwords for w in qwords), object_id))
        for rank, (neg_hits, object_id) in enumerate(sorted(found), start=1):
            if page * page_size < rank <= (page + 1) * page_size:
                out.append((qid, rank, object_id, -neg_hits))
    return sorted(out)


@pytest.mark.parametrize("buckets", [1, 2, 3, 64])
def test_search_pages_match_brute_force_when_one_query_matches_most_documents(spark, buckets):
    from pricepanel.operators.search import search_catalog

    docs = [(f"c{i:03d}_normal", f"alpha {'beta' if i % 3 else 'bet'} {i}", "Base Set", "normal",
             None if i % 7 == 0 else "Rare") for i in range(60)]
    docs.append(("z1_holofoil", "gamma", "Other", "holofoil", "Rare"))
    queries = [(1, "al", 0), (2, "al", 2), (3, "AL bet", 1), (4, "  alpha   beta ", 4), (5, "rare", 5),
               (6, "", 0), (7, "bet", 0), (8, "al", 9), (9, "gam hol", 0), (10, "al", 2)]
    doc_df = spark.createDataFrame(docs, "object_id string, name string, set_name string, variant string, "
                                         "rarity string")
    q_df = spark.createDataFrame(queries, "query_id long, query string, page int")
    got = search_catalog(doc_df, q_df, rank_buckets=buckets).collect()
    assert sorted(tuple(r) for r in got) == brute_force_search(docs, queries)


def test_every_keyword_column_counts(spark, tmp_path):
    from pricepanel.plans import mart

    week = [(dt.datetime(2024, 1, 7), 40, 60.0, 20.0, 80.0, False)]
    columns = "date timestamp_ntz, kw_a int, kw_b double, kw_c double, kw_d double, isPartial boolean"
    spark.createDataFrame(week, columns).write.parquet(f"{tmp_path}/search_interest.parquet")
    assert [tuple(r) for r in mart.monthly_interest(spark, str(tmp_path)).collect()] == [(D(2024, 1, 1), 50.0)]


def registry_inputs(spark, cards):
    """Feed, set list, rules and rates around the given cards, made up for the test."""
    feed = spark.createDataFrame([feed_row(c) for c in cards], schemas.CARD_FEED)
    sets = spark.createDataFrame([(1, "s1", "Set", "Listed", 10, "2024/01/15", ("sym", "logo"), "2024/02/01")], schemas.CARD_SETS)
    return (reg.latest_cards(feed), sets, spark.createDataFrame([("s1", None, True, None)], schemas.SET_RULES),
            spark.createDataFrame([("s1", "Rare", 9.0)], schemas.SLOT_RATES))


def with_set_images(c):
    c["set"]["images"] = {"symbol": "feed-sym", "logo": "feed-logo"}
    return c


NEW_ROW = {"id": "s1-1", "name": "Card s1-1", "number": "1", "rarity": "Rare", "set_id": "s1", "set_name": "Set",
           "set_release_date": "2024/01/15", "image_small": "s", "image_large": "l",
           "tcgplayer_url": "https://market.example.test/p/1", "variant": "normal", "tcgplayer_market_price": 12.0,
           "is_specialty_set": 1, "packs_per_slot": 9.0, "cards_in_rarity_slot": 1.0, "packs_per_specific_card": 9.0,
           "set_series": "S", "set_image_symbol": "feed-sym", "set_image_logo": "feed-logo"}
PLACEHOLDER = {**NEW_ROW, "variant": None, "tcgplayer_market_price": None, "cards_in_rarity_slot": 2.0,
               "packs_per_specific_card": 18.0}


def test_registry_updates_keep_every_card_field(spark):
    priced = with_set_images(card("s1-1", {"normal": {"market": 12.0}, "holofoil": {"market": 3.0}}))
    cards, sets, rules, rates = registry_inputs(spark, [priced, with_set_images(card("s1-2"))])
    empty = spark.createDataFrame([], schemas.CARD_REGISTRY)
    new = {**NEW_ROW, "cards_in_rarity_slot": 2.0, "packs_per_specific_card": 18.0}
    unpriced = {**PLACEHOLDER, "id": "s1-2", "name": "Card s1-2", "number": "2"}
    added = reg.append_registry(empty, reg.variants_with_placeholders(cards), rules, rates)
    assert sorted((r.asDict() for r in added.collect()), key=lambda r: r["id"]) == [new, unpriced]
    listed = {"set_series": "Listed", "set_image_symbol": "sym", "set_image_logo": "logo"}
    refreshed = reg.refresh_registry(empty, cards, sets, rules, rates)
    assert sorted((r.asDict() for r in refreshed.collect()), key=lambda r: r["id"]) == [new | listed, unpriced | listed]
    waiting = spark.createDataFrame([tuple(PLACEHOLDER[f.name] for f in schemas.CARD_REGISTRY.fields)], schemas.CARD_REGISTRY)
    replaced = reg.replace_placeholders(waiting, reg.variants_above_floor(cards, require_url=True), rules, rates)
    assert [r.asDict() for r in replaced.collect()] == [NEW_ROW]


def test_daily_to_monthly_matches_brute_force(spark):
    from decimal import Decimal

    from pricepanel.sources.prices import daily_to_monthly

    rows = [("c1", "normal", 1.10, "2026-03-31"), ("c1", "normal", 1.10, "2026-03-31"),  # exact repeat
            ("c1", "normal", 1.30, "2026-03-31"),  # same day, another price
            ("c1", "normal", 2.00, "2026-04-01"), ("c1", None, 3.00, "2026-04-02"),
            ("c1", None, 3.00, "2026-04-02"), ("c2", "holofoil", 0.10, "2026-04-15"),
            ("c2", "holofoil", 0.20, "2026-04-16"), ("c2", "holofoil", 0.10, "2026-04-17")]
    df = spark.createDataFrame(rows, schemas.DAILY_PRICES)
    got = {(r["card_id"], r["variant"], r["price_month"].isoformat()): (r["daily_price"], r["day_count"])
           for r in daily_to_monthly(df).collect()}
    want = {}
    for card, variant, price, day in sorted(set(rows), key=repr):
        key = (card, variant, day[:8] + "01")
        prices, days = want.setdefault(key, ([], set()))
        prices.append(Decimal(str(price)))
        days.add(day)
    want = {k: (float(sum(p)) / len(p), len(d)) for k, (p, d) in want.items()}
    assert got == want


def test_clean_monthly_keeps_latest_scrape_then_higher_price(spark):
    rows = [
        ("c1", "normal", "2024-01-01", 10.0, "2026-01-01T00:00:00.000001+00:00"),
        ("c1", "normal", "2024-01-01", 99.0, "2026-01-01T00:00:00.000000+00:00"),  # older by a microsecond
        ("c1", None, "2024-02-01", 5.0, "2026-02-01T00:00:00.000000+00:00"),
        ("c1", None, "2024-02-01", 7.5, "2026-02-01T00:00:00.000000+00:00"),  # same scrape, higher price
        ("c1", "normal", "2024-02-01", 1.0, "2026-02-01T00:00:00.000000+00:00"),  # NULL variant reads as normal
        ("c2", "holofoil", "2024-03-01", 3.0, "not a time"),
        ("c2", "holofoil", "2024-03-01", 2.0, "2020-01-01T00:00:00.000000+00:00"),  # parsable beats unparsable
        ("c2", "holofoil", "2024-04-01", 0.01, "2026-04-01T00:00:00.000000+00:00"),
        ("c2", "holofoil", "2024-04-01", 0.01, "2026-04-01T00:00:00.000000+00:00"),  # exact copy
    ]
    got = {(r["card_id"], r["variant"], r["price_date"].isoformat()): r["p"]
           for r in clean_monthly(spark.createDataFrame(rows, schemas.MONTHLY_PRICES)).collect()}
    assert got == {("c1", "normal", "2024-01-01"): 10.0, ("c1", "normal", "2024-02-01"): 7.5,
                   ("c2", "holofoil", "2024-03-01"): 2.0, ("c2", "holofoil", "2024-04-01"): 0.01}
