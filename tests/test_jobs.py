"""Jobs that write: reruns change nothing, the stream survives restarts, a saved model scores the same."""

from __future__ import annotations

import datetime as dt
import math
import pathlib
import tempfile

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from pricepanel.operators import forecast as fc
from pricepanel.plans import  registry
from pricepanel.sources import schemas
from pricepanel.sources.tables import Tables
from pricepanel.streaming import daily_prices as stream


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"{prefix}-", dir="/tmp")


def rows_of(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_ingest_rerun_adds_nothing(spark, sf001):
    root = fresh("daily") + "/appended"
    first = registry.ingest_daily_prices_into(spark, sf001, root, "2026-05-20")
    assert first.count() > 0
    second = registry.ingest_daily_prices_into(spark, sf001, root, "2026-05-20")
    assert second.count() == 0
    stored = spark.read.schema(schemas.DAILY_PRICES).parquet(root)
    assert stored.count() == first.count()
    assert stored.groupBy("id", "variant", "date").count().filter("count > 1").count() == 0


def land_feed_in_parts(spark, tables_dir, landing):
    """Split the stored feed into one landed file per run date (largest dates last)."""
    feed = Tables(spark, tables_dir).card_feed
    dates = sorted(r["run_date"] for r in feed.select("run_date").distinct().collect())
    for i, d in enumerate(dates):
        feed.filter(F.col("run_date") == d).coalesce(1).write.parquet(f"{landing}/part-{i:03d}")
    return dates


def batch_answer(spark, tables_dir):
    """The stream's final rows computed as one batch over the whole feed."""
    t = Tables(spark, tables_dir)
    events = stream.price_events(t.card_feed, t.card_registry)
    return stream.earliest_per_key(events.filter(~F.col("late")).drop("late"))


def test_stream_restart_and_replay_give_the_batch_answer(spark, sf001):
    base = fresh("stream")
    landing, state = f"{base}/landing", f"{base}/state"
    parts = land_feed_in_parts(spark, sf001, landing)
    registry_df = Tables(spark, sf001).card_registry
    half = len(parts) // 2
    # first run sees only the first half of the landed folders
    first = stream.start(spark, f"{landing}/part-00[0-{min(half, 9)}]*", registry_df, f"{state}/out",
                         f"{state}/late", f"{state}/ckpt", max_files_per_trigger=1)
    first.awaitTermination()
    # restart over everything with the same checkpoint
    again = stream.start(spark, f"{landing}/part-*", registry_df, f"{state}/out", f"{state}/late",
                         f"{state}/ckpt", max_files_per_trigger=2)
    again.awaitTermination()
    cols = ["id", "variant", "market_price", "date"]
    got = rows_of(stream.read_output(spark, f"{state}/out"), cols)
    want = rows_of(batch_answer(spark, sf001).select(*cols), cols)
    assert got == want


def test_stream_replays_a_batch_that_a_crash_left_half_written(spark, tmp_path):
    day, at = dt.date(2026, 5, 1), dt.datetime
    batches = [[("c1", "normal", 9.0, day, at(2026, 5, 1, 8), False), ("c2", "normal", 5.0, day, at(2026, 5, 9), True)],
               [("c1", "normal", 7.0, day, at(2026, 5, 1, 9), False), ("c3", "normal", 4.0, day, at(2026, 5, 1, 7), False)]]
    output, late = f"{tmp_path}/out", f"{tmp_path}/late"
    frames = [spark.createDataFrame(rows, f"{stream.OUTPUT_SCHEMA}, late boolean") for rows in batches]
    assert stream.read_output(spark, output).count() == 0
    for number, frame in enumerate(frames):
        stream.store_batch(frame, number, output, late)
    want = [("c1", "normal", 9.0, day), ("c3", "normal", 4.0, day)]
    assert sorted(map(tuple, stream.read_output(spark, output).collect())) == want
    for part in pathlib.Path(output, "batch_id=1").iterdir():
        part.unlink()
    assert sorted(map(tuple, stream.read_output(spark, output).collect())) == want[:1]
    stream.store_batch(frames[1], 1, output, late)
    assert sorted(map(tuple, stream.read_output(spark, output).collect())) == want
    assert stream.read_quarantine(spark, late).count() == 1


def test_late_rows_never_reach_the_output(spark, sf001):
    t = Tables(spark, sf001)
    events = stream.price_events(t.card_feed, t.card_registry)
    late_keys = events.filter("late").select("id", "variant", "date", "fetched_at")
    out = batch_answer(spark, sf001)
    assert out.join(late_keys, ["id", "variant", "date", "fetched_at"], "left_semi").count() == 0


def planted_rows(spark, n=600):
    """Rows whose label follows one feature, with NULLs and categories (made up for the test)."""
    import random

    rnd = random.Random(7)
    data = []
    for i in range(n):
        x = rnd.uniform(-1, 1)
        data.append({f: (x if f == "price_change_3m_pct" else (None if f == "daily_price" else rnd.uniform(0, 1)))
                     for f in fc.NUMERIC})
        data[-1].update({"rarity": rnd.choice(["Rare", "Common", None]), "variant": "normal",
                         "set_id": f"s{i % 5}", "card_id": f"c{i}", "price_date": None,
                         fc.LABEL: 0.5 * x, "monthly_price": 10.0, "next_3m_price": 10.0 * 2.718281828 ** (0.5 * x)})
    bools = {"above_ma_3m", "above_ma_6m", "above_ma_12m"}
    for row in data:
        for b in bools:
            row[b] = row[b] > 0.5
    from pyspark.sql import types as T

    fields = [T.StructField(f, T.BooleanType() if f in bools else T.DoubleType()) for f in fc.NUMERIC
              if f not in ("monthly_price",)]
    fields += [T.StructField(c, T.StringType()) for c in ("rarity", "variant", "set_id", "card_id")]
    fields += [T.StructField("price_date", T.DateType()), T.StructField(fc.LABEL, T.DoubleType()),
               T.StructField("monthly_price", T.DoubleType()), T.StructField("next_3m_price", T.DoubleType())]
    schema = T.StructType(fields)
    return spark.createDataFrame([tuple(r[f.name] for f in schema.fields) for r in data], schema)


def test_model_learns_planted_signal_and_reloads_identically(spark):
    rows = planted_rows(spark)
    train, test = rows.filter(F.col("card_id") < "c4"), rows.filter(F.col("card_id") >= "c4")
    model = fc.fit_forecaster(train, fc.Settings(trees=20, learning_rate=0.3, max_depth=3))
    scored = fc.predict(model, test)
    model_err = scored.agg(F.avg((F.col("prediction") - F.col(fc.LABEL)) ** 2)).first()[0]
    naive_err = test.agg(F.avg(F.col(fc.LABEL) ** 2)).first()[0]
    assert model_err < 0.25 * naive_err
    path = fresh("model") + "/m"
    model.write().overwrite().save(path)
    again = fc.predict(PipelineModel.load(path), test)
    assert rows_of(scored, ["card_id", "prediction"]) == rows_of(again, ["card_id", "prediction"])
    weights = fc.feature_importances(model)
    assert abs(sum(w for _, w in weights) - 1.0) < 1e-9 and len(weights) == 35
    assert max(weights, key=lambda p: p[1])[0] == "price_change_3m_pct"
    unseen = test.withColumn("set_id", F.lit("never-seen")).withColumn("rarity", F.lit(None).cast("string"))
    assert fc.predict(model, unseen).filter(F.col("prediction").isNull()).count() == 0


def test_model_vs_naive_matches_errors_computed_by_hand(spark):
    rows = planted_rows(spark)
    train, test = rows.filter(F.col("card_id") < "c4"), rows.filter(F.col("card_id") >= "c4")
    model = fc.fit_forecaster(train, fc.Settings(trees=20, learning_rate=0.3, max_depth=3))
    got = fc.model_vs_naive(model, test).first()
    scored = fc.predict(model, test).select("monthly_price", "next_3m_price", "prediction").collect()
    model_err = [r["monthly_price"] * math.exp(r["prediction"]) - r["next_3m_price"] for r in scored]
    naive_err = [r["monthly_price"] - r["next_3m_price"] for r in scored]
    n = len(scored)
    assert got["test_rows"] == n
    assert math.isclose(got["model_mae"], sum(abs(e) for e in model_err) / n, rel_tol=1e-9)
    assert math.isclose(got["model_rmse"], math.sqrt(sum(e * e for e in model_err) / n), rel_tol=1e-9)
    assert math.isclose(got["naive_mae"], sum(abs(e) for e in naive_err) / n, rel_tol=1e-9)
    assert math.isclose(got["naive_rmse"], math.sqrt(sum(e * e for e in naive_err) / n), rel_tol=1e-9)
    assert got["beats_naive"] and got["mae_ratio"] < 1


def test_late_landings_per_run_date(spark):
    ts = dt.datetime
    late = spark.createDataFrame([
        # a late repeat of a key that also landed on time: covered
        ("c1", "normal", 5.5, dt.date(2026, 5, 1), ts(2026, 5, 6, 1), 0),
        ("c1", "normal", 5.5, dt.date(2026, 5, 1), ts(2026, 5, 7, 2), 1),
        # a key that only ever landed late: uncovered
        ("c2", "holofoil", 9.0, dt.date(2026, 5, 1), ts(2026, 5, 5, 0), 0),
        ("c2", "holofoil", 8.0, dt.date(2026, 5, 2), ts(2026, 5, 9, 0), 1),
    ], stream.BATCH_SCHEMA)
    output = spark.createDataFrame([
        ("c1", "normal", 5.0, dt.date(2026, 5, 1)),
        ("c2", "holofoil", 9.5, dt.date(2026, 5, 2)),
    ], "id string, variant string, market_price double, date date")
    got = {r["date"]: r.asDict() for r in stream.late_landings(late, output).collect()}
    assert set(got) == {dt.date(2026, 5, 1), dt.date(2026, 5, 2)}
    first = got[dt.date(2026, 5, 1)]
    assert (first["late_rows"], first["late_series"], first["uncovered_series"]) == (3, 2, 1)
    assert (first["first_fetched_at"], first["last_fetched_at"]) == (ts(2026, 5, 5, 0), ts(2026, 5, 7, 2))
    second = got[dt.date(2026, 5, 2)]
    assert (second["late_rows"], second["late_series"], second["uncovered_series"]) == (1, 1, 0)


def test_bootstrap_is_stored_as_the_newest_registry_version(spark, sf001):
    from pricepanel.operators import registry as reg
    from pricepanel.sources import sinks

    root = registry.registry_root(spark)
    before = len(sinks.versions(spark, root))
    out = registry.bootstrap_registry(spark, sf001)
    assert len(sinks.versions(spark, root)) == before + 1
    newest = sinks.read_latest(spark, root, schemas.CARD_REGISTRY).select(*reg.BOOTSTRAP_COLUMNS)
    assert newest.count() == out.count() and newest.exceptAll(out).count() == 0


def test_unusable_feed_rows_are_counted_per_status(spark, sf001):
    from pricepanel import session
    from pricepanel.sources import sinks

    registry.read_card_payloads(spark, sf001)
    counts = {r["status"]: r["rows"] for r in
              sinks.read_latest(spark, f"{session.table_store(spark)}/unusable_feed_rows").collect()}
    feed = Tables(spark, sf001).card_feed
    assert counts.get(429, 0) == feed.filter("status = 429").count() and counts.get(429, 0) > 0
    # every failed response is unusable; truncated payloads of status 200 add to that
    assert sum(counts.values()) >= feed.filter("status <> 200").count()


def test_stream_merge_keeps_earliest_landing_then_lower_price(spark):
    ts = dt.datetime
    rows = spark.createDataFrame([
        ("c1", "normal", 9.0, dt.date(2026, 5, 1), ts(2026, 5, 1, 8)),
        ("c1", "normal", 7.0, dt.date(2026, 5, 1), ts(2026, 5, 1, 9)),  # later: loses despite a lower price
        ("c2", "holofoil", 4.5, dt.date(2026, 5, 1), ts(2026, 5, 2, 0)),
        ("c2", "holofoil", 4.25, dt.date(2026, 5, 1), ts(2026, 5, 2, 0)),  # same landing: lower price wins
        ("c2", "holofoil", 1.0, dt.date(2026, 5, 2), ts(2026, 5, 3, 0)),
    ], stream.OUTPUT_SCHEMA)
    got = {(r["id"], r["date"]): (r["market_price"], r["fetched_at"]) for r in stream.earliest_per_key(rows).collect()}
    assert got == {("c1", dt.date(2026, 5, 1)): (9.0, ts(2026, 5, 1, 8)),
                   ("c2", dt.date(2026, 5, 1)): (4.25, ts(2026, 5, 2, 0)),
                   ("c2", dt.date(2026, 5, 2)): (1.0, ts(2026, 5, 3, 0))}
