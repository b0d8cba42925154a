"""The monthly feature table (the *mart*) and its parts.

``monthly -> panel (registry metadata, daily means) -> series indicators ->
set index, release features, search interest -> 50 columns``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.functions.columns import dash_date, exact_mean, slash_date
from pricepanel.operators.indicators import series_indicators
from pricepanel.sources.prices import SERIES, clean_monthly, daily_to_monthly, scan_monthly_prices

RELEASE_WINDOW_DAYS = 90
# Rows of a set index that are sent to every task; a larger one is joined by shuffle.
BROADCAST_ROWS = 1_000_000
# Two numbers closer than this are one value computed in another order.
SAME_NUMBER = 1e-9

MART_COLUMNS = [
    "card_id", "price_date", "monthly_price", "name", "set_id", "set_name", "set_release_date", "rarity",
    "variant", "is_specialty_set", "packs_per_specific_card", "daily_price", "launch_price", "price_running_max",
    "price_ma_3m", "price_ma_6m", "price_ma_12m", "price_stddev_3m", "days_since_release", "price_6m_high",
    "price_6m_low", "stochastic_k_6m", "stochastic_k_3m", "above_ma_3m", "above_ma_6m", "above_ma_12m",
    "price_1m_ago", "price_3m_ago", "price_6m_ago", "price_12m_ago", "price_60m_ago",
    "price_vs_ma_3m", "price_vs_ma_6m", "price_vs_ma_12m", "price_change_1m_pct", "price_change_3m_pct",
    "price_change_6m_pct", "price_change_12m_pct", "price_change_since_launch", "price_cv_3m", "price_ath_ratio",
    "months_above_ma_12m", "days_since_recent_set_release", "hype_weighted_release_90d", "interest_score",
    "month_of_year", "price_vs_set_index", "next_1m_price", "next_3m_price", "next_6m_price",
]

# Registry columns the mart carries.
REGISTRY_FIELDS = ["name", "set_id", "set_name", "set_release_date", "rarity", "is_specialty_set",
                   "packs_per_specific_card"]

PANEL_COLUMNS = ["card_id", "variant", "price_date", "monthly_price", "name", "set_id", "set_name",
                 "set_release_date", "rarity", "is_specialty_set", "packs_per_specific_card", "daily_price",
                 "launch_price", "price_running_max"]


def registry_metadata(registry_keyed: DataFrame) -> DataFrame:
    """Registry columns the panel carries, one row per series key."""
    return registry_keyed.select(
        *SERIES, "name", "set_id", "set_name", slash_date("set_release_date").alias("set_release_date"),
        "rarity", "is_specialty_set", "packs_per_specific_card")


def attach_metadata(monthly: DataFrame, registry_keyed: DataFrame, daily_monthly: DataFrame) -> DataFrame:
    """Left-join registry metadata (by series) and the month's daily mean (by series and month)."""
    with_meta = monthly.join(registry_metadata(registry_keyed), SERIES, "left")
    daily = daily_monthly.select(*SERIES, F.col("price_month").alias("_month"), "daily_price")
    joined = with_meta.join(
        daily, (with_meta.card_id == daily.card_id) & (with_meta.variant == daily.variant)
        & (F.trunc(with_meta.price_date, "month") == daily._month), "left")
    return joined.select(with_meta["*"], daily.daily_price)


def price_panel(monthly: DataFrame, registry_keyed: DataFrame, daily_monthly: DataFrame) -> DataFrame:
    """Each monthly price with registry metadata, the month's daily mean, launch price and running high."""
    w = Window.partitionBy(*SERIES).orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    panel = attach_metadata(monthly, registry_keyed, daily_monthly).withColumns({
        "launch_price": F.first("p").over(w),
        "price_running_max": F.max("p").over(w),
    })
    return panel.withColumnRenamed("p", "monthly_price").select(*PANEL_COLUMNS)


def set_price_index(monthly: DataFrame, registry_keyed: DataFrame) -> DataFrame:
    """Unweighted mean price of registered series per set and date.

    A partial aggregate: a large set's rows are summed map-side before the
    shuffle, so a hot set does not overload one task.
    """
    registered = monthly.join(registry_keyed.select(*SERIES, "set_id"), SERIES, "inner")
    return (registered.groupBy("set_id", "price_date")
            .agg(exact_mean("p").alias("set_price_index"), F.count("p").alias("series_count")))


def attach_set_index(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Adds ``set_price_index`` by set and date.

    Rows without a set match nothing; their card id stands in for the set, which
    spreads them over the shuffle instead of sending them all to one task.
    """
    keyed = rows.withColumn("_set", F.coalesce("set_id", F.concat(F.lit("unregistered "), "card_id")))
    return keyed.join(index.select(F.col("set_id").alias("_set"), "price_date", "set_price_index"),
                      ["_set", "price_date"], "left").drop("_set")


def price_vs_set_index(monthly: DataFrame, registry_keyed: DataFrame) -> DataFrame:
    """Each cleaned monthly price over its set's index on the same date; NULL when unregistered or 0."""
    index = set_price_index(monthly, registry_keyed)
    keyed = monthly.join(registry_keyed.select(*SERIES, "set_id"), SERIES, "left")
    joined = attach_set_index(keyed, index)
    return joined.select(*SERIES, "price_date",
                         F.try_divide(F.col("p"), F.col("set_price_index")).alias("price_vs_set_index"))


def set_hype_scores(monthly: DataFrame, registry_raw: DataFrame) -> DataFrame:
    """Mean first post-release price of each released set's registered series.

    For each registered series with a release date, its price at the earliest
    date on or after release; then the mean per set and release date.  The
    score may use prices later than the dates it is attached to.
    """
    series = (registry_raw.select(F.col("id").alias("card_id"),
                                  F.coalesce("variant", F.lit("normal")).alias("variant"), "set_id",
                                  slash_date("set_release_date").alias("set_release_date"))
              .filter(F.col("set_release_date").isNotNull()).distinct())
    after = monthly.join(series, SERIES, "inner").filter(F.col("price_date") >= F.col("set_release_date"))
    first = (after.groupBy(*SERIES, "set_id", "set_release_date")
             .agg(F.min_by("p", "price_date").alias("first_price")))
    return (first.groupBy("set_id", "set_release_date")
            .agg(exact_mean("first_price").alias("set_hype_score"), F.count("first_price").alias("series_count")))


def release_features(monthly: DataFrame, hype: DataFrame, days: int = RELEASE_WINDOW_DAYS) -> DataFrame:
    """Per price date: days since the latest scored release, and the summed score of the last ``days`` days.

    Computed on one timeline of distinct price dates and set releases (both
    bounded by the calendar and the set catalog, not by the number of cards):
    a running max of release days gives the age of the newest release, and a
    ``days``-wide range window sums the scores, so no date x set pairs are built.
    """
    dates = monthly.select(F.col("price_date").alias("day")).distinct().select(
        "day", F.lit(1).alias("is_date"), F.lit(None).cast("double").alias("score"),
        F.lit(None).cast("int").alias("release_day"))
    releases = hype.select(F.col("set_release_date").alias("day"), F.lit(0).alias("is_date"),
                           F.col("set_hype_score").alias("score"),
                           F.unix_date("set_release_date").alias("release_day"))
    timeline = dates.unionByName(releases).withColumn("d", F.unix_date("day"))
    upto = Window.orderBy("d").rangeBetween(Window.unboundedPreceding, 0)
    recent = Window.orderBy("d").rangeBetween(-days, 0)
    scored = timeline.withColumns({
        "last_release": F.max("release_day").over(upto),
        "hype": F.sum("score").over(recent),
    })
    return (scored.filter((F.col("is_date") == 1) & F.col("last_release").isNotNull())
            .select(F.col("day").alias("price_date"),
                    (F.col("d") - F.col("last_release")).cast("long").alias("days_since_recent_set_release"),
                    F.coalesce("hype", F.lit(0.0)).alias("hype_weighted_release_90d")))


def calendar_features(monthly: DataFrame, registry_keyed: DataFrame) -> DataFrame:
    """Days since the card's set release (negative before it) and month of year."""
    meta = registry_keyed.select(*SERIES, slash_date("set_release_date").alias("release"))
    joined = monthly.join(meta, SERIES, "left")
    return joined.select(*SERIES, "price_date",
                         F.datediff("price_date", "release").cast("long").alias("days_since_release"),
                         F.month("price_date").cast("long").alias("month_of_year"))


def monthly_interest(weekly: DataFrame) -> DataFrame:
    """Composite search interest per calendar month, every month of the span present.

    A week's score is the mean of its non-NULL keyword columns (every column
    but ``date`` and ``isPartial``); a month's is the mean of its non-NULL week
    scores.  Months without a score appear with NULL.
    """
    keywords = [c for c in weekly.columns if c not in ("date", "isPartial")]
    values = F.array_compact(F.array(*[F.col(c).cast("double") for c in keywords]))
    week_score = F.try_divide(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x),
                              F.size(values).cast("double"))
    weeks = weekly.select(F.trunc(F.to_date("date"), "month").alias("trend_date"), week_score.alias("s"))
    months = weeks.groupBy("trend_date").agg(F.avg("s").alias("interest_score"))
    span = weeks.agg(F.min("trend_date").alias("lo"), F.max("trend_date").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("trend_date"))
    return spine.join(months, "trend_date", "left").select("trend_date", "interest_score")


def attach_interest(monthly: DataFrame, interest: DataFrame) -> DataFrame:
    """Each monthly price with its calendar month's interest score; no value carried across months."""
    scores = F.broadcast(interest.select(F.col("trend_date").alias("_month"), "interest_score"))
    joined = monthly.join(scores, F.trunc(monthly.price_date, "month") == scores._month, "left")
    return joined.select(*SERIES, "price_date", "interest_score")


def build_feature_mart(monthly: DataFrame, registry_keyed: DataFrame, registry_raw: DataFrame,
                       daily_monthly: DataFrame, interest: DataFrame) -> DataFrame:
    """The 50-column feature table, one row per cleaned monthly price.

    Shuffles: the monthly de-duplication, the series join (reused by every
    window), and small aggregates (set index, set scores) that return through
    broadcast joins chosen by adaptive execution from their measured size.
    """
    # the set index joins the narrow panel, before the windows widen it
    panel = attach_set_index(attach_metadata(monthly, registry_keyed, daily_monthly), set_price_index(monthly, registry_keyed))
    feats = series_indicators(panel)
    return attach_market_columns(feats, monthly, registry_raw, interest)


def attach_market_columns(rows: DataFrame, monthly: DataFrame, registry_raw: DataFrame, interest: DataFrame) -> DataFrame:
    """The mart columns of indicator rows that hold their set's ``set_price_index`` and metadata."""
    # One row per distinct price date: bounded by the calendar, never by the
    # number of series.  Broadcasting it keeps the wide mart rows from being
    # shuffled onto the few dozen month keys a price-date join would use.
    release = F.broadcast(release_features(monthly, set_hype_scores(monthly, registry_raw)))
    scores = F.broadcast(interest.select(F.col("trend_date").alias("_month"), "interest_score"))
    out = (rows.join(release, "price_date", "left")
           .join(scores, F.trunc(F.col("price_date"), "month") == F.col("_month"), "left"))
    out = out.withColumns({
        "monthly_price": F.col("p"),
        "days_since_release": F.datediff("price_date", "set_release_date").cast("long"),
        "month_of_year": F.month("price_date").cast("long"),
        "price_vs_set_index": F.try_divide(F.col("p"), F.col("set_price_index")),
    })
    return out.select(*MART_COLUMNS)


def series_digests(monthly_raw: DataFrame, registry_keyed: DataFrame) -> DataFrame:
    """``card_id, variant, digest``: one hash per series of its stored monthly rows and its registry metadata."""
    rows = scan_monthly_prices(monthly_raw)
    stored = rows.groupBy(*SERIES).agg(row_digest(["price_date", "nm_price", "scraped_at"]).alias("prices"))
    metadata = registry_metadata(registry_keyed)
    described = metadata.select(*SERIES, F.to_json(F.struct(*[c for c in metadata.columns if c not in SERIES])).alias("metadata"))
    return stored.join(described, SERIES, "left").select(
        *SERIES, F.xxhash64("prices", F.coalesce("metadata", F.lit(""))).alias("digest"))


def month_digests(daily_raw: DataFrame) -> DataFrame:
    """``price_month, digest``: one hash per calendar month of its daily price rows."""
    return (daily_raw.groupBy(F.trunc(dash_date("date"), "month").alias("price_month"))
            .agg(row_digest(["id", "variant", "market_price", "date"]).cast("string").alias("digest")))


def row_digest(columns: list[str]) -> F.Column:
    """Order-free hash of a group's rows; NULLs count, and so do repeats."""
    return F.sum(F.xxhash64(F.to_json(F.struct(*columns))).cast("decimal(38,0)"))


def update_feature_mart(stored: DataFrame, changed: DataFrame, months: list, monthly_raw: DataFrame,
                        registry_keyed: DataFrame, registry_raw: DataFrame, daily_raw: DataFrame,
                        interest: DataFrame) -> DataFrame:
    """The mart of the current inputs, taken from an earlier one but for what has changed since.

    ``changed`` holds the series whose monthly prices or registry metadata
    differ from those that ``stored`` was built from, series gone since
    included; ``months`` are the calendar months whose daily prices differ.
    Only changed series go through cleaning and the window indicators.  Daily
    means are looked up again in the given months alone.  Columns that compare
    a price with its set or the market depend on all series; they are small
    aggregates of the stored prices and are attached anew to every row.
    """
    kept = stored.join(changed, SERIES, "left_anti").withColumnRenamed("monthly_price", "p")
    monthly = clean_monthly(monthly_raw).join(changed, SERIES, "left_semi").checkpoint()
    daily = daily_raw.join(changed.select(F.col("card_id").alias("id"), "variant"), ["id", "variant"], "left_semi")
    rebuilt = series_indicators(attach_metadata(monthly, registry_keyed, daily_to_monthly(daily)))
    columns = [c for c in rebuilt.columns if c in kept.columns]

    month = F.trunc("price_date", "month")
    touched = month.isin(months) if months else F.lit(False)
    means = (daily_to_monthly(daily_raw.where(F.trunc(dash_date("date"), "month").isin(months) if months else F.lit(False)))
             .select(*SERIES, F.col("price_month").alias("_month"), "daily_price"))
    looked_up = (kept.where(touched).drop("daily_price").withColumn("_month", month)
                 .join(means, [*SERIES, "_month"], "left"))
    rows = kept.where(~touched).select(*columns).unionByName(looked_up.select(*columns)).unionByName(rebuilt.select(*columns))

    prices = kept.select(*monthly.columns).unionByName(monthly)
    index = set_price_index(prices, registry_keyed).checkpoint()
    if index.count() <= BROADCAST_ROWS:
        index = F.broadcast(index)
    return attach_market_columns(attach_set_index(rows, index), prices, registry_raw, interest)


def mart_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of the mart ``after`` that ``before`` lacks or holds with other values, with the names of those columns.

    Numbers less than ``SAME_NUMBER`` apart are equal, and NULL equals only NULL.
    """
    key = ["card_id", "variant", "price_date"]
    names = sorted(c for c in after.columns if c not in key)
    types = dict(after.dtypes)

    def differs(name: str) -> F.Column:
        now, then = F.col(f"now.{name}"), F.col(f"then.{name}")
        same = now.eqNullSafe(then)
        if types[name] == "double":
            same = same | F.coalesce(F.abs(now - then) < SAME_NUMBER, F.lit(False))
        return ~same

    pairs = after.select(*key, F.struct(*names).alias("now")).join(before.select(*key, F.struct(*names).alias("then")), key, "left")
    changed = F.array_compact(F.array(*[F.when(differs(name), F.lit(name)) for name in names]))
    is_new = F.col("then").isNull()
    return (pairs.select(*key, F.when(is_new, "new").otherwise("changed").alias("change"),
                         F.when(~is_new, changed).alias("changed_columns"), "now.monthly_price", "now.daily_price")
            .filter((F.col("change") == "new") | (F.size("changed_columns") > 0)))
