"""Per-series technical indicators over the cleaned monthly prices.

All windows share one partitioning ``(card_id, variant)`` and one order
``price_date``, so Spark plans them as a single exchange and sort.  Calendar
windows ``W(n)`` hold the rows dated from ``price_date - n months`` to
``price_date``, both ends included (up to n + 1 monthly points); lags count
rows, so after a gap "3 months ago" reaches further back.  Means and
deviations come from exact sums of whole cents, which windows add up faster as
integers than as decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SERIES_ORDER = "PARTITION BY card_id, variant ORDER BY price_date"
# The price in whole cents.
CENTS = "CAST(CAST(p AS DECIMAL(12,2)) * 100 AS BIGINT)"
MA_MONTHS = (3, 6, 12)
LAGS = (1, 3, 6, 12, 60)
CHANGE_LAGS = (1, 3, 6, 12)
FORWARD_DAYS = {"next_1m_price": 31, "next_3m_price": 92, "next_6m_price": 183}


def month_frame(n: int) -> str:
    return f"({SERIES_ORDER} RANGE BETWEEN INTERVAL {n} MONTHS PRECEDING AND CURRENT ROW)"


def forward_frame(days: int) -> str:
    return f"({SERIES_ORDER} RANGE BETWEEN INTERVAL 1 DAYS FOLLOWING AND INTERVAL {days} DAYS FOLLOWING)"


def rows_frame(preceding: str) -> str:
    return f"({SERIES_ORDER} ROWS BETWEEN {preceding} PRECEDING AND CURRENT ROW)"


def _sum_cents(frame: str) -> str:
    return f"sum({CENTS}) OVER {frame}"


def _count(frame: str) -> str:
    return f"count(p) OVER {frame}"


def window_mean(frame: str) -> Column:
    return F.expr(f"try_divide({_sum_cents(frame)} / 100D, CAST({_count(frame)} AS DOUBLE))")


def window_stddev(frame: str) -> Column:
    n = _count(frame)
    s1 = f"CAST({_sum_cents(frame)} * 0.01BD AS DECIMAL(22,2))"
    s2 = f"sum(CAST(p AS DECIMAL(12,2)) * CAST(p AS DECIMAL(12,2))) OVER {frame}"
    num = f"CAST(CAST({n} AS DECIMAL(10,0)) * {s2} - {s1} * {s1} AS DOUBLE)"
    return F.expr(f"CASE WHEN {n} >= 2 THEN sqrt(greatest({num}, 0D) / CAST({n} * ({n} - 1) AS DOUBLE)) END")


def window_above_mean(frame: str) -> Column:
    """p strictly above the frame mean, compared exactly as ``p * count > sum``."""
    return F.expr(f"{CENTS} * {_count(frame)} > {_sum_cents(frame)}")


def moving_average_columns() -> dict[str, Column]:
    """Moving averages, volatility, range, oscillators and above-average flags (ordered)."""
    cols: dict[str, Column] = {}
    for n in MA_MONTHS:
        cols[f"price_ma_{n}m"] = window_mean(month_frame(n))
    cols["price_stddev_3m"] = window_stddev(month_frame(3))
    cols["price_6m_high"] = F.expr(f"max(p) OVER {month_frame(6)}")
    cols["price_6m_low"] = F.expr(f"min(p) OVER {month_frame(6)}")
    cols["price_3m_high"] = F.expr(f"max(p) OVER {month_frame(3)}")
    cols["price_3m_low"] = F.expr(f"min(p) OVER {month_frame(3)}")
    for n in MA_MONTHS:
        cols[f"above_ma_{n}m"] = window_above_mean(month_frame(n))
    return cols


def derive_moving_average_ratios(df: DataFrame) -> DataFrame:
    """Oscillators and ratios computed from the window columns."""
    return df.withColumns({
        "stochastic_k_6m": F.try_divide(F.col("p") - F.col("price_6m_low"),
                                        F.col("price_6m_high") - F.col("price_6m_low")),
        "stochastic_k_3m": F.try_divide(F.col("p") - F.col("price_3m_low"),
                                        F.col("price_3m_high") - F.col("price_3m_low")),
        **{f"price_vs_ma_{n}m": F.try_divide(F.col("p") - F.col(f"price_ma_{n}m"), F.col(f"price_ma_{n}m"))
           for n in MA_MONTHS},
        "price_cv_3m": F.try_divide(F.col("price_stddev_3m"), F.col("p")),
    })


def lag_columns() -> dict[str, Column]:
    cols = {f"price_{n}m_ago": F.expr(f"lag(p, {n}) OVER ({SERIES_ORDER})") for n in LAGS}
    cols["launch_price"] = F.expr(f"first(p) OVER {rows_frame('UNBOUNDED')}")
    cols["price_running_max"] = F.expr(f"max(p) OVER {rows_frame('UNBOUNDED')}")
    return cols


def derive_lag_ratios(df: DataFrame) -> DataFrame:
    ratio = F.try_divide(F.col("p"), F.col("launch_price"))
    return df.withColumns({
        **{f"price_change_{n}m_pct": F.try_divide(F.col("p") - F.col(f"price_{n}m_ago"), F.col(f"price_{n}m_ago"))
           for n in CHANGE_LAGS},
        "price_change_since_launch": F.when(ratio > 0, F.ln(ratio)),
        "price_ath_ratio": F.try_divide(F.col("p"), F.col("price_running_max")),
    })


def months_above_column() -> Column:
    """Among this row and the 11 before it, rows whose p is above their own 12-month mean."""
    return F.expr(f"CAST(sum(CASE WHEN above_ma_12m THEN 1 ELSE 0 END) OVER {rows_frame('11')} AS BIGINT)")


def forward_columns() -> dict[str, Column]:
    """Latest price within the next 31, 92 and 183 days (a bounded forward as-of lookup)."""
    return {name: F.expr(f"last(p) OVER {forward_frame(days)}") for name, days in FORWARD_DAYS.items()}


def series_indicators(monthly: DataFrame) -> DataFrame:
    """Every window indicator of the mart on a frame keyed ``card_id, variant, price_date`` with ``p``.

    One exchange and one sort: every window expression uses the same
    partitioning and order; the 12-row count of above-average months is a
    second window pass over the already sorted rows.
    """
    first = monthly.withColumns({**moving_average_columns(), **lag_columns(), **forward_columns()})
    second = first.withColumn("months_above_ma_12m", months_above_column())
    return derive_lag_ratios(derive_moving_average_ratios(second))


MOVING_AVERAGE_OUTPUT = ["price_ma_3m", "price_ma_6m", "price_ma_12m", "price_stddev_3m", "price_6m_high",
                         "price_6m_low", "stochastic_k_6m", "stochastic_k_3m", "above_ma_3m", "above_ma_6m",
                         "above_ma_12m", "price_vs_ma_3m", "price_vs_ma_6m", "price_vs_ma_12m", "price_cv_3m"]

LAG_OUTPUT = ["price_1m_ago", "price_3m_ago", "price_6m_ago", "price_12m_ago", "price_60m_ago",
              "price_change_1m_pct", "price_change_3m_pct", "price_change_6m_pct", "price_change_12m_pct",
              "price_change_since_launch", "price_ath_ratio", "months_above_ma_12m"]


def moving_average_features(monthly: DataFrame) -> DataFrame:
    df = derive_moving_average_ratios(monthly.withColumns(moving_average_columns()))
    return df.select("card_id", "variant", "price_date", *MOVING_AVERAGE_OUTPUT)


def lag_return_features(monthly: DataFrame) -> DataFrame:
    first = monthly.withColumns({**lag_columns(), "above_ma_12m": window_above_mean(month_frame(12))})
    df = derive_lag_ratios(first.withColumn("months_above_ma_12m", months_above_column()))
    return df.select("card_id", "variant", "price_date", *LAG_OUTPUT)


def forward_price_labels(monthly: DataFrame) -> DataFrame:
    return monthly.withColumns(forward_columns()).select("card_id", "variant", "price_date", *FORWARD_DAYS)
