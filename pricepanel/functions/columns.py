"""Column-level helpers shared by the operators.

Means and deviations of prices are computed from exact decimal sums, so a
result does not depend on the order in which partial sums are combined and
equal prices never look different by rounding noise.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices carry cents; sums stay exact in these decimal types.
CENTS = "decimal(12,2)"
WIDE = "decimal(38,4)"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _over(agg: Column, window) -> Column:
    return agg.over(window) if window is not None else agg


def exact_sum(c, window=None) -> Column:
    """Sum of a price column in decimal, returned as a double."""
    return _over(F.sum(col(c).cast(CENTS)), window).cast("double")


def exact_mean(c, window=None) -> Column:
    """Mean of a price column: exact decimal sum over the non-NULL count."""
    c = col(c)
    return F.try_divide(_over(F.sum(c.cast(CENTS)), window).cast("double"),
                        _over(F.count(c), window).cast("double"))


def round_half_up(c, places: int) -> Column:
    """Round half away from zero on the decimal reading of a double."""
    return F.round(col(c).cast("decimal(38,12)"), places).cast("double")


def default_variant(c="variant") -> Column:
    """A NULL variant reads as 'normal'."""
    return F.coalesce(col(c), F.lit("normal"))


def slash_date(c) -> Column:
    """Parse ``yyyy/MM/dd`` text to a date; anything else gives NULL."""
    return F.try_to_date(col(c), "yyyy/MM/dd")


def dash_date(c) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; anything else gives NULL."""
    return F.try_to_date(col(c), "yyyy-MM-dd")


# Shifts a time in microseconds left of any price in cents (offset keeps cents non-negative).
PRICE_DIGITS = 10 ** 13
PRICE_OFFSET = 5 * 10 ** 12


def time_then_price(ts, price) -> Column:
    """A ``decimal(38,0)`` ordering rows by a timestamp, then by price.

    A NULL time counts as the oldest.  A plain number rather than a struct,
    so ``min_by``/``max_by`` over it run as hash aggregates.
    """
    micros = F.coalesce(F.unix_micros(col(ts)), F.lit(0)).cast("decimal(38,0)")
    cents = F.round(col(price) * 100).try_cast("decimal(38,0)")
    return micros * F.lit(PRICE_DIGITS).cast("decimal(38,0)") + cents + F.lit(PRICE_OFFSET).cast("decimal(38,0)")
