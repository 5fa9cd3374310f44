"""Rounding and safe arithmetic.

Reports round half away from zero. Decimal measures stay decimal until the
final rounding so sums are exact; a double is first read as the decimal it
prints as, so ``2.675`` rounds to ``2.68``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up(c, dp: int = 2) -> Column:
    """Round half away from zero to ``dp`` places, as a double."""
    return F.round(col_of(c).cast("decimal(38,10)"), dp).cast("double")


def pct(numerator, denominator, dp: int | None = None) -> Column:
    """Percentage ``numerator / denominator x 100``; NULL on a zero denominator."""
    value = F.try_divide(col_of(numerator) * F.lit(100), col_of(denominator))
    return value if dp is None else half_up(value, dp)


def dec_zero(c, precision: int = 28, scale: int = 2) -> Column:
    """A decimal sum with 0 in place of NULL (empty or all-NULL groups)."""
    return F.coalesce(col_of(c), F.lit(0)).cast(f"decimal({precision},{scale})")


def safe_rate(amount, hours, dp: int = 2) -> Column:
    """``amount / hours`` rounded; NULL if either is NULL, 0 when hours is 0."""
    a, h = col_of(amount), col_of(hours)
    return (F.when(a.isNull() | h.isNull(), F.lit(None).cast("double"))
            .when(h == 0, F.lit(0.0))
            .otherwise(half_up(a / h, dp)))


def oee(hours, planned, tons, target, dp: int = 1) -> Column:
    """(hours / planned) x (tons / target) x 100; NULL on a zero denominator.

    Computed as one division of the product, so no intermediate quotient
    is cut to a fixed number of decimal places before the final rounding.
    """
    value = F.try_divide(col_of(hours) * col_of(tons) * F.lit(100), col_of(planned) * col_of(target))
    return half_up(value, dp)
