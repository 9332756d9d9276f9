"""Small numeric helpers used by the feature and preparation jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_ratio(num: Column, den: Column) -> Column:
    """n / d as DOUBLE, 0.0 when d is 0 (or the quotient is not finite)."""
    q = F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))
    finite = q.isNotNull() & ~F.isnan(q) & (F.abs(q) != F.lit(float("inf")))
    return F.when(finite, q).otherwise(F.lit(0.0))


def signed_log1p(x: Column) -> Column:
    """sign(x) * ln(1 + |x|): odd, increasing, 0 at 0."""
    return F.signum(x) * F.log1p(F.abs(x))
