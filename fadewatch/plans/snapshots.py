"""Monthly snapshot grid and the booking-to-snapshot expansion.

Every snapshot ``s`` (a month start) looks back over ``[s - 90, s)`` and
forward over the outcome window ``[s, s + 90)``.  Instead of joining the
bookings with the grid, each booking is expanded to the month starts whose
180-day span contains it (at most six), with ``explode(sequence(...))`` - a
per-row projection with no join and no shuffle, whose cost does not depend on
the number of snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, Settings


def snapshot_dates(settings: Settings = DEFAULTS) -> list[dt.date]:
    out, d = [], settings.first_snapshot
    while d <= settings.last_snapshot:
        out.append(d)
        d = dt.date(d.year + (d.month // 12), d.month % 12 + 1, 1)
    return out


def split_of(snapshot: Column, settings: Settings = DEFAULTS) -> Column:
    """Chronological split of a snapshot date."""
    return (
        F.when(snapshot < F.lit(settings.validation_start), F.lit("train"))
        .when(snapshot < F.lit(settings.test_start), F.lit("validation"))
        .otherwise(F.lit("test"))
    )


def snapshot_grid(spark: SparkSession, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per snapshot with its window bounds and split."""
    s = F.col("snapshot_date")
    grid = spark.range(1).select(
        F.explode(F.sequence(F.lit(settings.first_snapshot), F.lit(settings.last_snapshot),
                             F.expr("INTERVAL 1 MONTH"))).alias("snapshot_date")
    )
    return grid.select(
        "snapshot_date",
        F.date_sub(s, settings.lookback_days).alias("w90_start"),
        F.date_sub(s, 60).alias("prev30_start"),
        F.date_sub(s, 30).alias("w30_start"),
        F.date_add(s, settings.outcome_days).alias("outcome_end"),
        split_of(s, settings).alias("split"),
    )


def snapshots_after(day: Column, settings: Settings = DEFAULTS, inclusive: bool = False) -> Column:
    """Array of grid snapshots ``s`` with ``day < s`` (or ``<=``), in order; empty if none."""
    first_month = F.trunc(day, "month")
    if inclusive:
        start = F.when(first_month == day, first_month).otherwise(F.add_months(first_month, 1))
    else:
        start = F.add_months(first_month, 1)
    start = F.greatest(start, F.lit(settings.first_snapshot))
    end = F.lit(settings.last_snapshot)
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )


def snapshots_covering(day: Column, settings: Settings = DEFAULTS) -> Column:
    """Array of grid snapshots ``s`` with ``s - lookback <= day < s + outcome``."""
    lo = F.date_sub(day, settings.outcome_days - 1)  # s > day - outcome
    hi = F.date_add(day, settings.lookback_days)  # s <= day + lookback
    first_month = F.trunc(lo, "month")
    start = F.when(first_month == lo, first_month).otherwise(F.add_months(first_month, 1))
    start = F.greatest(start, F.lit(settings.first_snapshot))
    end = F.least(F.trunc(hi, "month"), F.lit(settings.last_snapshot))
    return F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(
        F.array().cast("array<date>")
    )


def booking_span(settings: Settings = DEFAULTS) -> tuple[dt.date, dt.date]:
    """Booking dates any snapshot window can reach: ``[first - lookback, last + outcome)``."""
    return (
        settings.first_snapshot - dt.timedelta(days=settings.lookback_days),
        settings.last_snapshot + dt.timedelta(days=settings.outcome_days),
    )


def booking_snapshot_pairs(bookings: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each booking once per snapshot whose look-back or outcome window holds it,
    with ``days_before = s - booking_date`` (1..90 look-back, -89..0 outcome)."""
    return bookings.withColumn("snapshot_date", F.explode(snapshots_covering(F.col("booking_date"), settings))) \
        .withColumn("days_before", F.datediff(F.col("snapshot_date"), F.col("booking_date")))
