"""Joins of dated rows with the intervals that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(points: DataFrame, intervals: DataFrame, by: str, day: str, start: str, end: str, bin_days: int) -> DataFrame:
    """Each row of ``points`` with each interval of the same ``by`` for which ``start <= day < end``.

    Time is cut into bins of ``bin_days``.  Intervals are filed once per bin that they
    touch and points in their own one, so the join is on ``by`` and bin, and only then
    compares dates: about the length of the intervals is a good bin.  Intervals that
    are empty or lack a date match nothing.
    """
    def bin_of(date):
        return F.floor(F.unix_date(date) / bin_days)

    filed = intervals.where(F.col(start) < F.col(end)).withColumn(
        "_bin", F.explode(F.sequence(bin_of(F.col(start)), bin_of(F.date_sub(F.col(end), 1))))
    )
    found = points.withColumn("_bin", bin_of(F.col(day))).join(filed, [by, "_bin"])
    return found.where((F.col(day) >= F.col(start)) & (F.col(day) < F.col(end))).drop("_bin")
