"""As-of joins and other running maxima, without one task per group.

``running_max`` deals rows out by ranges of ``by + order``.  A group that spans
several ranges, such as an account with a third of all bookings, is scanned in
several tasks: each hands the maxima at its end on to the ranges after it, in a
table with two rows per range.

An as-of join is a running maximum too.  Put the dated states and the rows that
ask for them into one table, and take the maximum of ``struct(date, ..., state)``: for
each row that is the latest state before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fadewatch.sources.store import checkpoint_dir


def running_max(df: DataFrame, by: str, order: tuple[str, ...], values: dict[str, Column]) -> DataFrame:
    """``df`` plus, per entry of ``values``, its largest non-null value up to and including each row.

    Maxima start anew for each value of ``by``, which must not be null.  Rows are in
    ascending ``order``; rows equal in it may come in either order.
    """
    checkpoint_dir(df.sparkSession)
    base = df.select("*", *(v.alias(f"_v_{n}") for n, v in values.items()))
    # The checkpoint fixes which range each row lies in: rows and handed-on maxima must agree on it.
    dealt = base.repartitionByRange(by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()

    # Only the first group of a range can have begun before it, and only the last one can go on after it.
    borders = dealt.groupBy("_range").agg(F.min(by).alias("first"), F.max(by).alias("last"))
    last = borders.select("_range", F.col("last").alias(by))
    ends = dealt.join(F.broadcast(last), ["_range", by]).groupBy("_range", by).agg(*(F.max(f"_v_{n}").alias(f"_b_{n}") for n in values))
    asked = borders.select("_range", F.col("first").alias(by), *(F.lit(None).cast(ends.schema[f"_b_{n}"].dataType).alias(f"_b_{n}") for n in values))
    earlier = Window.partitionBy(by).orderBy("_range").rangeBetween(Window.unboundedPreceding, -1)
    handed = asked.withColumn("asks", F.lit(True)).union(ends.withColumn("asks", F.lit(False))).select(
        "_range", by, "asks", *(F.max(f"_b_{n}").over(earlier).alias(f"_b_{n}") for n in values)
    ).where("asks").drop("asks")

    inside = Window.partitionBy("_range", by).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = dealt.select("*", *(F.max(f"_v_{n}").over(inside).alias(f"_s_{n}") for n in values))
    # One row per range, so its size doesn't follow the data.
    return scanned.join(F.broadcast(handed), ["_range", by], "left").select(
        *df.columns, *(F.greatest(f"_s_{n}", f"_b_{n}").alias(n) for n in values)
    )
