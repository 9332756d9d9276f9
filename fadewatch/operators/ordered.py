"""Running totals in a global order without a single-partition window.

A window ``OVER (ORDER BY ...)`` with no partition moves every row to one
task.  ``running_totals`` instead deals the rows out by ranges of the order keys,
sums inside each partition with an ordinary window, and adds the total of the
partitions before it, which comes from a table with one row per partition.

The ranges follow the full key, so many rows sharing one score (a hot value)
still spread over several partitions when the key has tie-breaking columns.
With ``partition_by`` the totals restart for every group; a group may span many
partitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fadewatch.sources.store import checkpoint_dir


@dataclass(frozen=True)
class OrderKey:
    column: str
    descending: bool = False


def _key_columns(df: DataFrame, keys: list[OrderKey]) -> list[Column]:
    """Key expressions in ascending form (descending numeric keys are negated)."""
    out = []
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    for k in keys:
        c = F.col(k.column)
        if k.descending:
            if types[k.column].typeName() not in ("double", "float", "long", "integer", "short", "byte", "decimal"):
                raise ValueError(f"descending order needs a numeric column: {k.column}")
            c = -c
        out.append(c.alias(f"_k{len(out)}"))
    return out


def running_totals(df: DataFrame, order: list[OrderKey], values: dict[str, Column],
                   partition_by: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """``df`` plus, for each ``values`` entry, its inclusive running sum in the
    order ``partition_by + order`` (restarting per partition group), and
    ``_row_number`` (1-based position in that order, per group).  The order
    keys must identify rows uniquely for positions to be deterministic.
    Spark chooses the number of ranges by size unless ``partitions`` is given."""
    all_keys = [OrderKey(c) for c in partition_by] + list(order)
    vals = dict(values)
    vals["_row_number"] = F.lit(1).cast("long")
    base = df.select("*", *_key_columns(df, all_keys), *[v.alias(f"_v_{n}") for n, v in vals.items()])
    key_names = [f"_k{i}" for i in range(len(all_keys))]

    # The checkpoint fixes which range each row lies in: sums and offsets must agree on it.
    checkpoint_dir(df.sparkSession)
    dealt = base.repartitionByRange(*([partitions] if partitions else []), *key_names)
    dealt = dealt.withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_range").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in vals]).select(
        "_range", *[F.coalesce(F.sum(f"_t_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in vals])
    inside = Window.partitionBy("_range").orderBy(*key_names).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = dealt.select("*", *[F.sum(f"_v_{n}").over(inside).alias(f"_s_{n}") for n in vals]).join(offsets, "_range")
    ranked = ranked.withColumns({f"_c_{n}": F.coalesce(F.col(f"_s_{n}"), F.lit(0)) + F.col(f"_o_{n}") for n in vals})

    if partition_by:
        # Group base = global running total just before the group's first row
        # (the row with the smallest global position; values may be negative).
        first = F.col("_c__row_number")
        firsts = ranked.groupBy(*partition_by).agg(
            *[F.min_by(F.col(f"_c_{n}") - F.col(f"_v_{n}"), first).alias(f"_b_{n}") for n in vals])
        ranked = ranked.join(firsts, list(partition_by), "inner")
        out = [(F.col(f"_c_{n}") - F.col(f"_b_{n}")).alias(n) for n in vals]
    else:
        out = [F.col(f"_c_{n}").alias(n) for n in vals]
    result = ranked.select(*df.columns, *out)
    return result.withColumn("_row_number", F.col("_row_number").cast("long"))


def exact_quantile_by(df: DataFrame, group: tuple[str, ...], value: str, q: float, method: str = "linear",
                      out: str = "quantile", partitions: int | None = None) -> DataFrame:
    """Exact ``q`` quantile of ``value`` per group over non-null values.

    ``linear``: with ascending x_0..x_{n-1} and p = q (n - 1),
    ``x_floor(p) + (p - floor(p)) (x_ceil(p) - x_floor(p))``.
    ``midpoint``: mean of x_floor(p) and x_ceil(p) (the usual even-count median).
    Distinct values are counted first, so repeated values cost nothing."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*group, value).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(counts, [OrderKey(value)], {"_cum": F.col("_n")}, partition_by=group,
                            partitions=partitions)
    if group:
        totals = counts.groupBy(*group).agg(F.sum("_n").alias("_total"))
        ranked = ranked.join(totals, list(group))
    else:
        ranked = ranked.withColumn("_total", F.lit(counts.agg(F.sum("_n")).first()[0]))
    p = F.lit(float(q)) * (F.col("_total") - 1).cast("double")
    lo, hi = F.floor(p), F.ceil(p)
    start = F.col("_cum") - F.col("_n")

    def holds(pos: Column) -> Column:
        return (start <= pos) & (pos < F.col("_cum"))

    picked = ranked.groupBy(*group).agg(
        F.max(F.when(holds(lo), F.col(value))).alias("_lo"),
        F.max(F.when(holds(hi), F.col(value))).alias("_hi"),
        F.first(p).alias("_p"),
    )
    if method == "midpoint":
        val = (F.col("_lo") + F.col("_hi")) / 2.0
    else:
        val = F.col("_lo") + (F.col("_p") - F.floor(F.col("_p"))) * (F.col("_hi") - F.col("_lo"))
    return picked.select(*group, val.cast("double").alias(out))
