"""Combinations of behaviours that are frequent among the accounts at highest risk."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, Settings
from fadewatch.operators.ordered import OrderKey, running_totals
from fadewatch.plans.decisions import KEYS, risk_segments, validation_standin
from fadewatch.plans.features import feature_table

HIGH_RISK = "top_10pct_risk"


def quarter_limits(rows: DataFrame, features: tuple[str, ...]) -> dict[str, tuple[float, float]]:
    """Per feature, the smallest values that at least one and three quarters of the rows don't exceed."""
    counts = rows.select(*(F.col(f).cast("double").alias(f) for f in features)).unpivot([], list(features), "feature", "value").groupBy("feature", "value").agg(
        F.count("*").alias("n"))
    ranked = running_totals(counts, [OrderKey("value")], {"upto": F.col("n")}, partition_by=("feature",))
    all_rows = rows.count()
    limits = ranked.groupBy("feature").agg(*(F.min(F.when(F.col("upto") * 4 >= part * all_rows, F.col("value"))) for part in (1, 3)))
    return {feature: (lower, upper) for feature, lower, upper in limits.collect()}  # one row per feature


def _subsets(items: Column) -> Column:
    """All non-empty subsets of an array, in the order of its elements."""
    empty = F.array(F.array().cast("array<string>"))
    grown = F.aggregate(items, empty, lambda sets, item: F.concat(sets, F.transform(sets, lambda s: F.concat(s, F.array(item)))))
    return F.filter(grown, lambda s: F.size(s) > 0)


def segment_patterns(rows: DataFrame, features: tuple[str, ...], least_percent: int = 10) -> DataFrame:
    """Patterns that at least ``least_percent`` of the high-risk rows match, with their share in both segments.

    A row has the item 'feature=low' in the lowest quarter of a feature and
    'feature=high' in the highest.  Equal combinations of items are counted before their
    subsets are formed.  There are at most 3^features of them, so from there on the
    work doesn't grow with the rows.
    """
    limits = quarter_limits(rows, features)
    if not limits:
        return rows.sparkSession.createDataFrame([], (
            "pattern string, items int, high_risk_rows long, other_rows long, high_risk_support double, other_support double, lift double"))
    items = F.array(*(
        F.when(F.col(f) <= limits[f][0], f"{f}=low").when(F.col(f) > limits[f][1], f"{f}=high") for f in sorted(features)
    ))
    high = F.col("risk_segment") == HIGH_RISK
    combined = rows.groupBy(F.array_sort(F.array_compact(items)).alias("items")).agg(F.count_if(high).alias("high"), F.count_if(~high).alias("other"))
    totals = combined.agg(F.sum("high").alias("all_high"), F.sum("other").alias("all_other"))  # one row
    found = combined.select(F.explode(_subsets(F.col("items"))).alias("items"), "high", "other").groupBy("items").agg(
        F.sum("high").alias("high"), F.sum("other").alias("other"),
    ).join(F.broadcast(totals), F.col("high") * 100 >= F.col("all_high") * least_percent).where("all_high > 0")
    other = F.try_divide(F.col("other"), F.col("all_other"))
    share = F.col("high") / F.col("all_high")
    return found.select(
        F.array_join("items", " & ").alias("pattern"), F.size("items").alias("items"), F.col("high").alias("high_risk_rows"),
        F.col("other").alias("other_rows"), share.alias("high_risk_support"), other.alias("other_support"), F.try_divide(share, other).alias("lift"),
    )


def risk_segment_patterns_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Frequent behaviour patterns of the top-decile risk segment, and how common they are elsewhere."""
    segments = risk_segments(validation_standin(spark, data_dir, settings), settings).select(*KEYS, "risk_segment")
    rows = segments.join(feature_table(spark, data_dir, settings).select(*KEYS, *settings.profile_features), KEYS)
    return segment_patterns(rows, settings.profile_features)
