"""Feature quantiles of any period, from one stored summary per snapshot and feature.

KLL sketches are mergeable: the summary of a period is the merged summary of its
snapshots, with the same rank error.  So feature rows are read once, when their
snapshot is summarised, and never again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, Settings
from fadewatch.plans.features import NUMERIC_FEATURES, feature_table
from fadewatch.plans.snapshots import split_of
from fadewatch.sources.store import TableStore

#: Size of a sketch; its rank error stays below about 0.35 % (99 % confidence).
SKETCH_SIZE = 800
QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def snapshot_sketches(rows: DataFrame, features: tuple[str, ...] = NUMERIC_FEATURES) -> DataFrame:
    """``snapshot_date, feature, sketch`` over feature rows.  All features are summarised in one pass without copying rows."""
    wide = rows.groupBy("snapshot_date").agg(*(F.kll_sketch_agg_double(F.col(f).cast("double"), SKETCH_SIZE).alias(f) for f in features))
    return wide.unpivot(["snapshot_date"], list(features), "feature", "sketch")


def period_quantiles(sketches: DataFrame, periods: Column) -> DataFrame:
    """Quantiles per feature and period; ``periods`` gives the names of all periods that a snapshot belongs to."""
    merged = sketches.withColumn("period", F.explode(periods)).groupBy("period", "feature").agg(F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
    return merged.select("period", "feature", F.kll_sketch_get_n_double("sketch").alias("rows"), *(
        F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{q * 100:.0f}") for q in QUANTILES
    ))


def feature_quantiles_by_period_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Quantiles of every numeric feature in the training, validation and test periods and over all snapshots."""
    sketches = TableStore(spark, data_dir, settings).cached(
        "feature_sketches", lambda: snapshot_sketches(feature_table(spark, data_dir, settings))
    )
    return period_quantiles(sketches, F.array(split_of(F.col("snapshot_date"), settings), F.lit("all")))
