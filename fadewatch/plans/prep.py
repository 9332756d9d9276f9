"""Model input preparation fitted on the fitting rows only.

``Preparation`` holds what is learnt from the fitting rows - per-feature mean
and population std (after the signed logarithm of the two heavy-tailed
ratios), the category levels of the three categorical features and the
balanced class weights - and turns any split into ``features`` / ``label`` /
``weight`` columns for Spark ML.  What is learnt is small (97 pairs of
numbers, tens of levels, two weights) and is collected once; applying it is
a column projection, so scoring any split is a map-only stage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, Settings
from fadewatch.functions.numeric import signed_log1p
from fadewatch.plans.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, feature_table

LOG_FEATURES = ("incoming_outgoing_ratio_90d", "amount_change_pct_30d")
KEYS = ["account_id", "snapshot_date"]


def with_signed_log(df: DataFrame) -> DataFrame:
    """Replace the two heavy-tailed ratios by sign(x) ln(1 + |x|)."""
    return df.withColumns({c: signed_log1p(F.col(c)) for c in LOG_FEATURES})


def signed_log_features_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Signed logarithm of the two heavy-tailed ratio features of every feature row."""
    ds = feature_table(spark, data_dir, settings)
    return ds.select(*KEYS, *[signed_log1p(F.col(c)).alias(f"{c}_slog") for c in LOG_FEATURES])


def scaling_stats(fit_rows: DataFrame) -> DataFrame:
    """One row per numeric feature: mean and population std over ``fit_rows`` (one pass)."""
    logged = with_signed_log(fit_rows)
    aggs = []
    for i, f in enumerate(NUMERIC_FEATURES):
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    one = logged.agg(*aggs)
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"m{i}").alias("mean"),
                     F.coalesce(F.col(f"s{i}"), F.lit(0.0)).alias("std")) for i, f in enumerate(NUMERIC_FEATURES)]
    return one.select(F.inline(F.array(*rows)))


def standardization_stats_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Mean and population std of every numeric feature over the training split."""
    ds = feature_table(spark, data_dir, settings)
    return scaling_stats(ds.where(F.col("split") == "train"))


def category_text(feature: str) -> Column:
    return F.col(feature).cast("string")


def vocabulary(fit_rows: DataFrame) -> DataFrame:
    """Category levels of the categorical features with their 0-based index
    (ascending text, null last) and row counts in ``fit_rows``."""
    stack = ", ".join(f"'{f}', CAST(`{f}` AS STRING)" for f in CATEGORICAL_FEATURES)
    long = fit_rows.selectExpr(f"stack({len(CATEGORICAL_FEATURES)}, {stack}) AS (feature, category)")
    counts = long.groupBy("feature", "category").agg(F.count(F.lit(1)).alias("train_rows"))
    # One row per level: the window runs over the vocabulary, not the rows.
    idx = F.row_number().over(Window.partitionBy("feature").orderBy(F.col("category").asc_nulls_last())) - 1
    return counts.select("feature", "category", idx.cast("int").alias("category_index"), "train_rows")


def category_vocabulary_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Training-split levels of district_id, frequency and latest_card_type."""
    ds = feature_table(spark, data_dir, settings)
    return vocabulary(ds.where(F.col("split") == "train"))


def class_weight_rows(fit_rows: DataFrame) -> DataFrame:
    counts = fit_rows.groupBy("target_disengaged").agg(F.count(F.lit(1)).alias("rows"))
    n = F.sum("rows").over(Window.partitionBy())
    return counts.select("target_disengaged", "rows",
                         (n.cast("double") / (F.lit(2.0) * F.col("rows").cast("double"))).alias("weight"))


def class_weights_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Balanced class weights of the training split."""
    ds = feature_table(spark, data_dir, settings)
    return class_weight_rows(ds.where(F.col("split") == "train"))


def protocols(settings: Settings = DEFAULTS) -> tuple:
    return (("validation", ("train",), settings.validation_start),
            ("test", ("train", "validation"), settings.test_start))


def purged_rows(dataset: DataFrame, splits: tuple[str, ...], evaluation_start: dt.date,
                outcome_days: int = DEFAULTS.outcome_days) -> DataFrame:
    """Rows of ``splits`` whose outcome window ends on or before ``evaluation_start``."""
    return dataset.where(F.col("split").isin(*splits)
                         & (F.date_add(F.col("snapshot_date"), outcome_days) <= F.lit(evaluation_start)))


def purged_training_rows_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Training rows kept by the 90-day embargo, for both purged protocols."""
    ds = feature_table(spark, data_dir, settings)
    parts = [purged_rows(ds, splits, start, settings.outcome_days).select(
        F.lit(name).alias("protocol"), *KEYS, "split", "target_disengaged")
        for name, splits, start in protocols(settings)]
    return parts[0].unionByName(parts[1])


UNSEEN = "__unseen__"


def one_hot_level_counts(dataset: DataFrame) -> DataFrame:
    """Rows per (split, feature, training level), plus rows whose value is not a training level."""
    vocab = vocabulary(dataset.where(F.col("split") == "train")).select("feature", F.col("category").alias("level"))
    stack = ", ".join(f"'{f}', CAST(`{f}` AS STRING)" for f in CATEGORICAL_FEATURES)
    long = dataset.selectExpr("split", f"stack({len(CATEGORICAL_FEATURES)}, {stack}) AS (feature, value)")
    # The vocabulary has one row per level, so it is small next to the rows.
    matched = long.join(F.broadcast(vocab), (long.feature == vocab.feature) & long.value.eqNullSafe(vocab.level),
                        "left").select("split", long.feature, F.col("level"), vocab.feature.isNotNull().alias("seen"))
    counted = matched.groupBy("split", "feature", F.when(F.col("seen"), F.col("level")).otherwise(F.lit(UNSEEN))
                              .alias("level"), F.col("seen")).agg(F.count(F.lit(1)).alias("rows"))
    splits = [r[0] for r in dataset.select("split").distinct().collect()]
    levels = vocab.select("feature", "level", F.lit(True).alias("seen")).unionByName(
        vocab.select("feature").distinct().select("feature", F.lit(UNSEEN).alias("level"), F.lit(False).alias("seen")))
    grid = levels.withColumn("split", F.explode(F.array(*[F.lit(s) for s in sorted(splits)])))
    cond = ((grid.split == counted.split) & (grid.feature == counted.feature) & (grid.seen == counted.seen)
            & grid.level.eqNullSafe(counted.level))
    return grid.join(counted, cond, "left").select(
        grid.split, grid.feature, grid.level, F.coalesce(counted.rows, F.lit(0)).cast("bigint").alias("rows"))


def one_hot_level_counts_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """One-hot coverage of every split by the training vocabulary."""
    return one_hot_level_counts(feature_table(spark, data_dir, settings))


@dataclass
class Preparation:
    means: dict
    stds: dict
    levels: dict
    weights: dict

    @classmethod
    def fit(cls, fit_rows: DataFrame) -> "Preparation":
        stats = scaling_stats(fit_rows).collect()
        vocab = vocabulary(fit_rows).orderBy("feature", "category_index").collect()
        weights = class_weight_rows(fit_rows).collect()
        levels: dict = {f: [] for f in CATEGORICAL_FEATURES}
        for r in vocab:
            levels[r["feature"]].append(r["category"])
        return cls(
            means={r["feature"]: r["mean"] for r in stats},
            stds={r["feature"]: r["std"] for r in stats},
            levels=levels,
            weights={int(r["target_disengaged"]): r["weight"] for r in weights},
        )

    def terms(self) -> list[str]:
        """Names of the design-matrix columns, in order."""
        out = list(NUMERIC_FEATURES)
        for f in CATEGORICAL_FEATURES:
            out += [f"{f}={'null' if lv is None else lv}" for lv in self.levels[f]]
        return out

    def columns(self, df: DataFrame) -> list[Column]:
        logged = {c: signed_log1p(F.col(c).cast("double")) for c in LOG_FEATURES}
        cols = []
        for i, f in enumerate(NUMERIC_FEATURES):
            x = logged.get(f, F.col(f).cast("double"))
            std = self.stds.get(f) or 0.0
            scale = std if std > 0 else 1.0
            cols.append(((x - F.lit(self.means.get(f) or 0.0)) / F.lit(scale)).alias(f"_x{i}"))
        j = len(cols)
        for f in CATEGORICAL_FEATURES:
            text = category_text(f)
            for lv in self.levels[f]:
                hit = text.isNull() if lv is None else (text == F.lit(lv))
                cols.append(F.coalesce(hit, F.lit(False)).cast("double").alias(f"_x{j}"))
                j += 1
        return cols

    def transform(self, df: DataFrame, keep: tuple[str, ...] = ("account_id", "snapshot_date", "split",
                                                                   "target_disengaged")) -> DataFrame:
        """``keep`` columns plus ``features`` (vector), ``label`` and ``weight``."""
        cols = self.columns(df)
        w = F.when(F.col("target_disengaged") == 1, F.lit(self.weights.get(1, 1.0))).otherwise(
            F.lit(self.weights.get(0, 1.0)))
        wide = df.select(*keep, *cols, F.col("target_disengaged").cast("double").alias("label"), w.alias("weight"))
        assembler = VectorAssembler(inputCols=[f"_x{i}" for i in range(len(cols))], outputCol="features")
        return assembler.transform(wide).select(*keep, "features", "label", "weight")
