"""Decision jobs on a scored set: targeting depth, economics, risk segments,
segment profiles and reactivation actions.

They all take a DataFrame of ``(account_id, snapshot_date, target_disengaged,
score)`` rows, so they run unchanged on a model's scores and on the
deterministic stand-in score used to check them exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, Settings
from fadewatch.operators.ordered import exact_quantile_by
from fadewatch.operators.ranking import average_precision, roc_auc, targeting_table, top_fraction_metrics
from fadewatch.plans.features import feature_table
from fadewatch.sources.store import TableStore

KEYS = ["account_id", "snapshot_date"]


def standin_scores(dataset: DataFrame) -> DataFrame:
    """(prevprev30d customer ops + 1) / (30d customer ops + 1): higher when activity fell."""
    score = (F.col("customer_tx_count_prevprev30d") + 1).cast("double") / (F.col("customer_tx_count_30d") + 1).cast(
        "double")
    return dataset.select(*KEYS, "split", "target_disengaged", score.alias("score"))


def standin_risk_scores_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Deterministic stand-in risk score of every feature row."""
    return standin_scores(feature_table(spark, data_dir, settings))


def validation_standin(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    return standin_risk_scores_job(spark, data_dir, settings).where(F.col("split") == "validation")


def roc_auc_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Exact ROC area of the stand-in score on validation rows."""
    return roc_auc(validation_standin(spark, data_dir, settings))


def average_precision_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Step-wise average precision of the stand-in score on validation rows."""
    return average_precision(validation_standin(spark, data_dir, settings))


def top_fraction_metrics_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Precision, recall and lift of the top 10 % by stand-in score."""
    return top_fraction_metrics(validation_standin(spark, data_dir, settings), settings.top_fraction)


def targeting_tradeoff_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Targeting table at seven contact depths for the stand-in score."""
    return targeting_table(validation_standin(spark, data_dir, settings), settings.target_fractions)


def with_economics(targeting: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Expected saves per contact and the value a save must carry to break even."""
    saved = F.col("precision") * F.lit(float(settings.save_rate))
    return targeting.select(
        "*", saved.alias("expected_saved_per_contact"),
        F.when(saved != 0, F.lit(float(settings.contact_cost)) / saved).alias("break_even_retained_value"),
    )


def campaign_economics_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Contact economics per targeting depth of the stand-in score."""
    return with_economics(targeting_tradeoff_job(spark, data_dir, settings), settings)


def risk_cutoff(scored: DataFrame, q: float, score: str = "score") -> float | None:
    """Exact linearly interpolated ``q`` quantile of the scores (one value)."""
    row = exact_quantile_by(scored, (), score, q, method="linear").first()
    return None if row is None else row["quantile"]


def segment_rows(scored: DataFrame, cutoff: float | None, score: str = "score") -> DataFrame:
    seg = F.when(F.col(score) >= F.lit(cutoff), F.lit("top_10pct_risk")).otherwise(F.lit("other_90pct"))
    return scored.select("*", F.lit(cutoff).cast("double").alias("risk_cutoff"), seg.alias("risk_segment"))


def risk_segments(scored: DataFrame, settings: Settings = DEFAULTS, score: str = "score") -> DataFrame:
    return segment_rows(scored, risk_cutoff(scored, settings.segment_quantile, score), score)


def risk_segments_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Top-decile risk segment of validation rows by the exact 0.9 score quantile."""
    seg = risk_segments(validation_standin(spark, data_dir, settings), settings)
    return seg.select(*KEYS, "score", "risk_cutoff", "risk_segment")


def risk_segments_approx(scored: DataFrame, settings: Settings = DEFAULTS, score: str = "score",
                         accuracy: int = 10_000) -> DataFrame:
    """Segments from an approximate quantile (rank error about 1 / accuracy)."""
    cutoff = scored.agg(F.percentile_approx(score, settings.segment_quantile, accuracy)).first()[0]
    return segment_rows(scored, cutoff, score)


def risk_segments_approx_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Top-decile segmentation of all stand-in scores with an approximate quantile."""
    seg = risk_segments_approx(standin_risk_scores_job(spark, data_dir, settings), settings)
    return seg.select(*KEYS, "score", "risk_cutoff", "risk_segment")


def segment_outcomes(segmented: DataFrame, score: str = "score") -> DataFrame:
    return segmented.groupBy("risk_segment").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("target_disengaged") == 1).alias("positives"),
        F.avg(F.col(score)).alias("mean_score"),
    ).select("risk_segment", "rows", "positives", (F.col("positives") / F.col("rows")).alias("observed_rate"),
             "mean_score")


def segment_outcome_rates_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Observed disengagement and mean score per risk segment (stand-in score)."""
    return segment_outcomes(risk_segments(validation_standin(spark, data_dir, settings), settings))


def segment_profile(segmented: DataFrame, dataset: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Median and mean of each feature per segment and the standardized mean
    difference (population std over all rows), ordered by its magnitude."""
    rows = segmented.select(*KEYS, "risk_segment").join(dataset.select(*KEYS, *features), KEYS)
    stack = ", ".join(f"'{f}', CAST(`{f}` AS DOUBLE)" for f in features)
    long = rows.selectExpr("risk_segment", f"stack({len(features)}, {stack}) AS (feature, value)")
    medians = exact_quantile_by(long, ("feature", "risk_segment"), "value", 0.5, method="midpoint", out="median")
    means = long.groupBy("feature", "risk_segment").agg(F.avg("value").alias("mean"))
    stds = long.groupBy("feature").agg(F.stddev_pop("value").alias("std"))
    per = means.join(medians, ["feature", "risk_segment"], "left")

    def pick(seg: str, col: str) -> Column:
        return F.max(F.when(F.col("risk_segment") == seg, F.col(col)))

    wide = per.groupBy("feature").agg(
        pick("top_10pct_risk", "median").alias("high_risk_median"),
        pick("other_90pct", "median").alias("other_median"),
        pick("top_10pct_risk", "mean").alias("high_risk_mean"),
        pick("other_90pct", "mean").alias("other_mean"),
    )
    names = long.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    out = names.join(wide, "feature", "left").join(stds, "feature", "left")
    smd = (F.col("high_risk_mean") - F.col("other_mean")) / F.nullif(F.col("std"), F.lit(0.0))
    return out.select("feature", "high_risk_median", "other_median", "high_risk_mean", "other_mean",
                      smd.alias("standardized_mean_diff")).orderBy(
        F.abs(F.col("standardized_mean_diff")).desc_nulls_last(), F.col("feature"))


def risk_segment_profile_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Ten-feature profile of the top-decile segment against the rest (stand-in score)."""
    seg = risk_segments(validation_standin(spark, data_dir, settings), settings)
    return segment_profile(seg, feature_table(spark, data_dir, settings), settings.profile_features)


ACTION_COLUMNS = ("account_id", "snapshot_date", "risk_score", "target_disengaged", "reactivation_action",
                  "cash_withdrawals_90d", "cash_deposits_90d", "outgoing_transfers_30d", "unique_operations_90d",
                  "balance_change_30d")


def reactivation_action() -> Column:
    """First matching behaviour rule, in priority order."""
    c = F.col
    return (
        F.when((c("balance_change_30d") < 0) & (c("cash_deposits_90d") <= 1), F.lit("account_health_check_in"))
        .when((c("unique_operations_90d") <= 2) & (c("outgoing_transfers_30d") == 0), F.lit("payments_reengagement"))
        .when((c("cash_withdrawals_90d") >= 12) & (c("cash_deposits_90d") <= 1), F.lit("deposit_reengagement"))
        .when(c("unique_operations_90d") <= 2, F.lit("product_usage_reengagement"))
        .otherwise(F.lit("general_reactivation"))
    )


def action_list(segmented: DataFrame, dataset: DataFrame, score: str = "score") -> DataFrame:
    top = segmented.where(F.col("risk_segment") == "top_10pct_risk").select(
        *KEYS, F.col(score).alias("risk_score"), "target_disengaged")
    feats = dataset.select(*KEYS, "cash_withdrawals_90d", "cash_deposits_90d", "outgoing_transfers_30d",
                           "unique_operations_90d", "balance_change_30d")
    return top.join(feats, KEYS).withColumn("reactivation_action", reactivation_action()).select(*ACTION_COLUMNS)


def action_mix(actions: DataFrame) -> DataFrame:
    return actions.groupBy("reactivation_action").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("target_disengaged").cast("double")).alias("observed_disengagement_rate"),
        F.avg("risk_score").alias("mean_risk_score"),
    ).orderBy(F.col("customers").desc(), F.col("reactivation_action"))


def reactivation_actions_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Action list of the top-decile stand-in segment, stored as ``reactivation_actions``."""
    seg = risk_segments(validation_standin(spark, data_dir, settings), settings)
    actions = action_list(seg, feature_table(spark, data_dir, settings))
    return TableStore(spark, data_dir, settings).write(actions, "reactivation_actions").select(*ACTION_COLUMNS)


def action_summary_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Customers, observed disengagement and mean risk per assigned action."""
    seg = risk_segments(validation_standin(spark, data_dir, settings), settings)
    return action_mix(action_list(seg, feature_table(spark, data_dir, settings)))
