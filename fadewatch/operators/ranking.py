"""Ranking metrics of a scored, labelled set.

Every metric takes any DataFrame with a 0/1 label column and a score column,
so the same code evaluates a model's probabilities and a deterministic score.
ROC area and average precision work on the distinct scores (one row per
score with its positive / negative counts), so heavy ties cost nothing; the
top-fraction metrics need each row's position in a total order
(score descending, then tie-breaking columns), computed with
``running_totals`` instead of a single-partition window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.operators.ordered import OrderKey, running_totals


def _score_counts(scored: DataFrame, label: str, score: str) -> DataFrame:
    return scored.groupBy(score).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("_pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("_neg"),
    )


def roc_auc(scored: DataFrame, label: str = "target_disengaged", score: str = "score",
            partitions: int | None = None) -> DataFrame:
    """rows, positives, negatives and the exact ROC area (ties count one half)."""
    counts = _score_counts(scored, label, score)
    ordered = running_totals(counts, [OrderKey(score)], {"_cum_neg": F.col("_neg")}, partitions=partitions)
    dec = "decimal(38,0)"
    below = (F.col("_cum_neg") - F.col("_neg")).cast(dec)
    twice = F.sum(F.col("_pos").cast(dec) * below * 2 + F.col("_pos").cast(dec) * F.col("_neg").cast(dec))
    agg = ordered.agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        twice.alias("_twice"),
    )
    p, n = F.coalesce(F.col("positives"), F.lit(0)), F.coalesce(F.col("negatives"), F.lit(0))
    auc = F.when((p > 0) & (n > 0), F.col("_twice").cast("double") / (F.lit(2.0) * p.cast("double") * n.cast("double")))
    return agg.select((p + n).cast("bigint").alias("rows"), p.cast("bigint").alias("positives"),
                      n.cast("bigint").alias("negatives"), auc.alias("roc_auc"))


def average_precision(scored: DataFrame, label: str = "target_disengaged", score: str = "score",
                      partitions: int | None = None) -> DataFrame:
    """rows, positives and the step-wise average precision over descending distinct scores."""
    counts = _score_counts(scored, label, score)
    ordered = running_totals(counts, [OrderKey(score, descending=True)],
                             {"_tp": F.col("_pos"), "_seen": F.col("_pos") + F.col("_neg")},
                             partitions=partitions)
    agg = ordered.agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("rows"),
        F.sum("_pos").alias("positives"),
        F.sum(F.col("_pos").cast("double") * F.col("_tp").cast("double") / F.col("_seen").cast("double")).alias("_s"),
    )
    p = F.coalesce(F.col("positives"), F.lit(0))
    return agg.select(
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), p.cast("bigint").alias("positives"),
        F.when(p > 0, F.col("_s") / p.cast("double")).alias("average_precision"),
    )


def average_precision_by(scored: DataFrame, by: tuple[str, ...], label: str = "target_disengaged",
                         score: str = "score", partitions: int | None = None) -> DataFrame:
    """Average precision per group of ``by`` columns (one pass over all groups)."""
    counts = scored.groupBy(*by, score).agg(
        F.count_if(F.col(label) == 1).cast("long").alias("_pos"),
        F.count_if(F.col(label) != 1).cast("long").alias("_neg"),
    )
    ordered = running_totals(counts, [OrderKey(score, descending=True)],
                             {"_tp": F.col("_pos"), "_seen": F.col("_pos") + F.col("_neg")},
                             partition_by=by, partitions=partitions)
    agg = ordered.groupBy(*by).agg(
        F.sum("_pos").alias("positives"),
        F.sum(F.col("_pos").cast("double") * F.col("_tp").cast("double") / F.col("_seen").cast("double")).alias("_s"),
    )
    return agg.select(*by, F.when(F.col("positives") > 0, F.col("_s") / F.col("positives").cast("double"))
                      .alias("average_precision"))


def targeted_rows(n: int, fraction: float) -> int:
    """Contacts at a depth: max(1, ceil(n * fraction)) in double precision."""
    return max(1, math.ceil(n * fraction))


def positioned(scored: DataFrame, score: str, tie_break: tuple[str, ...], descending: bool = True,
               partition_by: tuple[str, ...] = (), partitions: int | None = None) -> DataFrame:
    """Rows with ``_row_number`` in the order score (descending), then ``tie_break`` ascending."""
    order = [OrderKey(score, descending=descending)] + [OrderKey(c) for c in tie_break]
    return running_totals(scored, order, {}, partition_by=partition_by, partitions=partitions)


def targeting_table(scored: DataFrame, fractions: tuple[float, ...], label: str = "target_disengaged",
                    score: str = "score", tie_break: tuple[str, ...] = ("snapshot_date", "account_id"),
                    partitions: int | None = None) -> DataFrame:
    """One row per fraction: targeted_rows, score_threshold (lowest targeted score),
    precision, recall, lift and positives_captured of the top rows."""
    ranked = positioned(scored, score, tie_break, partitions=partitions)
    n = ranked.count()
    spark = scored.sparkSession
    schema = ("target_fraction double, targeted_rows bigint, score_threshold double, precision double, "
              "recall double, lift double, positives_captured bigint")
    if n == 0:
        return spark.createDataFrame([], schema)
    pos = F.col("_row_number")
    aggs = [F.count_if(F.col(label) == 1).alias("_positives")]
    for i, f in enumerate(fractions):
        k = targeted_rows(n, f)
        aggs.append(F.count_if((pos <= k) & (F.col(label) == 1)).alias(f"_cap{i}"))
        aggs.append(F.min(F.when(pos <= k, F.col(score))).alias(f"_thr{i}"))
    one = ranked.agg(*aggs)
    positives = F.col("_positives")
    prevalence = positives.cast("double") / F.lit(float(n))
    rows = []
    for i, f in enumerate(fractions):
        k = targeted_rows(n, f)
        cap = F.col(f"_cap{i}")
        precision = cap.cast("double") / F.lit(float(k))
        rows.append(F.struct(
            F.lit(float(f)).alias("target_fraction"),
            F.lit(k).cast("bigint").alias("targeted_rows"),
            F.col(f"_thr{i}").cast("double").alias("score_threshold"),
            precision.alias("precision"),
            F.when(positives > 0, cap.cast("double") / positives.cast("double")).alias("recall"),
            F.when(prevalence > 0, precision / prevalence).alias("lift"),
            cap.cast("bigint").alias("positives_captured"),
        ))
    return one.select(F.inline(F.array(*rows)))


def top_fraction_metrics(scored: DataFrame, fraction: float, label: str = "target_disengaged",
                         score: str = "score", tie_break: tuple[str, ...] = ("snapshot_date", "account_id"),
                         partitions: int | None = None) -> DataFrame:
    t = targeting_table(scored, (fraction,), label, score, tie_break, partitions)
    return t.select("target_fraction", "targeted_rows", "positives_captured", "precision", "recall", "lift")
