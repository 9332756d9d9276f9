"""Classifier fitting, scoring and evaluation with Spark ML.

The selected model is gradient-boosted trees; it is fitted on the training
split once, its validation scores and the fitted pipeline are stored, and all
decision reports read those stored scores.  Evaluation uses the same ranking
operators as everywhere else (exact ROC area, step-wise average precision,
top-decile precision and lift with a deterministic tie order).
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, Settings
from fadewatch.operators.ranking import average_precision, roc_auc, targeting_table
from fadewatch.plans.features import feature_table
from fadewatch.plans.prep import Preparation, protocols, purged_rows
from fadewatch.sources.store import TableStore, checkpoint_dir

KEYS = ["account_id", "snapshot_date"]
SELECTED_MODEL = "Gradient Boosting"


def gradient_boosting(settings: Settings = DEFAULTS) -> GBTClassifier:
    """Boosted depth-5 trees (at most 32 leaves), shrinkage 0.05, >= 20 rows per leaf.
    Spark ML grows trees level-wise and has no L2 leaf penalty."""
    return GBTClassifier(
        maxIter=settings.gbt_iterations, stepSize=settings.gbt_step_size, maxDepth=settings.gbt_max_depth,
        minInstancesPerNode=settings.gbt_min_rows_per_leaf, weightCol="weight", seed=settings.seed,
        featureSubsetStrategy="all", cacheNodeIds=True, checkpointInterval=10,
    )


def random_forest(settings: Settings = DEFAULTS) -> RandomForestClassifier:
    return RandomForestClassifier(
        numTrees=settings.rf_trees, maxDepth=settings.rf_max_depth, minInstancesPerNode=settings.rf_min_rows_per_leaf,
        featureSubsetStrategy="sqrt", weightCol="weight", seed=settings.seed, cacheNodeIds=True,
        checkpointInterval=10,
    )


class PenalisedLogistic:
    """Logistic regression with an L2 penalty on all coefficients, the intercept included.

    It minimises 0.5 |theta|^2 + C sum_i w_i loss_i by Newton steps.  Each is one pass
    that adds up gradient and curvature, whose size depends on the number of
    columns alone, and about ten of them reach the optimum.
    """

    def __init__(self, coefficients: list[float]):
        self.coefficients = coefficients  # the intercept comes last

    @classmethod
    def fit(cls, train: DataFrame, settings: Settings = DEFAULTS, max_steps: int = 100) -> PenalisedLogistic:
        rows = train.select(vector_to_array("features").alias("x"), "label", "weight")
        first, strength = rows.first(), settings.logistic_inverse_strength
        theta = np.zeros(len(first["x"]) + 1 if first else 1)
        before, lowest = theta, np.inf
        for _ in range(max_steps if first else 0):
            loss, gradient, curvature = cls._sums(rows, theta)
            value = 0.5 * theta @ theta + strength * loss
            if value > lowest + 1e-12 * abs(lowest):
                theta = (theta + before) / 2  # the step went too far
                continue
            step = np.linalg.solve(np.eye(len(theta)) + strength * curvature, theta + strength * gradient)
            before, lowest, theta = theta, value, theta - step
            if np.abs(step).max() < 1e-9:
                break
        return cls(theta.tolist())

    @staticmethod
    def _sums(rows: DataFrame, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Weighted loss at ``theta``, its gradient and its matrix of second derivatives."""
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(theta) + 1, len(theta)))
            loss = 0.0
            for batch in batches:
                x = np.c_[batch["x"].flatten().to_numpy().reshape(len(batch), -1), np.ones(len(batch))]
                label, weight = batch["label"].to_numpy(), batch["weight"].to_numpy()
                margin = x @ theta
                p = (1 + np.tanh(margin / 2)) / 2
                sums[:-1] += (x * (weight * p * (1 - p))[:, None]).T @ x
                sums[-1] += (weight * (p - label)) @ x
                loss += float(weight @ (np.logaddexp(0, margin) - label * margin))
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(sums))), pa.array(np.c_[sums, np.full(len(sums), loss)].tolist())], ["line", "sums"]
            )

        lines = rows.mapInArrow(added, "line long, sums array<double>").groupBy("line").agg(Summarizer.sum(array_to_vector("sums")).alias("sums"))
        found = np.array([row["sums"].toArray() for row in lines.orderBy("line").collect()])  # one line per column
        return found[0, -1], found[-1, :-1], found[:-1, :-1]

    def probability(self, features: Column) -> Column:
        *weights, intercept = self.coefficients
        products = F.zip_with(vector_to_array(features), F.array(*map(F.lit, weights)), lambda a, b: a * b)
        return 1 / (1 + F.exp(-F.aggregate(products, F.lit(float(intercept)), lambda a, b: a + b)))


class FittedModel:
    """A preparation plus a fitted Spark ML model, scoring raw feature rows."""

    def __init__(self, prep: Preparation, model):
        self.prep, self.model = prep, model

    def score(self, rows: DataFrame) -> DataFrame:
        prepared = self.prep.transform(rows)
        if isinstance(self.model, PenalisedLogistic):
            scored, risk = prepared, self.model.probability(F.col("features"))
        else:
            scored, risk = self.model.transform(prepared), vector_to_array("probability")[1]
        return scored.select("account_id", "snapshot_date", "split", "target_disengaged", risk.alias("risk_score"))


def fit(kind: str, fit_rows: DataFrame, settings: Settings = DEFAULTS) -> FittedModel:
    checkpoint_dir(fit_rows.sparkSession)
    prep = Preparation.fit(fit_rows)
    train = prep.transform(fit_rows).persist()
    try:
        if kind == "gbt":
            return FittedModel(prep, gradient_boosting(settings).fit(train))
        if kind == "rf":
            return FittedModel(prep, random_forest(settings).fit(train))
        if kind == "logistic":
            return FittedModel(prep, PenalisedLogistic.fit(train, settings))
        raise ValueError(kind)
    finally:
        train.unpersist()


def evaluation_row(scored: DataFrame, score: str = "risk_score", fraction: float = DEFAULTS.top_fraction) -> dict:
    """ROC area, average precision and top-fraction metrics of a scored split (one small dict)."""
    checkpoint_dir(scored.sparkSession)
    scored = scored.select("account_id", "snapshot_date", "target_disengaged", score).checkpoint()  # scored once for all metrics
    auc = roc_auc(scored, score=score).first()
    ap = average_precision(scored, score=score).first()
    top = targeting_table(scored, (fraction,), score=score).first()
    n, p = auc["rows"], auc["positives"]
    return {
        "rows": n, "positives": p, "prevalence": (p / n) if n else None,
        "roc_auc": auc["roc_auc"], "pr_auc": ap["average_precision"],
        "targeted_rows": top["targeted_rows"] if top else None,
        "positives_captured": top["positives_captured"] if top else None,
        "precision": top["precision"] if top else None,
        "recall": top["recall"] if top else None, "lift": top["lift"] if top else None,
    }


# ----------------------------------------------------------- stored fit --

def _split(ds: DataFrame, *names: str) -> DataFrame:
    return ds.where(F.col("split").isin(*names))


def scored_validation_table(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Validation rows scored by the gradient-boosting model fitted on train,
    fitted once per data folder and stored with the model."""
    store = TableStore(spark, data_dir, settings)
    if not store.exists("scored_validation"):
        ds = feature_table(spark, data_dir, settings)
        fitted = fit("gbt", _split(ds, "train"), settings)
        save_model(store, "selected_model", fitted)
        store.write(fitted.score(_split(ds, "validation")), "scored_validation")
    return store.read("scored_validation").select("account_id", "snapshot_date", "target_disengaged", "risk_score")


def save_model(store: TableStore, name: str, fitted: FittedModel, **facts) -> None:
    """Store a fitted model, its preparation and further ``facts`` about it as table ``name``."""
    if isinstance(fitted.model, PenalisedLogistic):
        model = fitted.model.coefficients
    else:
        model = store.new_version(f"{name}_trees")
        fitted.model.save(model)
    payload = json.dumps({"preparation": asdict(fitted.prep), "model": model, **facts})
    store.write(store.spark.createDataFrame([(payload,)], "model string"), name)


def load_model(store: TableStore, name: str) -> FittedModel:
    found = json.loads(store.read(name).first()["model"])
    prep = Preparation(**found["preparation"] | {"weights": {int(k): v for k, v in found["preparation"]["weights"].items()}})
    model = found["model"]
    return FittedModel(prep, GBTClassificationModel.load(model) if isinstance(model, str) else PenalisedLogistic(model))


def selected_model(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> FittedModel:
    """The stored selected model (fitting and storing it first if needed)."""
    scored_validation_table(spark, data_dir, settings)
    return load_model(TableStore(spark, data_dir, settings), "selected_model")


def baseline_model(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> FittedModel:
    """The stored logistic baseline (fitted on train and stored first if needed)."""
    store = TableStore(spark, data_dir, settings)
    if not store.exists("baseline_model"):
        save_model(store, "baseline_model", fit("logistic", _split(feature_table(spark, data_dir, settings), "train"), settings))
    return load_model(store, "baseline_model")


def scored_validation_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Disengagement risk of every validation row from the selected model fitted on train."""
    return scored_validation_table(spark, data_dir, settings)


def _metrics_frame(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    names = [c.strip().split(" ")[0] for c in schema.split(",")]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], schema)


def model_comparison_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Three classifiers fitted on train, compared on validation; best first."""
    ds = feature_table(spark, data_dir, settings)
    train, val = _split(ds, "train"), _split(ds, "validation")
    results = []
    for name, fitted in (("Logistic Regression", baseline_model(spark, data_dir, settings)), ("Random Forest", fit("rf", train, settings))):
        results.append(dict(evaluation_row(fitted.score(val)), model=name))
    r = evaluation_row(scored_validation_table(spark, data_dir, settings))
    results.append(dict(r, model=SELECTED_MODEL))
    for r in results:
        r["top_10_precision"], r["top_10_lift"] = r["precision"], r["lift"]
    out = _metrics_frame(spark, results, "model string, roc_auc double, pr_auc double, top_10_precision double, "
                                         "top_10_lift double")
    return out.orderBy(F.col("pr_auc").desc_nulls_last(), F.col("top_10_lift").desc_nulls_last())


def baseline_logistic_evaluation_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Validation metrics of the regularised logistic baseline fitted on train."""
    ds = feature_table(spark, data_dir, settings)
    r = evaluation_row(baseline_model(spark, data_dir, settings).score(_split(ds, "validation")))
    r["top_rows"], r["top_10_precision"], r["top_10_lift"] = r["targeted_rows"], r["precision"], r["lift"]
    return _metrics_frame(spark, [r], "roc_auc double, pr_auc double, prevalence double, top_rows bigint, "
                                      "top_10_precision double, top_10_lift double")


def baseline_logistic_coefficients_job(spark: SparkSession, data_dir: str,
                                       settings: Settings = DEFAULTS) -> DataFrame:
    """Coefficients of the logistic baseline: one per input column plus the intercept."""
    fitted = baseline_model(spark, data_dir, settings)
    coef = fitted.model.coefficients
    terms = fitted.prep.terms() + ["(intercept)"]
    return spark.createDataFrame(list(zip(terms, coef)), "term string, coefficient double")


def holdout_test_evaluation_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Selected model fitted on train + validation, evaluated once on the locked test split."""
    ds = feature_table(spark, data_dir, settings)
    r = evaluation_row(fit("gbt", _split(ds, "train", "validation"), settings).score(_split(ds, "test")))
    return _metrics_frame(spark, [r], "roc_auc double, pr_auc double, prevalence double, positives bigint, "
                                      "targeted_rows bigint, positives_captured bigint, precision double, "
                                      "recall double, lift double")


def purged_evaluation_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Selected model refitted with a 90-day embargo before each evaluated split."""
    ds = feature_table(spark, data_dir, settings)
    rows = []
    for name, splits, start in protocols(settings):
        kept = purged_rows(ds, splits, start, settings.outcome_days)
        info = kept.agg(F.count(F.lit(1)).alias("n"), F.max("snapshot_date").alias("last")).first()
        r = evaluation_row(fit("gbt", kept, settings).score(_split(ds, name)))
        rows.append(dict(r, protocol=name, training_rows=info["n"], last_train_snapshot=info["last"],
                         evaluation_rows=r["rows"]))
    return _metrics_frame(spark, rows, "protocol string, training_rows bigint, last_train_snapshot date, "
                                       "evaluation_rows bigint, positives bigint, prevalence double, "
                                       "roc_auc double, pr_auc double, targeted_rows bigint, "
                                       "positives_captured bigint, precision double, recall double, lift double")
