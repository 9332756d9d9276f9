"""Model, report and campaign jobs with few trees: row counts, bounds and stored tables."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os

import numpy as np
import pytest

from fadewatch.config import DEFAULTS
from fadewatch.plans import  models
from fadewatch.plans.features import  feature_table

FEW = dataclasses.replace(DEFAULTS, gbt_iterations=2, rf_trees=3, rf_max_depth=4, importance_repeats=1)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def validation(spark, folder):
    return feature_table(spark, folder, FEW).where("split = 'validation'").toPandas()


def test_evaluations_stay_within_bounds(spark, folder):
    compared = models.model_comparison_job(spark, folder, FEW).toPandas()
    assert len(compared) == 3 and compared.roc_auc.between(0, 1).all() and compared.pr_auc.is_monotonic_decreasing
    purged = models.purged_evaluation_job(spark, folder, FEW).toPandas()
    starts = {"validation": FEW.validation_start, "test": FEW.test_start}
    assert all((starts[r.protocol] - r.last_train_snapshot).days >= FEW.outcome_days for r in purged.itertuples())
    held = models.holdout_test_evaluation_job(spark, folder, FEW).first()
    assert held["targeted_rows"] >= 1 and held["positives_captured"] <= held["positives"]
