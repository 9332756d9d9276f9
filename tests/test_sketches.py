"""Answers from stored summaries against exact recomputation."""

from __future__ import annotations

import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from fadewatch.plans.features import NUMERIC_FEATURES, feature_table
from fadewatch.plans.quantiles import feature_quantiles_by_period_job, period_quantiles, snapshot_sketches
from fadewatch.plans.retention import monthly_account_retention_job, monthly_sketches, retention


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_retention_of_more_accounts_than_a_sketch_holds(spark):
    days = F.explode(F.expr("array(date'1997-01-05', if(id % 3 = 0, date'1997-03-05', date'1997-01-06'))"))
    found = retention(monthly_sketches(spark.range(600_000).select(F.col("id").alias("account_id"), days.alias("booking_date")))).collect()
    assert len(found) == 1  # no account was active in February
    assert found[0]["active_accounts"] == pytest.approx(600_000, rel=0.02)
    assert abs(found[0]["retained_accounts"] - 200_000) <= 12_000


def within(values: list[float], q: float, found: float) -> bool:
    values = sorted(values)
    last = len(values) - 1
    return values[max(0, math.floor((q - 0.01) * last))] <= found <= values[min(last, math.ceil((q + 0.01) * last))]


def test_quantiles_of_periods(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.1")
    rows = feature_table(spark, data_dir).select("split", *NUMERIC_FEATURES).toPandas()
    found = feature_quantiles_by_period_job(spark, data_dir).collect()
    assert len(found) == 4 * len(NUMERIC_FEATURES)
    for r in found:
        values = (rows if r["period"] == "all" else rows[rows.split == r["period"]])[r["feature"]].astype(float).tolist()
        assert r["rows"] == len(values)
        for q in (10, 25, 50, 75, 90):
            assert within(values, q / 100, r[f"p{q}"])


def test_summaries_without_rows(spark):
    empty = spark.createDataFrame([], "snapshot_date date, x double")
    assert period_quantiles(snapshot_sketches(empty, ("x",)), F.array(F.lit("all"))).count() == 0
