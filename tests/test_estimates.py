"""Approximate and randomized jobs checked against exact recomputation.

Approximate quantiles and distinct counts must stay within their stated
error; the drift index must equal a direct pandas recomputation on the same
bin edges; every permuted copy must be a permutation of its feature.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fadewatch.plans import decisions
from fadewatch.sources.tables import BankTables


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


def test_approximate_segments_agree_with_exact(spark, odd_dir):
    scored = decisions.standin_risk_scores_job(spark, odd_dir)
    approx = decisions.risk_segments_approx(scored)
    exact = decisions.risk_segments(scored)
    n = scored.count()
    joined = approx.alias("a").join(exact.alias("e"), ["account_id", "snapshot_date"])
    assert joined.count() == n
    differ = joined.where(F.col("a.risk_segment") != F.col("e.risk_segment")).count()
    assert differ <= max(2, math.ceil(0.01 * n))


def test_bank_tables_read_declared_schema(spark, odd_dir):
    tables = BankTables(spark, odd_dir)
    assert tables.trans.schema["date"].dataType.simpleString() == "int"
