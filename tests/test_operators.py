"""Ordering and ranking operators against brute-force Python on small built rows.

Rows include ties, one hot score shared by a third of the rows, nulls and
single-row groups; a given number of ranges spreads them over several tasks, as
large inputs are.
"""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fadewatch.operators.ordered import OrderKey, exact_quantile_by, running_totals
from fadewatch.operators.ranking import (
    average_precision, average_precision_by, roc_auc, targeted_rows, targeting_table, top_fraction_metrics,
)


def scored_rows(n=300, seed=3):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        score = 0.5 if hot else round(rng.random(), 2)
        label = 1 if rng.random() < (0.15 + 0.5 * score) else 0
        rows.append((i // 7, 100 + i % 7, score, label))
    return rows


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame(scored_rows(), "account_id long, snapshot_date long, score double, "
                                                "target_disengaged int")


def brute_roc(rows):
    pos = [r[2] for r in rows if r[3] == 1]
    neg = [r[2] for r in rows if r[3] != 1]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def brute_ap(rows):
    by_score = {}
    for r in rows:
        p, n = by_score.get(r[2], (0, 0))
        by_score[r[2]] = (p + (r[3] == 1), n + (r[3] != 1))
    total = sum(p for p, _ in by_score.values())
    tp = seen = 0
    ap = 0.0
    for s in sorted(by_score, reverse=True):
        p, n = by_score[s]
        tp += p
        seen += p + n
        ap += p * tp / seen
    return ap / total


@pytest.mark.parametrize("partitions", [None, 25])
def test_running_totals_match_cumulative_sums(spark, partitions):
    rng = random.Random(5)
    rows = [(rng.choice([1, 2, 2, 2, 3]), rng.randint(0, 40), i, rng.randint(-5, 9)) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, k int, id int, v int")
    out = running_totals(df, [OrderKey("k", descending=True), OrderKey("id")], {"cum": F.col("v")},
                         partition_by=("g",), partitions=partitions).collect()
    got = {(r["g"], r["id"]): (r["cum"], r["_row_number"]) for r in out}
    expected = {}
    for g in {r[0] for r in rows}:
        run = 0
        for pos, r in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2])), 1):
            run += r[3]
            expected[(g, r[2])] = (run, pos)
    assert got == expected


def test_running_totals_global_order_with_nulls(spark):
    rows = [(None, 1), (3, 2), (None, 3), (1, 4), (3, 5)]
    df = spark.createDataFrame(rows, "k int, id int")
    out = running_totals(df, [OrderKey("k"), OrderKey("id")], {}, partitions=3).collect()
    order = [r["id"] for r in sorted(out, key=lambda r: r["_row_number"])]
    # Spark sorts nulls first in ascending order.
    assert order == [1, 3, 4, 2, 5]


@pytest.mark.parametrize("method", ["linear", "midpoint"])
def test_exact_quantile_by_matches_sorted_values(spark, method):
    rng = random.Random(9)
    rows = [(g, float(rng.randint(0, 20)) if rng.random() > 0.1 else None)
            for g in ("a", "b", "c") for _ in range(rng.randint(1, 60))]
    rows.append(("solo", 4.0))
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: r["quantile"] for r in exact_quantile_by(df, ("g",), "x", 0.9, method, partitions=9)
           .collect()}
    for g in {r[0] for r in rows}:
        xs = sorted(r[1] for r in rows if r[0] == g and r[1] is not None)
        p = 0.9 * (len(xs) - 1)
        lo, hi = xs[math.floor(p)], xs[math.ceil(p)]
        want = (lo + hi) / 2 if method == "midpoint" else lo + (p - math.floor(p)) * (hi - lo)
        assert got[g] == pytest.approx(want)


def test_roc_auc_counts_ties_as_half(scored):
    rows = scored_rows()
    assert roc_auc(scored, partitions=9).first()["roc_auc"] == pytest.approx(brute_roc(rows))


def test_average_precision_is_stepwise(scored):
    rows = scored_rows()
    assert average_precision(scored, partitions=9).first()["average_precision"] == pytest.approx(brute_ap(rows))


def test_average_precision_by_group(spark):
    rows = scored_rows(240, seed=11)
    df = spark.createDataFrame([(r[0] % 3,) + r for r in rows],
                               "grp int, account_id long, snapshot_date long, score double, target_disengaged int")
    got = {r["grp"]: r["average_precision"] for r in average_precision_by(df, ("grp",), partitions=9).collect()}
    for g in range(3):
        assert got[g] == pytest.approx(brute_ap([r for r in rows if r[0] % 3 == g]))


def test_targeting_table_uses_deterministic_tie_order(scored):
    rows = scored_rows()
    ordered = sorted(rows, key=lambda r: (-r[2], r[1], r[0]))
    fractions = (0.01, 0.1, 0.3, 0.34, 1.0)
    got = {r["target_fraction"]: r for r in targeting_table(scored, fractions, partitions=9).collect()}
    positives = sum(r[3] for r in rows)
    for f in fractions:
        k = targeted_rows(len(rows), f)
        cap = sum(r[3] for r in ordered[:k])
        row = got[f]
        assert row["targeted_rows"] == k
        assert row["positives_captured"] == cap
        assert row["score_threshold"] == min(r[2] for r in ordered[:k])
        assert row["precision"] == pytest.approx(cap / k)
        assert row["recall"] == pytest.approx(cap / positives)
        assert row["lift"] == pytest.approx((cap / k) / (positives / len(rows)))


def test_top_fraction_metrics_on_all_negative_rows(spark):
    df = spark.createDataFrame([(i, 1, 0.1 * i, 0) for i in range(5)],
                               "account_id long, snapshot_date long, score double, target_disengaged int")
    row = top_fraction_metrics(df, 0.1).first()
    assert row["targeted_rows"] == 1 and row["positives_captured"] == 0
    assert row["recall"] is None and row["lift"] is None


def test_targeted_rows_rounds_up_with_floor_of_one():
    assert targeted_rows(1000, 0.1) == 100
    assert targeted_rows(1001, 0.1) == 101
    assert targeted_rows(3, 0.01) == 1
