"""Small worked examples with hand-computed answers.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS
from fadewatch.functions.dates import decode_compact_date, decode_compact_time
from fadewatch.operators.ranking import top_fraction_metrics
from fadewatch.plans import profiling
from fadewatch.plans.features import band_activity
from fadewatch.plans.models import PenalisedLogistic
from fadewatch.sources.delimited import read_delimited, write_delimited
from fadewatch.sources.schemas import SCHEMAS
from fadewatch.sources.store import TableStore

BOOKING = dict(trans_id=1, account_id=7, date=970105, type="VYDAJ", operation="VYBER", amount=10.0, balance=5.0,
               k_symbol=None, partner_bank=None, partner_account=None)


def bookings(spark, *rows):
    names = [f.name for f in SCHEMAS["trans"]]
    return spark.createDataFrame([tuple((BOOKING | r)[n] for n in names) for r in rows], SCHEMAS["trans"])


def test_equal_scores_are_cut_in_the_order_of_their_keys(spark):
    rows = [(account, 1, int(account in (12, 15)), 0.5 if account < 16 else 0.1) for account in range(11, 19)]
    found = top_fraction_metrics(spark.createDataFrame(rows, "account_id long, snapshot_date long, target_disengaged int, score double"), 0.25)
    row = found.first()
    assert (row["targeted_rows"], row["positives_captured"]) == (2, 1)
    assert (row["precision"], row["recall"], row["lift"]) == pytest.approx((0.5, 0.5, 2.0))


def test_compact_dates_and_times_decode_into_the_1990s(spark):
    df = spark.createDataFrame([(930105, "931107 00:00:00"), (981231, "980228 13:45:10")], "d int, t string")
    got = df.select(decode_compact_date("d").alias("d"), decode_compact_time("t").alias("t")).collect()
    assert [r["d"] for r in got] == [dt.date(1993, 1, 5), dt.date(1998, 12, 31)]
    assert [r["t"] for r in got] == [dt.datetime(1993, 11, 7), dt.datetime(1998, 2, 28, 13, 45, 10)]


def test_profile_of_four_bookings(spark, tmp_path):
    bookings(
        spark, {}, {"trans_id": 2, "amount": 30.0}, {"trans_id": 3, "account_id": 8, "operation": "VKLAD", "amount": 20.0},
        {"trans_id": 4, "account_id": 9, "operation": None, "date": 970131},
    ).write.parquet(f"{tmp_path}/trans.parquet")
    mix = {r["operation"]: (r["transaction_count"], r["pct_of_transactions"]) for r in profiling.source_operation_mix_job(spark, str(tmp_path)).collect()}
    assert mix == {"VYBER": (2, 50.0), "VKLAD": (1, 25.0), "NULL": (1, 25.0)}
    row = profiling.source_customer_activity_job(spark, str(tmp_path)).first()
    assert tuple(row) == pytest.approx((2, 1.5, 30.0, 1.0))


def test_latest_balance_follows_day_then_booking_id_over_all_ids(spark):
    ids = {-(1 << 63): 1.0, 0: 2.0, (1 << 63) - 1: 3.0}
    rows = [{"trans_id": i, "balance": b} for i, b in ids.items()] + [{"trans_id": 5, "date": 970104, "balance": 9.0}]
    decoded = bookings(spark, *rows).withColumn("booking_date", decode_compact_date("date")).withColumn("is_customer", F.lit(True))
    found = band_activity(decoded).where("snapshot_date = date'1997-02-01'").first()
    assert found["balance_last__30d"] == 3.0


def test_logistic_coefficients_are_the_optimum_with_a_penalised_intercept(spark):
    rng = np.random.default_rng(3)
    x = np.c_[rng.standard_normal((300, 2)), np.ones(300), rng.random(300) < 0.3]
    y = (rng.random(300) < 1 / (1 + np.exp(1 - x[:, 0]))).astype(float)
    weight = np.where(y == 1, 2.0, 0.7)
    rows = [(Vectors.dense(a), float(b), float(c)) for a, b, c in zip(x, y, weight, strict=True)]
    found = PenalisedLogistic.fit(spark.createDataFrame(rows, ["features", "label", "weight"])).coefficients
    z, theta, strength = np.c_[x, np.ones(300)], np.zeros(5), DEFAULTS.logistic_inverse_strength
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-z @ theta))
        slope = theta + strength * z.T @ (weight * (p - y))
        theta -= np.linalg.solve(np.eye(5) + strength * (z.T * (weight * p * (1 - p))) @ z, slope)
    assert found == pytest.approx(theta.tolist(), abs=1e-3)


def test_delimited_text_keeps_empty_strings_nulls_and_backslashes(spark, tmp_path):
    rows = [("", "\\N", 1), (' a;b"\n', "\\x", 2), (None, None, None)]
    df = spark.createDataFrame(rows, "a string, b string, c int")
    write_delimited(df, f"{tmp_path}/text")
    assert sorted(map(tuple, read_delimited(spark, f"{tmp_path}/text", df.schema).collect()), key=str) == sorted(rows, key=str)


def test_stored_tables_follow_their_input_and_keep_versions_in_use(spark, tmp_path):
    folder = str(tmp_path)
    bookings(spark, {}).write.parquet(f"{folder}/trans.parquet")
    first = TableStore(spark, folder).cached("n", lambda: spark.range(1))
    in_use = TableStore(spark, folder).write(spark.range(2), "n")
    TableStore(spark, folder).write(spark.range(3), "n")
    assert (first.count(), in_use.count(), TableStore(spark, folder).read("n").count()) == (1, 2, 3)
    bookings(spark, {}, {"trans_id": 2}).write.mode("overwrite").parquet(f"{folder}/trans.parquet")
    assert not TableStore(spark, folder).exists("n")
