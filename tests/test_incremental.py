"""Feature rows from batches of bookings equal those from all bookings at once."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS
from fadewatch.functions.dates import encode_compact
from fadewatch.plans.features import FEATURES, FeaturePlan
from fadewatch.plans.incremental import BOOKINGS, BatchedFeatures
from fadewatch.sources.store import TableStore
from fadewatch.sources.tables import BankTables

DAY = dt.date(1998, 3, 1)


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return BankTables(spark, os.path.join(data_root, "odd"))


def store_of(spark, name):
    return TableStore.of_streams(spark, name)


def rows_of(dataset, columns=FEATURES):
    return {(r["account_id"], r["snapshot_date"]): [r[c] for c in columns] for r in dataset.collect()}


def same(found, wanted):
    assert found.keys() == wanted.keys()
    for key, values in wanted.items():
        for value, other in zip(found[key], values, strict=True):
            assert value == (pytest.approx(other, rel=1e-9, abs=1e-6) if isinstance(other, float) else other)


def test_late_and_repeated_rows_correct_earlier_snapshots(spark, tables):
    trans = tables.trans.cache()
    late = F.col("trans_id") % 7 == 0
    built = BatchedFeatures(store_of(spark, "late-rows"))
    built.add("1", trans.where((F.col("date") < 980101) & ~late))
    built.add("2", trans.where((F.col("date") >= 980101) | late | (F.col("trans_id") % 5 == 0)))  # some rows come again
    built.add("2", trans)  # a batch is added once
    whole = FeaturePlan(tables).dataset
    names = (*FEATURES, "target_disengaged", "split")
    same(rows_of(built.dataset(tables), names), rows_of(whole, names))
    assert sum(built.store.read(f"{BOOKINGS}/{b}").count() for b in built.batches()) == trans.where(
        (F.col("date") >= 961003) & (F.col("date") < encode_compact(DEFAULTS.last_snapshot + dt.timedelta(90)))
    ).select("trans_id").distinct().count()
    some = built.dataset(tables, [DAY])
    same(rows_of(some, names), rows_of(whole.where(F.col("snapshot_date") == F.lit(DAY)), names))


def test_bookings_from_the_snapshot_on_leave_its_features_unchanged(spark, tables):
    known = BatchedFeatures(store_of(spark, "known-rows"))
    known.add("1", tables.trans.where(F.col("date") < encode_compact(DAY)))
    whole = FeaturePlan(tables).dataset.where(F.col("snapshot_date") == F.lit(DAY))
    same(rows_of(known.dataset(tables, [DAY])), rows_of(whole))
