"""Stored tables on a cluster whose machines share a folder under the same local path, as a mounted one.  All rows are made up for the tests."""

from __future__ import annotations

import pytest

from fadewatch.plans import  prep, profiling
from fadewatch.sources.store import STORE_CONF, LostFilesError, TableStore
from fadewatch.streaming import deliveries
from test_worked_examples import bookings


@pytest.fixture
def cluster(spark, monkeypatch):
    """A session of a cluster, as far as its address tells, that has only its warehouse folder to store tables in."""
    session = spark.newSession()
    session.conf.unset(STORE_CONF)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://example:7077")
    return session


def test_jobs_store_tables_in_the_warehouse_folder_of_a_cluster(cluster, tmp_path):
    bookings(cluster, {}, {"trans_id": 2}, {"trans_id": 2}).write.parquet(f"{tmp_path}/trans.parquet")
    found = profiling.distinct_bookings_job(cluster, str(tmp_path))
    assert {(r["trans_id"], r["deliveries"]) for r in found.collect()} == {(1, 1), (2, 2)}
    store = TableStore(cluster, str(tmp_path))
    assert store.root.startswith(cluster.conf.get("spark.sql.warehouse.dir").rstrip("/")) and store.exists("distinct_bookings")


def test_tables_whose_files_stay_on_other_machines_are_not_taken_for_empty(cluster, tmp_path):
    store = TableStore(cluster, str(tmp_path))
    with pytest.raises(LostFilesError, match=STORE_CONF):
        store.finish(store.new_version("n"), cluster.range(1))
    assert not store.exists("n")
    empty = cluster.range(0).selectExpr("id", "id AS part")
    assert store.write(empty, "n", partition_by=("part",)).count() == 0
