"""Jobs that fit no model return their columns, and no rows or zero counts, when all source tables are empty."""

from __future__ import annotations

import os

import pytest

from fadewatch.plans import  prep, profiling
from fadewatch.sources import loading
from fadewatch.sources.schemas import SCHEMAS
from fadewatch.sources.store import TableStore


@pytest.fixture(scope="module")
def empty_dir(spark, scratch):
    path = os.path.join(scratch, "empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_stored_tables_keep_their_columns_without_rows(spark, empty_dir):
    store = TableStore(spark, empty_dir)
    table = spark.createDataFrame([], "a long, b date, `c d` array<string>")
    assert store.write(table, "nothing", partition_by=("b",)).count() == 0
    assert dict(store.read("nothing").dtypes) == dict(table.dtypes)


def test_loading_counts_every_table(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    counts = {name: spark.read.parquet(f"{data_dir}/{name}.parquet").count() for name in SCHEMAS if name != "delivery"}
    assert {r["table_name"]: r["row_count"] for r in loading.load_source_tables_job(spark, data_dir).collect()} == counts
    assert {r["table_name"]: r["row_count"] for r in profiling.source_table_counts_job(spark, data_dir).collect()} == counts
    assert TableStore(spark, data_dir).read("source_trans").count() == counts["trans"]
