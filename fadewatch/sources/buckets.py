"""Bookings stored in buckets by account and month.

Jobs that work account by account and month by month read their groups without a
shuffle.  The month belongs to the key so that an account with a large share of all
bookings fills many buckets, not one; totals per account follow from its
few monthly rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.sources.store import TableStore

KEYS = ("account_id", "month")
SORTED_BY = (*KEYS, "booking_date", "trans_id")


def _table(path: str) -> str:
    """The catalog name of the bucketed table at ``path``."""
    return "bookings_" + path.rstrip("/").rsplit("/", 1)[-1].replace("-", "_")


def store_by_account(store: TableStore, bookings: DataFrame, name: str, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """Store ``bookings`` (with ``account_id``, ``booking_date`` and ``trans_id``) as table ``name``, in buckets of about ``rows_per_bucket`` rows."""
    rows = bookings.withColumn("month", F.trunc("booking_date", "month"))
    buckets = max(8, math.ceil(bookings.count() / rows_per_bucket))
    path = store.new_version(f"{name}/{buckets}")
    # Dealt out like the buckets, so that each is written by one task, into one file.
    rows.repartition(buckets, *KEYS).write.bucketBy(buckets, *KEYS).sortBy(*SORTED_BY).option("path", path).saveAsTable(_table(path))
    store.finish(path, rows)
    return store.spark.table(_table(path))


def bookings_by_account(store: TableStore, name: str) -> DataFrame | None:
    """The stored table with its buckets, also in a session that didn't write it; None if there isn't any."""
    found = [path for path in map(store.latest, store.names(name)) if path]
    if not found:
        return None
    path = max(found, key=lambda p: p.rsplit("/", 1)[-1])
    if not store.spark.catalog.tableExists(_table(path)):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in store.load(path).schema)
        buckets = int(path.rsplit("/", 2)[-2])
        store.spark.sql(
            f"CREATE TABLE {_table(path)} ({columns}) USING parquet CLUSTERED BY ({', '.join(KEYS)}) "
            f"SORTED BY ({', '.join(SORTED_BY)}) INTO {buckets} BUCKETS LOCATION '{path}'"
        )
    return store.spark.table(_table(path))
