"""Storage layout of bookings for account and date-range lookups.

Stored bookings are partitioned into month folders and, inside each month,
range-partitioned and sorted by ``(account_id, booking_date)``.  Parquet
keeps min/max statistics per file and row group, so a lookup of one account
and date range reads only the month folders of the range (partition pruning)
and, inside them, only the files / row groups whose account range covers the
account (pushed-down filters) - also for the house account, whose rows are
contiguous within each month instead of spread over every file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fadewatch.sources.store import TableStore

MONTH_COLUMN = "booking_month"


def write_booking_layout(store: TableStore, bookings: DataFrame, name: str, rows_per_file: int = 5_000_000) -> DataFrame:
    """Store ``bookings`` (must carry ``account_id`` and ``booking_date``) in the lookup layout
    and return the stored table (without the helper month column)."""
    with_month = bookings.withColumn(MONTH_COLUMN, F.date_format(F.trunc("booking_date", "month"), "yyyy-MM"))
    laid = with_month.repartitionByRange(MONTH_COLUMN, "account_id", "booking_date", "trans_id")
    path = store.new_version(name)
    laid.sortWithinPartitions(MONTH_COLUMN, "account_id", "booking_date").write.option(
        "maxRecordsPerFile", rows_per_file
    ).partitionBy(MONTH_COLUMN).parquet(path)
    store.finish(path, with_month)
    return stored_bookings(store, name)


def stored_bookings(store: TableStore, name: str, producer: str | None = None) -> DataFrame:
    return store.read(name, producer).drop(MONTH_COLUMN)


def month_keys(from_date: dt.date, to_date: dt.date) -> list[str]:
    """Month folder names touched by ``[from_date, to_date)``."""
    out, y, m = [], from_date.year, from_date.month
    last = to_date - dt.timedelta(days=1)
    while (y, m) <= (last.year, last.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def lookup_bookings(store: TableStore, name: str, account_id: int, from_date: dt.date, to_date: dt.date,
                    producer: str | None = None) -> DataFrame:
    """Bookings of one account with ``from_date <= booking_date < to_date``."""
    table = store.read(name, producer)
    if to_date <= from_date:
        return table.where(F.lit(False)).drop(MONTH_COLUMN)
    months = month_keys(from_date, to_date)
    return (
        table.where(F.col(MONTH_COLUMN).isin(*months))
        .where((F.col("account_id") == F.lit(account_id))
               & (F.col("booking_date") >= F.lit(from_date))
               & (F.col("booking_date") < F.lit(to_date)))
        .drop(MONTH_COLUMN)
    )
