"""Clean bookings: the one view of ``trans`` every booking-based job starts from.

The source delivers some bookings more than once (identical rows sharing a
``trans_id``).  ``distinct_bookings`` keeps one row per ``trans_id``; the
deduplication is a hash shuffle on ``trans_id``, which stays balanced even
when one account (the house clearing account) holds a large share of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fadewatch.config import CUSTOMER_OPERATIONS
from fadewatch.functions.dates import compact_range_filter, decode_compact_date

BOOKING_COLUMNS = (
    "trans_id", "account_id", "date", "type", "operation", "amount", "balance",
    "k_symbol", "partner_bank", "partner_account",
)


def is_customer_operation(col: str = "operation") -> Column:
    """Customer-initiated booking: operation equal to one of the four codes, verbatim."""
    return F.coalesce(F.col(col).isin(*CUSTOMER_OPERATIONS), F.lit(False))


def distinct_booking_rows(trans: DataFrame, columns: tuple = BOOKING_COLUMNS,
                          start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """One row per ``trans_id`` with ``booking_date`` decoded.

    ``start``/``end`` restrict to ``start <= booking_date < end``; the bound is
    also expressed on the raw integer so the parquet scan can skip row groups.
    """
    cols = list(dict.fromkeys(("trans_id", *columns, "date")))
    df = trans.select(*cols)
    if start is not None and end is not None:
        raw = compact_range_filter("date", start, end)
        if raw is not None:
            df = df.where(raw)
    df = df.distinct()  # copies are identical; by whole rows Spark needs no sort
    df = df.withColumn("booking_date", decode_compact_date("date", "booking date"))
    if start is not None:
        df = df.where(F.col("booking_date") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("booking_date") < F.lit(end))
    keep = [c for c in columns if c != "date"] + ["booking_date"]
    return df.select(*keep)


def distinct_bookings(trans: DataFrame) -> DataFrame:
    """All columns of each booking once, plus ``deliveries`` (stored copies)."""
    agg = trans.groupBy(*BOOKING_COLUMNS).agg(F.count(F.lit(1)).alias("deliveries"))
    return agg.select(
        "trans_id", "account_id",
        decode_compact_date("date", "booking date").alias("booking_date"),
        "type", "operation", "amount", "balance", "k_symbol", "partner_bank", "partner_account",
        "deliveries",
    )
