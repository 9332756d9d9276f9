"""Decoding of the source system's compact date and time fields.

Dates arrive as integers ``yymmdd`` and card issue times as text
``yymmdd HH:MM:SS``.  A two-digit year ``yy`` means 19yy when ``yy >= 69`` and
20yy otherwise.  A value that is not a calendar date fails the job: the
decoders raise instead of returning null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

PIVOT_YEAR = 69


def _year(yy: Column) -> Column:
    return F.when(yy >= PIVOT_YEAR, yy + 1900).otherwise(yy + 2000)


def decode_compact_date(col: Column | str, what: str = "compact date") -> Column:
    """``yymmdd`` integer -> DATE; raises on anything that is not a valid date."""
    c = F.col(col) if isinstance(col, str) else col
    yy = F.floor(c / 10000).cast("int")
    mm = (F.floor(c / 100) % 100).cast("int")
    dd = (c % 100).cast("int")
    parsed = F.make_date(_year(yy), mm, dd)
    bad = F.raise_error(F.concat(F.lit(f"invalid {what}: "), c.cast("string")))
    in_range = (c >= 0) & (c <= 991231)
    return F.when(c.isNull(), F.lit(None).cast("date")).otherwise(
        F.when(in_range, F.coalesce(parsed, bad.cast("date"))).otherwise(bad.cast("date"))
    )


_TIME_PATTERN = r"^[0-9]{6} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def decode_compact_time(col: Column | str, what: str = "compact time") -> Column:
    """``yymmdd HH:MM:SS`` text -> TIMESTAMP_NTZ; raises on malformed values."""
    c = F.col(col) if isinstance(col, str) else col
    yy = F.substring(c, 1, 2).cast("int")
    parsed = F.make_timestamp_ntz(
        _year(yy),
        F.substring(c, 3, 2).cast("int"),
        F.substring(c, 5, 2).cast("int"),
        F.substring(c, 8, 2).cast("int"),
        F.substring(c, 11, 2).cast("int"),
        F.substring(c, 14, 2).cast("int"),
    )
    bad = F.raise_error(F.concat(F.lit(f"invalid {what}: "), c)).cast("timestamp_ntz")
    return F.when(c.isNull(), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.when(c.rlike(_TIME_PATTERN), F.coalesce(parsed, bad)).otherwise(bad)
    )


def encode_compact(day: dt.date) -> int:
    """Calendar date -> ``yymmdd`` integer (inverse of the decoder)."""
    return (day.year % 100) * 10000 + day.month * 100 + day.day


def compact_range_filter(col: str, start: dt.date, end: dt.date) -> Column | None:
    """An integer predicate on the raw ``yymmdd`` column equal to
    ``start <= decoded < end``, usable by the parquet reader for row-group
    pruning.  Only exact when both bounds lie in the same pivot century
    (1969-2068 maps monotonically onto two integer ranges); otherwise None.
    """
    def century(d: dt.date) -> int:
        return 0 if 1969 <= d.year <= 1999 else (1 if 2000 <= d.year <= 2068 else -1)

    last = end - dt.timedelta(days=1)
    if century(start) < 0 or century(start) != century(last):
        return None
    return (F.col(col) >= encode_compact(start)) & (F.col(col) < encode_compact(last) + 1)
