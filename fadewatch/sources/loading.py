"""Load the raw tables: declared schemas, date validation, replace-on-write.

Each table is read with its declared schema, its compact date and time
columns are decoded (an undecodable value fails the job before anything is
written for that table), and it is stored, replacing any earlier version.
Bookings are stored in the account / date lookup layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.config import SOURCE_TABLES
from fadewatch.functions.dates import decode_compact_date, decode_compact_time
from fadewatch.sources.layout import write_booking_layout
from fadewatch.sources.schemas import COMPACT_DATES, COMPACT_TIMES
from fadewatch.sources.store import TableStore
from fadewatch.sources.tables import BankTables


def validate_compact_fields(name: str, df: DataFrame) -> None:
    """Decode every compact date/time of ``df``; raises on the first invalid value."""
    checks = [F.count(decode_compact_date(c, f"{name}.{c}")).alias(c) for c in COMPACT_DATES.get(name, ())]
    checks += [F.count(decode_compact_time(c, f"{name}.{c}")).alias(c) for c in COMPACT_TIMES.get(name, ())]
    if checks:
        df.agg(*checks).collect()


def stored_table_name(name: str) -> str:
    return f"source_{name}"


def load_source_tables_job(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Validate and store the eight source tables; one row per table with its stored row count."""
    tables = BankTables(spark, data_dir, fmt)
    store = TableStore(spark, data_dir)
    counts = []
    for name in SOURCE_TABLES:
        df = tables[name]
        validate_compact_fields(name, df)
        if name == "trans":
            stored = write_booking_layout(store, df.withColumn("booking_date", decode_compact_date("date")),
                                          stored_table_name(name))
        else:
            stored = store.write(df, stored_table_name(name))
        counts.append(stored.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.orderBy("table_name")
