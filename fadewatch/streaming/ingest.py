"""Continuous ingest of bookings into a clean, deduplicated bookings table.

The sink is Spark's file sink with a checkpoint: each micro-batch is committed
exactly once, so a stop and restart neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fadewatch.config import DEFAULTS, Settings
from fadewatch.sources.store import TableStore
from fadewatch.streaming.source import booking_stream, clean_bookings, run_available

COLUMNS = ("trans_id", "account_id", "booking_date", "type", "operation", "amount", "balance", "k_symbol",
           "partner_bank", "partner_account")


def ingest(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
           lateness_days: int = DEFAULTS.stream_lateness_days, max_files_per_trigger: int | None = None) -> None:
    """Consume all bookings available in ``source_dir`` into ``table_path``."""
    clean = clean_bookings(booking_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger),
                           lateness_days).select(*COLUMNS)
    run_available(clean.writeStream.format("parquet").option("path", table_path).outputMode("append"), checkpoint)


def trans_stream_ingest_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Stream the folder's bookings into the ``stream_bookings`` table and return it."""
    store = TableStore.of_streams(spark, data_dir)
    path = store.path("stream_bookings")
    ingest(spark, data_dir, path, store.path("_checkpoints/stream_bookings"), settings.stream_lateness_days)
    return spark.read.parquet(path).select(*COLUMNS)
