"""Daily log of booking deliveries, read as a stream.

The stream appends deliveries to a table through Spark's file sink, which with its
checkpoint writes each one exactly once across stops and restarts.  The log is
computed from that table, because a delivery that arrives later in the stream may
turn out to be a booking's first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, Settings
from fadewatch.functions.dates import decode_compact_date
from fadewatch.plans.bookings import distinct_booking_rows
from fadewatch.sources.store import TableStore
from fadewatch.sources.tables import BankTables
from fadewatch.streaming.source import run_available, table_stream


def ingest_deliveries(spark: SparkSession, source_dir: str, table_path: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> None:
    """Append the deliveries that have arrived in ``source_dir`` since the last run."""
    stream = table_stream(spark, source_dir, "delivery", max_files_per_trigger)
    run_available(stream.writeStream.format("parquet").option("path", table_path).outputMode("append"), checkpoint)


def delivery_log(deliveries: DataFrame, trans: DataFrame) -> DataFrame:
    """New, repeated and late bookings per day of arrival."""
    received = deliveries.select("trans_id", decode_compact_date("received", "day of arrival").alias("received_date"))
    first = received.groupBy("trans_id").agg(F.min("received_date").alias("received_date"))
    delay = F.datediff("received_date", "booking_date")
    new = first.join(distinct_booking_rows(trans, ("trans_id",)), "trans_id", "left").groupBy("received_date").agg(
        F.count(F.lit(1)).alias("new_bookings"), F.count_if(delay > 0).alias("late_bookings"),
        F.greatest(F.max(delay), F.lit(0)).alias("max_delay_days"))
    days = received.groupBy("received_date").agg(F.count(F.lit(1)).alias("deliveries")).join(new, "received_date", "left")
    days = days.fillna(0, ["new_bookings", "late_bookings", "max_delay_days"])
    return days.select("received_date", "deliveries", "new_bookings", (F.col("deliveries") - F.col("new_bookings")).alias("repeated"),
                       "late_bookings", "max_delay_days")


def booking_delivery_log_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Stream the folder's deliveries into ``stream_deliveries`` and return the log of all days."""
    store = TableStore.of_streams(spark, data_dir)
    path = store.path("stream_deliveries")
    ingest_deliveries(spark, data_dir, path, store.path("_checkpoints/stream_deliveries"))
    return delivery_log(spark.read.parquet(path), BankTables(spark, data_dir).trans)
