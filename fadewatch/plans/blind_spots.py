"""What monthly scoring can't see: standing orders that pass for customers, and bookings that come too late."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, TRANSFER_OPERATION, Settings
from fadewatch.functions.dates import decode_compact_date
from fadewatch.plans.bookings import distinct_booking_rows, is_customer_operation
from fadewatch.plans.snapshots import booking_snapshot_pairs, booking_span
from fadewatch.sources.tables import BankTables


#: Bookings, and deliveries, that one task holds when they are joined.
ROWS_PER_TASK = 500_000


def standing_order_masking(operations: DataFrame, orders: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """How many scored accounts per snapshot are kept eligible, or hidden as inactive, by standing orders.

    ``operations`` are customer operations.  A transfer is automatic if the account has
    a standing order to the same payee over the same amount.
    """
    standing = orders.select(
        "account_id", F.col("bank_to").alias("partner_bank"), F.col("account_to").alias("partner_account"), "amount",
        F.lit(TRANSFER_OPERATION).alias("operation"),
    ).distinct()
    marked = operations.join(standing.withColumn("automatic", F.lit(True)), standing.columns, "left").select(
        "account_id", "booking_date", F.coalesce("automatic", F.lit(False)).alias("automatic"))
    before, automatic = F.col("days_before") > 0, F.col("automatic")
    accounts = booking_snapshot_pairs(marked, settings).groupBy("account_id", "snapshot_date").agg(
        F.count_if(before).alias("past"), F.count_if(before & automatic).alias("past_automatic"),
        F.count_if(~before).alias("future"), F.count_if(~before & automatic).alias("future_automatic"),
    ).where(F.col("past") >= settings.min_customer_tx)
    return accounts.groupBy("snapshot_date").agg(
        F.count("*").alias("accounts"), F.sum("past").alias("operations_90d"), F.sum("past_automatic").alias("automatic_90d"),
        F.count_if(F.col("past") - F.col("past_automatic") < settings.min_customer_tx).alias("eligible_by_orders"),
        F.count_if(F.col("future") == 0).alias("inactive"),
        F.count_if((F.col("future") > 0) & (F.col("future") == F.col("future_automatic"))).alias("hidden_inactive"),
    )


def standing_order_masking_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per snapshot, the scored accounts whose activity is partly or wholly that of standing orders."""
    t = BankTables(spark, data_dir, settings.source_format)
    columns = ("trans_id", "account_id", "operation", "amount", "partner_bank", "partner_account")
    operations = distinct_booking_rows(t.trans, columns, *booking_span(settings)).where(is_customer_operation())
    return standing_order_masking(operations, t["order_table"], settings)


def late_booking_impact(bookings: DataFrame, deliveries: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Eligible accounts per snapshot that scoring misses or understates, because bookings arrived on its day or later.

    A booking counts from its first delivery on; one that was never delivered stays unknown.
    """
    arrivals = deliveries.select("trans_id", decode_compact_date("received", "day of arrival").alias("arrived")).groupBy("trans_id").agg(
        F.min("arrived").alias("arrived"))
    pairs = booking_snapshot_pairs(bookings.join(arrivals, "trans_id", "left"), settings).where("days_before > 0")
    known, operation = F.coalesce(F.col("arrived") < F.col("snapshot_date"), F.lit(False)), is_customer_operation()
    accounts = pairs.groupBy("account_id", "snapshot_date").agg(
        F.count_if(operation).alias("all"), F.count_if(operation & known).alias("known"), F.count_if(~known).alias("late"))
    least = settings.min_customer_tx
    return accounts.groupBy("snapshot_date").agg(
        F.count_if(F.col("all") >= least).alias("eligible"),
        F.count_if((F.col("all") >= least) & (F.col("known") < least)).alias("missed"),
        F.count_if((F.col("known") >= least) & (F.col("known") < F.col("all"))).alias("understated"),
        F.sum("late").alias("late_bookings"),
    ).where("eligible > 0")


def late_booking_impact_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Per snapshot, how far bookings that had not arrived by then distort who is scored and how."""
    t = BankTables(spark, data_dir, settings.source_format)
    start, _ = booking_span(settings)
    # Dealt out by the joined key before anything is grouped: more rows make more tasks, not larger ones.
    parts = max(spark.sparkContext.defaultParallelism, math.ceil(max(t.trans.count(), t["delivery"].count()) / ROWS_PER_TASK))
    trans, deliveries = (t[name].repartition(parts, "trans_id") for name in ("trans", "delivery"))
    bookings = distinct_booking_rows(trans, ("trans_id", "account_id", "operation"), start, settings.last_snapshot)
    return late_booking_impact(bookings, deliveries, settings)
