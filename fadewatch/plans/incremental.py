"""The feature table, kept up to date by batches of newly delivered bookings.

Window measures are mergeable: a booking adds to the sums, extremes and bit sets of
the few snapshots whose windows hold it.  Each batch is aggregated on its own and
stored by snapshot; features merge the batches' aggregates.  So a new month
costs a pass over its own bookings, however long the history is, and bookings that
arrive late correct the snapshots that they belong to.

A booking counts in the batch that brings it first.  Repeated deliveries are found
among the stored bookings of the same booking months; other months aren't read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, Settings
from fadewatch.functions.dates import decode_compact_date
from fadewatch.plans.bookings import distinct_booking_rows, is_customer_operation
from fadewatch.plans.features import BAND_ORDER, FeaturePlan, add_derived, band_activity, window_features
from fadewatch.plans.snapshots import booking_span
from fadewatch.sources.store import TableStore
from fadewatch.sources.tables import BankTables, read_table

BOOKINGS, WINDOWS = "batch_bookings", "batch_windows"
COLUMNS = ("trans_id", "account_id", "type", "operation", "amount", "balance")
KEYS = ("account_id", "snapshot_date")


def _merged(column: str) -> Column:
    """The aggregate that merges partial values of one window measure."""
    measure, _, band = column.partition("__")
    if measure == "balance_last":
        return F.max_by(column, f"balance_key__{band}").alias(column)
    if measure in ("c_days", "c_ops"):
        return F.bit_or(column).alias(column)
    if measure.endswith("_min") or measure == "c_recency":
        return F.min(column).alias(column)
    if measure.endswith(("_max", "_key")):
        return F.max(column).alias(column)
    return F.sum(column).alias(column)


class BatchedFeatures:
    """Window aggregates of all bookings that were added so far."""

    def __init__(self, store: TableStore, settings: Settings = DEFAULTS):
        self.store, self.settings = store, settings

    def batches(self) -> list[str]:
        """Names of the complete batches, in order.  What an interrupted one left is ignored."""
        return sorted(name.rsplit("/", 1)[-1] for name in self.store.names(WINDOWS) if self.store.exists(name))

    def add(self, batch: str, rows: DataFrame) -> None:
        """Add the delivered ``rows`` of bookings; a ``batch`` that is complete isn't added again."""
        earlier = self.batches()
        if batch in earlier:
            return
        fresh = distinct_booking_rows(rows, COLUMNS, *booking_span(self.settings)).withColumn("booking_month", F.trunc("booking_date", "month"))
        months = [row["booking_month"] for row in fresh.select("booking_month").distinct().collect()]  # calendar months of one batch
        for name in earlier:
            known = self.store.read(f"{BOOKINGS}/{name}").where(F.col("booking_month").isin(months))
            fresh = fresh.join(known.select("booking_month", "trans_id"), ["booking_month", "trans_id"], "left_anti")
        stored = self.store.write(fresh, f"{BOOKINGS}/{batch}", partition_by=("booking_month",))
        windows = band_activity(stored.withColumn("is_customer", is_customer_operation()), self.settings)
        self.store.write(windows, f"{WINDOWS}/{batch}", partition_by=("snapshot_date",))

    def windows(self, snapshots: list[dt.date] | None = None) -> DataFrame:
        """Window features of all or some ``snapshots``; the aggregates of other snapshots aren't read."""
        parts = [self.store.read(f"{WINDOWS}/{name}") for name in self.batches()]
        whole = parts[0]
        for part in parts[1:]:
            whole = whole.unionByName(part)
        if snapshots is not None:
            whole = whole.where(F.col("snapshot_date").isin(snapshots))
        merged = whole.groupBy(*KEYS).agg(*(_merged(c) for c in whole.columns if c not in KEYS))
        return add_derived(window_features(merged))

    def dataset(self, tables: BankTables, snapshots: list[dt.date] | None = None) -> DataFrame:
        """Feature rows with labels, equal to those of a build from all bookings at once."""
        # Labels use the windows twice: for each row and for its snapshot's median.
        return FeaturePlan(tables, self.settings, self.store.write(self.windows(snapshots), "merged_windows")).dataset


def _delivered(trans: DataFrame, delivery: DataFrame, cuts: list[dt.date]) -> DataFrame:
    """``trans`` once per delivery, with the first of ``cuts`` after its arrival as ``batch``."""
    received = decode_compact_date("received", "day of arrival")
    batch = F.coalesce(*(F.when(received < F.lit(cut), F.lit(cut.isoformat())) for cut in cuts))
    return trans.distinct().join(delivery.select("trans_id", batch.alias("batch"), received.alias("received")), "trans_id")


def incremental_feature_dataset_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """The feature table from deliveries: the history up to the last snapshot, then month by month.

    Runs go on after the last day that an earlier one has added.
    """
    built = BatchedFeatures(TableStore.of_streams(spark, data_dir), settings)
    tables = BankTables(spark, data_dir, settings.source_format)
    delivery = read_table(spark, data_dir, "delivery", settings.source_format)
    last = delivery.agg(F.max(decode_compact_date("received", "day of arrival"))).first()[0] or settings.last_snapshot
    cuts, cut = [], settings.last_snapshot
    while cut <= last:
        cuts.append(cut)
        cut = (cut.replace(day=1) + dt.timedelta(32)).replace(day=1)
    cuts.append(last + dt.timedelta(1))
    done = built.batches()
    cuts = [c for c in cuts if not done or c.isoformat() > done[-1]]
    if cuts:
        rows = _delivered(tables.trans, delivery, cuts)
        if done:
            rows = rows.where(F.col("received") >= F.lit(done[-1]).cast("date"))
        dealt = built.store.write(rows.drop("received"), "delivered", partition_by=("batch",))
        for cut in cuts:
            built.add(cut.isoformat(), dealt.where(F.col("batch") == cut.isoformat()).drop("batch"))
    return built.dataset(tables)
