"""Publish disengagement labels from the booking stream as outcome windows mature.

Each micro-batch of deduplicated bookings is expanded to its (account,
snapshot) pairs and its customer-operation counts in the look-back and
outcome windows are stored under the batch id (idempotent, so a replay after
a restart rewrites the same rows).  A snapshot ``s`` is mature once bookings
dated ``s + 90 + 60`` days have arrived; every batch then (re)publishes the
labels of mature snapshots its bookings touched, replacing those snapshot
partitions.  Only when the caller says that the input has ended for good are the
remaining snapshots published too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fadewatch.config import DEFAULTS, Settings
from fadewatch.plans.bookings import is_customer_operation
from fadewatch.plans.features import LABEL_COLUMNS, label_rows
from fadewatch.plans.snapshots import booking_snapshot_pairs, snapshot_dates
from fadewatch.sources.store import TableStore
from fadewatch.streaming.source import booking_stream, clean_bookings, run_available


class LabelPublisher:
    def __init__(self, spark: SparkSession, root: str, settings: Settings = DEFAULTS):
        self.spark, self.root, self.settings = spark, root, settings
        self.pairs_path = f"{root}/pair_counts"
        self.progress_path = f"{root}/progress"
        self.labels_path = f"{root}/labels"

    def pair_counts(self, bookings: DataFrame) -> DataFrame:
        s = self.settings
        pairs = booking_snapshot_pairs(bookings.withColumn("is_customer", is_customer_operation()), s)
        k = F.col("days_before")
        return pairs.groupBy("account_id", "snapshot_date").agg(
            F.count_if((k >= 1) & (k <= s.lookback_days) & F.col("is_customer")).alias("past"),
            F.count_if((k <= 0) & (k > -s.outcome_days) & F.col("is_customer")).alias("future"),
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        counts = self.pair_counts(batch)
        counts.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{self.pairs_path}/batch_id={batch_id}")
        latest = batch.agg(F.max("booking_date").alias("latest")).withColumn("batch_id", F.lit(batch_id))
        latest.write.mode("overwrite").parquet(f"{self.progress_path}/batch_id={batch_id}")
        touched = [r[0] for r in counts.select("snapshot_date").distinct().collect()]
        horizon = self.latest_booking()
        if horizon is None:
            return
        lag = dt.timedelta(days=self.settings.outcome_days + self.settings.stream_lateness_days)
        self.publish([d for d in touched if d + lag <= horizon] + self.newly_mature(horizon, lag))

    def latest_booking(self) -> dt.date | None:
        return self.spark.read.parquet(self.progress_path).agg(F.max("latest")).first()[0]

    def published(self) -> set:
        if not self._written(self.labels_path):
            return set()
        return {r[0] for r in self.spark.read.parquet(self.labels_path).select("snapshot_date").distinct().collect()}

    def _written(self, path: str) -> bool:
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)

    def newly_mature(self, horizon: dt.date, lag: dt.timedelta) -> list:
        done = self.published()
        return [d for d in snapshot_dates(self.settings) if d + lag <= horizon and d not in done]

    def labels(self, snapshots: list | None = None) -> DataFrame:
        pairs = self.spark.read.parquet(self.pairs_path)
        if snapshots is not None:
            pairs = pairs.where(F.col("snapshot_date").isin(*snapshots))
        totals = pairs.groupBy("account_id", "snapshot_date").agg(
            F.sum("past").cast("bigint").alias("customer_tx_count_90d"),
            F.sum("future").cast("bigint").alias("future_customer_tx_count"),
        ).where(F.col("customer_tx_count_90d") >= self.settings.min_customer_tx)
        return label_rows(totals, self.settings).select(*LABEL_COLUMNS)

    def publish(self, snapshots: list) -> None:
        snapshots = sorted(set(snapshots))
        if not snapshots:
            return
        self.labels(snapshots).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            "snapshot_date").parquet(self.labels_path)

    def flush(self) -> None:
        """End of input: publish every snapshot that has bookings."""
        if self._written(self.pairs_path):
            self.publish([r[0] for r in self.spark.read.parquet(self.pairs_path).select("snapshot_date").distinct().collect()])

    def table(self) -> DataFrame:
        if not self._written(self.labels_path):
            return self.labels([]).limit(0)
        return self.spark.read.parquet(self.labels_path).select(*LABEL_COLUMNS)


def publish_labels(spark: SparkSession, source_dir: str, root: str, checkpoint: str,
                   settings: Settings = DEFAULTS, max_files_per_trigger: int | None = None,
                   end_of_input: bool = False) -> LabelPublisher:
    publisher = LabelPublisher(spark, root, settings)
    clean = clean_bookings(booking_stream(spark, source_dir, max_files_per_trigger=max_files_per_trigger),
                           settings.stream_lateness_days).select("trans_id", "account_id", "operation", "booking_date")
    run_available(clean.writeStream.foreachBatch(publisher.handle), checkpoint)
    if end_of_input:
        publisher.flush()
    return publisher


def label_maturation_stream_job(spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Stream the folder's bookings, publish labels as snapshots mature, return the published table.

    Bookings past the last outcome window end the stream: the folder then holds
    the whole booking period, and the last snapshots are published as well."""
    store = TableStore.of_streams(spark, data_dir)
    pub = publish_labels(spark, data_dir, store.path("stream_labels"), store.path("_checkpoints/stream_labels"),
                         settings)
    latest = pub.latest_booking() if pub._written(pub.progress_path) else None
    if latest and latest >= max(snapshot_dates(settings)) + dt.timedelta(days=settings.outcome_days):
        pub.flush()
    return pub.table()
